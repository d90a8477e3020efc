"""Quality and convergence reports for the k-means class fits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, try_divide, when

from coinshoal.functions.amounts import sum_where
from coinshoal.operators.kmeans import (
    ClassModel,
    Fit,
    ValueCounts,
    model_table,
    init_quantile_centroids,
    init_random_centroids,
    run_fits,
    score_fits,
)

# Relative shifts are not meaningful for centroids this close to 0, and shifts this small are rounding noise.
_ZERO_CENTROID_TOLERANCE = 1e-9
_NOISE_PCT = 1e-6


def compute_centroid_shifts(trace: DataFrame) -> DataFrame:
    """Add ``move_pct`` to a ``trace_table``: each shift as a signed percentage of the old centroid."""
    old_centroid = col("old_centroid")
    shift_pct = 100 * (col("new_centroid") - old_centroid) / old_centroid
    denoised = when(F.abs(shift_pct) < _NOISE_PCT, 0.0).otherwise(shift_pct)
    return trace.withColumn(
        "move_pct", when(F.abs(old_centroid) > _ZERO_CENTROID_TOLERANCE, denoised)
    )


def summarize_centroid_shifts(shifts: DataFrame, every: int = 5) -> DataFrame:
    """Average the output of ``compute_centroid_shifts`` per year, at intervals of ``every`` iterations."""
    sampled_shifts = shifts.filter(
        (col("iteration") > 0) & (col("iteration") % every == 0)
    )
    return sampled_shifts.groupBy("year", "iteration").agg(
        count("move_pct").cast("int").alias("n_centroids"),
        avg("move_pct").alias("mean_move_pct"),
    )


def compare_restarts(values: ValueCounts, n_runs: int, seed: int) -> DataFrame:
    """Fit each year from ``n_runs`` random initializations and flag the run with the lowest squared error."""
    scored = score_fits(
        values, run_fits(values, init_random_centroids(values, n_runs, seed))
    )
    runs = scored.withColumnRenamed("variant", "run_no").withColumn(
        "squared_error",
        F.sum("squared_error").over(Window.partitionBy("year", "run_no")),
    )
    best_run = F.min(struct("squared_error", "run_no")).over(
        Window.partitionBy("year")
    )["run_no"]
    columns = [
        "year",
        "run_no",
        "cluster_id",
        "start_value",
        "centroid",
        "n_tx",
        "squared_error",
    ]
    return runs.select(*columns, (col("run_no") == best_run).alias("is_best"))


def sweep_class_counts(values: ValueCounts, class_counts: Sequence[int]) -> DataFrame:
    """Compute the fraction of variance unexplained for each year and number of classes k."""
    # With k = 1 the centroid converges to the year's mean, so its error is the total sum of squares.
    fits = run_fits(values, init_quantile_centroids(values, sorted({1, *class_counts})))
    errors = (
        score_fits(values, fits)
        .groupBy("year", col("variant").alias("k"), "n_updates")
        .agg(
            count("*").cast("int").alias("n_centroids"),
            F.sum("squared_error").alias("error"),
        )
    )
    total_sum_of_squares = F.max(when(col("k") == 1, col("error"))).over(
        Window.partitionBy("year")
    )
    unexplained = when(
        col("varies"), F.round(try_divide("error", total_sum_of_squares), 8)
    )
    variance_flags = values.frame.groupBy("year").agg((count("*") > 1).alias("varies"))
    results = errors.join(variance_flags, "year").select(
        "year", "k", "n_centroids", "n_updates", unexplained.alias("unexplained")
    )
    return results.filter(col("k").isin(list(class_counts)))


def evaluate_early_stopping(
    values: ValueCounts, fits: Sequence[Fit], max_updates: int
) -> DataFrame:
    """Report, per year, the updates saved by stopping at ``max_updates`` and the effect on assignments and centroids."""
    early_fits = [fit.limited_to(max_updates) for fit in fits]
    assignments = ClassModel.of(early_fits).assign(
        ClassModel.of(fits).assign(values.frame), prefix="early_"
    )
    tx_counts = assignments.groupBy("year").agg(
        F.sum("n_tx").alias("n_tx"),
        sum_where(col("cluster_id") != col("early_cluster_id"), "n_tx").alias(
            "n_reclassified"
        ),
    )
    full_model, early_model = (
        model_table(values.frame.sparkSession, model_fits)
        for model_fits in (fits, early_fits)
    )
    models = full_model.alias("full").join(
        early_model.alias("early"), ["year", "cluster_id"]
    )
    model_diffs = models.groupBy("year").agg(
        F.max(col("full.n_updates") - col("early.n_updates")).alias("updates_saved"),
        F.round(F.max(F.abs(col("full.centroid") - col("early.centroid"))), 2).alias(
            "max_centroid_gap"
        ),
    )
    return tx_counts.join(model_diffs, "year").select(
        "year", "n_tx", "updates_saved", "n_reclassified", "max_centroid_gap"
    )
