"""Plans for fitting and evaluating the yearly k-means spending classes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinshoal.jobs.classify import classify_years, fit_models
from coinshoal.operators import fit_reports, kmeans
from coinshoal.operators.quick_fit import fit_from_histogram
from coinshoal.plans.steps import store_transactions, transaction_values, transactions
from coinshoal.sources.schemas import TRANSACTION_COLUMNS
from coinshoal.sources.scratch import scratch_path


def classify_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each condensed transaction with its year's spending class (Minnow to Big Fish) and store the result."""
    classified = classify_years(
        spark, store_transactions(spark, data_dir), scratch_path(spark, "classified")
    )
    return classified.select(
        *TRANSACTION_COLUMNS, "cluster_id", "centroid", "class_name"
    )


def fit_spending_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store each year's model, returning its initial and final centroids and convergence status."""
    return fit_models(
        transaction_values(spark, data_dir), scratch_path(spark, "classes")
    )


def distinct_nonzero_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct USD values that are candidates for each year's initial centroids."""
    return kmeans.seed_candidates(transactions(spark, data_dir)).distinct()


def sample_seeds(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of five initial centroids per year."""
    return kmeans.sample_seeds(transaction_values(spark, data_dir), seed)


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centroid's shift at every iteration."""
    fits = kmeans.fit_classes(transaction_values(spark, data_dir))
    return fit_reports.compute_centroid_shifts(kmeans.trace_table(spark, fits))


def convergence_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean centroid shift at every fifth iteration, to show how many iterations a fit needs."""
    return fit_reports.summarize_centroid_shifts(convergence_trace(spark, data_dir))


def class_fit_restarts(
    spark: SparkSession, data_dir: str, n_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Fit from several random initializations and flag the best run for each year."""
    return fit_reports.compare_restarts(
        transaction_values(spark, data_dir), n_runs, seed
    )


def class_count_sweep(
    spark: SparkSession, data_dir: str, min_classes: int = 2, max_classes: int = 8
) -> DataFrame:
    """Report each year's unexplained variance for class counts from ``min_classes`` to ``max_classes``."""
    return fit_reports.sweep_class_counts(
        transaction_values(spark, data_dir), range(min_classes, max_classes + 1)
    )


def early_stop_effect(
    spark: SparkSession, data_dir: str, max_iterations: int = 26
) -> DataFrame:
    """Measure the loss in fit quality from stopping after ``max_iterations`` iterations."""
    values = transaction_values(spark, data_dir)
    return fit_reports.evaluate_early_stopping(
        values, kmeans.fit_classes(values), max_iterations
    )


def approx_class_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit approximate classes from a histogram, avoiding dozens of passes, and report their exact sizes."""
    values = transaction_values(spark, data_dir)
    year_tx = F.sum("n_tx").over(Window.partitionBy("year")).alias("year_tx")
    return kmeans.score_fits(values, fit_from_histogram(values)).select(
        "year", "cluster_id", "centroid", "n_tx", year_tx
    )
