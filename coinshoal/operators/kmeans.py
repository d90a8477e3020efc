"""Cluster each year's USD values into spending classes with Lloyd's k-means algorithm.

Spark ML's k-means does not accept initial centroids, fits one model at a time and keeps no history.
This implementation runs each iteration for all years and variants in a single aggregation. It reads
``value_counts``, which is far smaller than the transactions table, and returns one row per centroid.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    xxhash64,
)

from coinshoal.functions.amounts import to_wide_decimal
from coinshoal.functions.centroids import CLASS_NAMES, class_name, nearest_centroid
from coinshoal.functions.literals import map_lookup_sql, create_local_df
from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.operators.ranking import top_per_group, values_at_ranks
from coinshoal.operators.skew import task_count
from coinshoal.sources.scratch import snapshot
from coinshoal.sources.store import filter_years

N_CLASSES = len(CLASS_NAMES)
# Stop when no centroid's squared shift exceeds this tolerance (in USD squared), or after MAX_UPDATES iterations.
MAX_SQUARED_MOVE = 3.0
MAX_UPDATES = 34

# Fixed-point scale: any double of at least 0.001 USD is an exact integer number of ticks.
_TICKS_PER_DOLLAR = 2**62


@dataclass(frozen=True)
class Fit:
    """A k-means fit for one year. ``variant`` distinguishes different initializations for the same year."""

    year: int
    steps: tuple[tuple[float, ...], ...]
    """The centroids, in ascending order, at initialization and after each iteration."""
    sizes: tuple[tuple[int, ...], ...] = ()
    """The number of transactions assigned to each centroid in each iteration."""
    variant: int = 0

    @classmethod
    def starting_at(
        cls, year: int, centroids: Iterable[float], variant: int = 0
    ) -> "Fit":
        """Create a fit from initial centroids, defaulting to a single centroid at 0 if there are none."""
        return cls(
            year,
            (tuple(sorted(set(map(float, centroids)))) or (0.0,),),
            variant=variant,
        )

    @property
    def centroids(self) -> tuple[float, ...]:
        return self.steps[-1]

    @property
    def n_updates(self) -> int:
        return len(self.sizes)

    @property
    def converged(self) -> bool:
        centroid_pairs = zip(*self.steps[-2:], strict=True)
        return self.n_updates > 0 and all(
            (new - old) * (new - old) <= MAX_SQUARED_MOVE for old, new in centroid_pairs
        )

    def limited_to(self, n_updates: int) -> "Fit":
        """Return the fit truncated to its first ``n_updates`` iterations."""
        return replace(
            self, steps=self.steps[: n_updates + 1], sizes=self.sizes[:n_updates]
        )


@dataclass(frozen=True)
class ClassModel:
    """A spending class model that holds each year's centroids in ascending order."""

    centroids: Mapping[int, Sequence[float]]

    @classmethod
    def of(cls, fits: Iterable[Fit]) -> "ClassModel":
        return cls({fit.year: fit.centroids for fit in fits})

    @classmethod
    def from_table(cls, models: DataFrame) -> "ClassModel":
        """Load a model from a ``model_table``, which has only a few rows per year and is safe to collect."""
        centroids_by_year = models.groupBy("year").agg(
            sort_array(collect_list("centroid"))
        )
        return cls(dict(centroids_by_year.collect()))

    def assign(self, df: DataFrame, years_back: int = 0, prefix: str = "") -> DataFrame:
        """Add the ``cluster_id``, ``centroid`` and ``class_name`` of the cluster nearest to each row's ``usd``.

        Uses the model for the row's year minus ``years_back``. All three columns are null if there is none.
        """
        centroids_sql = map_lookup_sql(
            self.centroids, "array<double>", f"year - {years_back}"
        )
        max_centroids = max(map(len, self.centroids.values()), default=1)
        cluster_id_col = f"{prefix}cluster_id"
        return (
            df.selectExpr("*", f"{centroids_sql} AS _centroids")
            .selectExpr(
                "*",
                f"{nearest_centroid('usd', '_centroids', max_centroids)} AS {cluster_id_col}",
            )
            .selectExpr(
                "* EXCEPT (_centroids)",
                f"get(_centroids, {cluster_id_col}) AS {prefix}centroid",
                f"{class_name(cluster_id_col)} AS {prefix}class_name",
            )
        )


@dataclass(frozen=True)
class ValueCounts:
    """Transaction counts per year and distinct USD value, with columns ``year``, ``usd`` and ``n_tx``."""

    frame: DataFrame
    years: Sequence[int]
    max_rows: int

    def only(self, years: Sequence[int]) -> "ValueCounts":
        return ValueCounts(filter_years(self.frame, years), years, self.max_rows)


def value_counts(transactions: DataFrame) -> ValueCounts:
    """Count transactions by year and USD value, and materialize the result for fitting."""
    counts = snapshot(
        transactions.groupBy("year", "usd").agg(*aliased_exprs(n_tx="count(*)")),
        years=collect_set("year"),
    )
    return ValueCounts(counts.frame, sorted(counts.measures["years"]), counts.n_rows)


def seed_candidates(df: DataFrame) -> DataFrame:
    """Return the candidate initial centroids. Zeros are included in fitting but never used as seeds."""
    return df.filter("usd != 0").select("year", "usd")


def init_quantile_centroids(
    values: ValueCounts, class_counts: Sequence[int] = (N_CLASSES,)
) -> list[Fit]:
    """Initialize a fit per year and k from the medians of k equal-frequency buckets of the seed candidates.

    Each fit's ``variant`` is its k.
    """

    def get_median_ranks(n: int, k: int) -> list[int]:
        return [-(-n * odd // (2 * k)) for odd in range(1, 2 * k, 2)] if n else []

    def get_required_ranks(n: int) -> list[int]:
        # Also request the last rank so that n can be recovered from the result.
        return [n, *(rank for k in class_counts for rank in get_median_ranks(n, k))]

    ranked_values = values_at_ranks(
        seed_candidates(values.frame), ["year"], "usd", get_required_ranks
    )
    initial_fits = []
    for year in values.years:
        value_by_rank = ranked_values.get((year,), {})
        for k in class_counts:
            ranks = get_median_ranks(max(value_by_rank, default=0), k)
            initial_fits.append(
                Fit.starting_at(
                    year, (value_by_rank[rank] for rank in ranks), variant=k
                )
            )
    return initial_fits


def sample_seeds(values: ValueCounts, seed: int, k: int = N_CLASSES) -> DataFrame:
    """Sample ``k`` seed candidates per year, uniformly and without replacement.

    Selects the lowest hashes of seed, year and value, so the sample does not depend on row order.
    """
    candidates = seed_candidates(values.frame)
    sampled = top_per_group(
        candidates, ["year"], [xxhash64(lit(seed), "year", "usd"), "usd"], k, "position"
    )
    totals = candidates.groupBy("year").agg(count("*").alias("n_candidates"))
    return sampled.join(totals, "year").select(
        "year", (col("position") - 1).alias("seed_no"), "usd", "n_candidates"
    )


def init_random_centroids(values: ValueCounts, n_runs: int, seed: int) -> list[Fit]:
    """Initialize ``n_runs`` fits from ``sample_seeds`` for each year with candidates. ``variant`` is the run index."""
    samples = (
        sample_seeds(values, seed + run).withColumn("run", lit(run))
        for run in range(n_runs)
    )
    seeds_by_run = (
        reduce(DataFrame.union, samples).groupBy("year", "run").agg(collect_list("usd"))
    )
    return [
        Fit.starting_at(year, seeds, variant=run)
        for year, run, seeds in sorted(seeds_by_run.collect())
    ]


def fit_classes(
    values: ValueCounts, starts: Mapping[int, Sequence[float]] | None = None
) -> list[Fit]:
    """Fit each year of ``value_counts`` from its centroids in ``starts``, falling back to ``init_quantile_centroids``."""
    initial_centroids = starts or {}
    initial_fits = [
        Fit.starting_at(year, initial_centroids[year])
        for year in values.years
        if year in initial_centroids
    ]
    initial_fits += init_quantile_centroids(
        values.only([year for year in values.years if year not in initial_centroids])
    )
    return run_fits(values, sorted(initial_fits, key=lambda fit: fit.year))


def run_fits(
    values: ValueCounts, starts: Sequence[Fit], max_updates: int = MAX_UPDATES
) -> list[Fit]:
    """Iterate all fits together until each converges or reaches ``max_updates``.

    The centroid of an empty cluster is left unchanged.
    """
    fits = list(starts)
    cached = _laid_out(values).persist()
    try:
        while active_fits := {
            i: fit
            for i, fit in enumerate(fits)
            if not fit.converged and fit.n_updates < max_updates
        }:
            stats = _aggregate_by_cluster(
                cached,
                active_fits,
                n_tx="sum(n_tx)",
                dollars="sum(dollars)",
                ticks="sum(ticks)",
            )
            clusters = {
                (row.fit_no, row.cluster_id): (row.n_tx, _cluster_mean(row))
                for row in stats.collect()
            }
            for i, fit in active_fits.items():
                sizes, means = zip(
                    *(
                        clusters.get((i, cluster_id), (0, old))
                        for cluster_id, old in enumerate(fit.centroids)
                    )
                )
                fits[i] = replace(
                    fit, steps=(*fit.steps, means), sizes=(*fit.sizes, sizes)
                )
    finally:
        cached.unpersist()
    return fits


def _laid_out(values: ValueCounts) -> DataFrame:
    """Repartition the values evenly and add each one's transaction total as integer ``dollars`` and ``ticks``.

    Integer sums are exact, so cluster means and the resulting tie-breaks do not depend on summation order.
    """
    repartitioned = values.frame.repartition(
        task_count(values.frame.sparkSession, values.max_rows), "year", "usd"
    )
    parts = {
        "dollars": "bigint(usd)",
        "ticks": f"bigint((usd - bigint(usd)) * {_TICKS_PER_DOLLAR}D)",
    }
    return repartitioned.withColumns(
        {
            name: to_wide_decimal(expr(part)) * to_wide_decimal("n_tx")
            for name, part in parts.items()
        }
    )


def _cluster_mean(cluster: Row) -> float:
    """Return the cluster mean: the exact sum of its values, rounded once, divided by the transaction count."""
    return (
        (int(cluster.dollars) * _TICKS_PER_DOLLAR + int(cluster.ticks))
        / _TICKS_PER_DOLLAR
        / cluster.n_tx
    )


def _aggregate_by_cluster(
    values: DataFrame, fits: Mapping[int, Fit], **aggregates: str
) -> DataFrame:
    """Assign values to each fit's nearest current centroid and aggregate by year, fit number and cluster."""
    fits_by_year = defaultdict(list)
    for fit_no, fit in fits.items():
        fits_by_year[fit.year].append({"fit_no": fit_no, "centroids": fit.centroids})
    fits_sql = map_lookup_sql(
        fits_by_year, "array<struct<fit_no:int,centroids:array<double>>>", "year"
    )
    max_centroids = max((len(fit.centroids) for fit in fits.values()), default=1)
    return (
        values.selectExpr("*", f"inline({fits_sql})")
        .selectExpr(
            "*", f"{nearest_centroid('usd', 'centroids', max_centroids)} AS cluster_id"
        )
        .groupBy("year", "fit_no", "cluster_id")
        .agg(*aliased_exprs(**aggregates))
    )


def model_table(spark: SparkSession, fits: Iterable[Fit]) -> DataFrame:
    """Return one row per year and centroid, with its initial value, iteration count and convergence status."""
    columns = [
        "year",
        "cluster_id",
        "class_name",
        "start_value",
        "centroid",
        "n_updates",
        "converged",
    ]
    return _centroid_rows(spark, fits).select(columns)


def score_fits(values: ValueCounts, fits: Sequence[Fit]) -> DataFrame:
    """Return ``model_table`` rows per ``variant``, with each final class's ``n_tx``, ``total_usd`` and ``squared_error``."""
    stats = _aggregate_by_cluster(
        values.frame,
        dict(enumerate(fits)),
        n_tx="sum(n_tx)",
        total_usd="sum(usd * n_tx)",
        squared_error="sum(n_tx * pow(usd - get(centroids, cluster_id), 2))",
    )
    scored = _centroid_rows(values.frame.sparkSession, fits).join(
        stats, ["year", "fit_no", "cluster_id"], "left"
    )
    return scored.drop("fit_no").fillna(0, ["n_tx", "total_usd", "squared_error"])


def _centroid_rows(spark: SparkSession, fits: Iterable[Fit]) -> DataFrame:
    rows = (
        (
            fit_no,
            fit.year,
            fit.variant,
            cluster_id,
            initial_centroid,
            centroid,
            fit.n_updates,
            fit.converged,
        )
        for fit_no, fit in enumerate(fits)
        for cluster_id, (initial_centroid, centroid) in enumerate(
            zip(fit.steps[0], fit.centroids, strict=True)
        )
    )
    schema = (
        "fit_no int, year int, variant int, cluster_id int, "
        "start_value double, centroid double, n_updates int, converged boolean"
    )
    return create_local_df(spark, rows, schema).selectExpr(
        "*", f"{class_name('cluster_id')} AS class_name"
    )


def trace_table(spark: SparkSession, fits: Iterable[Fit]) -> DataFrame:
    """Return each centroid before and after every iteration, with the number of transactions assigned to it."""
    rows = (
        (fit.year, iteration, cluster_id, *cluster_update)
        for fit in fits
        for iteration, update in enumerate(zip(fit.steps, fit.steps[1:], fit.sizes))
        for cluster_id, cluster_update in enumerate(zip(*update, strict=True))
    )
    schema = "year int, iteration int, cluster_id int, old_centroid double, new_centroid double, n_tx bigint"
    return create_local_df(spark, rows, schema)
