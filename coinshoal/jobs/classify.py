"""Stage 3: cluster each year's aggregated transactions into spending classes.

The target contains four stores: ``models``, ``trace`` (all centroids before and after each update),
``transactions``, and ``sources`` (lineage: the source directories each year is known to be in sync with).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from coinshoal.functions.literals import create_local_df
from coinshoal.operators.kmeans import (
    ClassModel,
    ValueCounts,
    fit_classes,
    model_table,
    trace_table,
    value_counts,
)
from coinshoal.operators.revisions import find_changed_years
from coinshoal.session import run_concurrently
from coinshoal.sources.schemas import TRANSACTION_COLUMNS
from coinshoal.sources.store import Store, Years, year_of

InitialCentroids = Mapping[int, Sequence[float]] | None


def get_classified_store(spark: SparkSession, target: str) -> Store:
    """Return the store of classified transactions under a ``classify_years`` target path."""
    return Store(spark, f"{target}/transactions")


def classify_years(
    spark: SparkSession,
    source: str,
    target: str,
    years: Years = None,
    initial_centroids: InitialCentroids = None,
) -> DataFrame:
    """Fit a model per year, using ``initial_centroids`` where given, and write the classified transactions."""
    source_store = Store(spark, source)
    target_store = get_classified_store(spark, target)
    years = source_store.years() if years is None else years
    target_store.refuse_stored(years)
    source_store.require_complete(years)
    _fit_and_store(spark, source_store, target, years, initial_centroids)
    _record_lineage(spark, target, source_store.folders(), years)
    return target_store.read(years)


def refit_revised_years(spark: SparkSession, source: str, target: str) -> list[int]:
    """Refit the classes for years whose aggregated transactions changed, and return those years.

    A year is revised if its rows differ between the two stores, including new and now-empty years.
    Only years whose directories changed are compared. Each revised year is fully refitted from the
    default initial centroids; other years are not rewritten. An interrupted run is safe to retry.
    """
    source_store = Store(spark, source)
    target_store = get_classified_store(spark, target)
    lineage_store = Store(spark, f"{target}/sources")
    source_dirs = source_store.folders()
    processed_dirs = (
        {row.folder for row in lineage_store.read().collect()}
        if lineage_store.version
        else set()
    )
    candidate_years = sorted(
        {
            *map(year_of, processed_dirs ^ set(source_dirs)),
            *set(target_store.years()) - set(source_store.years()),
        }
    )
    if revised_years := find_changed_years(
        target_store.read(candidate_years), source_store.read(candidate_years)
    ):
        _fit_and_store(spark, source_store, target, revised_years)
    if candidate_years:
        _record_lineage(spark, target, source_dirs, candidate_years)
    return revised_years


def _fit_and_store(
    spark: SparkSession,
    source_store: Store,
    target: str,
    years: Years,
    initial_centroids: InitialCentroids = None,
) -> None:
    model_store, trace_store, classified_store = (
        Store(spark, f"{target}/{name}", **source_store.settings())
        for name in ("models", "trace", "transactions")
    )
    transactions = source_store.read(years).select(*TRANSACTION_COLUMNS)
    fit_results = fit_classes(value_counts(transactions), initial_centroids)
    run_concurrently(
        spark,
        lambda: model_store.replace(model_table(spark, fit_results), years),
        lambda: trace_store.replace(trace_table(spark, fit_results), years),
    )
    # Commit the transactions last, so a year is marked complete only once its model and trace exist.
    # The source is already partitioned by year, so the write needs no shuffle.
    classified_store.replace(
        ClassModel.of(fit_results).assign(transactions), years, rebalance=False
    )


def _record_lineage(
    spark: SparkSession, target: str, source_dirs: Sequence[str], years: Years
) -> None:
    lineage = create_local_df(
        spark,
        ((year_of(path), path) for path in source_dirs),
        "year int, folder string",
    )
    Store(spark, f"{target}/sources").replace(lineage, years, rebalance=False)


def fit_models(
    counts: ValueCounts, target: str, initial_centroids: InitialCentroids = None
) -> DataFrame:
    """Fit on ``value_counts`` output and write only the models. Fails if a year already exists in the target."""
    spark = counts.frame.sparkSession
    store = Store(spark, f"{target}/models")
    store.add(model_table(spark, fit_classes(counts, initial_centroids)))
    return store.read()


def load_model(spark: SparkSession, target: str) -> ClassModel:
    """Load the models saved by ``classify_years`` or ``fit_models``."""
    return ClassModel.from_table(Store(spark, f"{target}/models").read())
