"""Resumable backfill of all pipeline stages across all years."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.jobs.build import store_inputs, store_outputs
from coinshoal.jobs.classify import get_classified_store, classify_years
from coinshoal.jobs.condense import aggregate_years
from coinshoal.operators.condense import PUBLISHED, Valuation
from coinshoal.operators.dating import build_block_calendar
from coinshoal.sources.store import Store, Years, get_distinct_years
from coinshoal.sources.tables import Ledger


def get_stage_stores(spark: SparkSession, root: str) -> dict[str, Store]:
    """Return the store for each stage under the backfill root, in execution order."""
    stores = {
        stage: Store(spark, f"{root}/{stage}")
        for stage in ("inputs", "outputs", "condensed")
    }
    return {**stores, "classified": get_classified_store(spark, f"{root}/classified")}


def backfill(
    ledger: Ledger,
    price_book: DataFrame,
    root: str,
    years: Years = None,
    valuation: Valuation = PUBLISHED,
    years_per_step: int | None = None,
    max_steps: int | None = None,
) -> bool:
    """Build, aggregate and classify incomplete years, and return whether the backfill is finished.

    Each step runs one stage for all its missing years, or for ``years_per_step`` of them. Smaller steps
    need more scans but lose less work on failure. A store marks a year complete only once it is fully
    written. ``max_steps`` stops the run early so that it fits in a maintenance window.
    """
    spark = price_book.sparkSession
    inputs_path, outputs_path, aggregated_path = (
        f"{root}/{stage}" for stage in ("inputs", "outputs", "condensed")
    )
    stage_runners: dict[str, Callable[[Sequence[int]], DataFrame]] = {
        "inputs": lambda step_years: store_inputs(
            ledger.tx_inputs, ledger.tx_overview, ledger.blocks, inputs_path, step_years
        ),
        "outputs": lambda step_years: store_outputs(
            ledger.tx_outputs,
            ledger.tx_overview,
            ledger.blocks,
            outputs_path,
            step_years,
        ),
        "condensed": lambda step_years: aggregate_years(
            inputs_path,
            outputs_path,
            price_book,
            aggregated_path,
            step_years,
            valuation,
        ),
        "classified": lambda step_years: classify_years(
            spark, aggregated_path, f"{root}/classified", step_years
        ),
    }
    years = (
        get_distinct_years(build_block_calendar(ledger.blocks))
        if years is None
        else years
    )

    steps = []
    for stage, store in get_stage_stores(spark, root).items():
        missing_years = sorted(set(years) - set(store.complete_years()))
        step_size = years_per_step or max(len(missing_years), 1)
        steps += [
            (stage, missing_years[start : start + step_size])
            for start in range(0, len(missing_years), step_size)
        ]
        if not missing_years and not store.version:
            steps.append((stage, []))
    for stage, step_years in steps[:max_steps]:
        stage_runners[stage](step_years)
    return max_steps is None or len(steps) <= max_steps


def summarize_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Return row counts, total USD value and the number of classes per year for a finished backfill."""
    grouped = {
        stage: store.read().groupBy("year")
        for stage, store in get_stage_stores(spark, root).items()
    }
    input_counts = grouped["inputs"].agg(*aliased_exprs(n_input_rows="count(*)"))
    output_counts = grouped["outputs"].agg(*aliased_exprs(n_output_rows="count(*)"))
    tx_stats = grouped["classified"].agg(
        *aliased_exprs(
            n_tx="count(*)",
            total_usd="sum(usd)",
            n_classes="int(count(DISTINCT cluster_id))",
        )
    )
    return (
        input_counts.join(output_counts, "year", "full")
        .join(tx_stats, "year", "left")
        .fillna(0)
    )
