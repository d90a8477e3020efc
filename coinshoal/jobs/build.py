"""Stage 1: load inputs and outputs from raw dumps, add block dates and write them partitioned by year."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coinshoal.operators.dating import (
    build_block_calendar,
    date_inputs,
    date_outputs,
    join_block_dates,
)
from coinshoal.sources.store import Store, Years, get_distinct_years
from coinshoal.sources.text_files import read_dump


def build_input_years(
    spark: SparkSession,
    blocks: str,
    overview: str,
    inputs: str,
    target: str,
    years: Years = None,
    zone: str = "UTC",
) -> DataFrame:
    """Read the block, overview and input dumps, and write the inputs partitioned by block year."""
    dump_paths = {"tx_inputs": inputs, "tx_overview": overview, "blocks": blocks}
    return store_inputs(
        *(read_dump(spark, path, name) for name, path in dump_paths.items()),
        target,
        years,
        zone
    )


def build_output_years(
    spark: SparkSession,
    blocks: str,
    overview: str,
    outputs: str,
    target: str,
    years: Years = None,
    zone: str = "UTC",
) -> DataFrame:
    """Read the block, overview and output dumps, and write the outputs partitioned by block year."""
    dump_paths = {"tx_outputs": outputs, "tx_overview": overview, "blocks": blocks}
    return store_outputs(
        *(read_dump(spark, path, name) for name, path in dump_paths.items()),
        target,
        years,
        zone
    )


def store_inputs(
    inputs: DataFrame,
    tx_overview: DataFrame,
    blocks: DataFrame,
    target: str,
    years: Years = None,
    zone: str = "UTC",
) -> DataFrame:
    """Write inputs partitioned by block year, like ``build_input_years`` but from typed DataFrames."""
    return _store_legs(date_inputs, inputs, tx_overview, blocks, target, years, zone)


def store_outputs(
    outputs: DataFrame,
    tx_overview: DataFrame,
    blocks: DataFrame,
    target: str,
    years: Years = None,
    zone: str = "UTC",
) -> DataFrame:
    """Write outputs partitioned by block year, like ``build_output_years`` but from typed DataFrames."""
    return _store_legs(date_outputs, outputs, tx_overview, blocks, target, years, zone)


def _store_legs(
    add_dates: Callable[[DataFrame, DataFrame], DataFrame],
    legs: DataFrame,
    tx_overview: DataFrame,
    blocks: DataFrame,
    target: str,
    years: Years,
    zone: str,
) -> DataFrame:
    years = (
        get_distinct_years(build_block_calendar(blocks, zone))
        if years is None
        else years
    )
    store = Store(legs.sparkSession, target, zone=zone)
    store.add(add_dates(legs, join_block_dates(tx_overview, blocks, zone)), years)
    return store.read(years)
