"""Enrich transactions and their legs with the date of their block."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coinshoal.functions.dates import DATE_PARTS, to_local_date, date_parts
from coinshoal.functions.literals import create_local_df
from coinshoal.operators.skew import lookup, apply_per_key

_HEADER_COLUMNS = ("block_id", *DATE_PARTS, "n_inputs", "n_outputs")


def build_block_calendar(blocks: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Return each block's timestamp, its ``tx_date`` in ``timezone``, and that date's year, month and day."""
    dated_blocks = blocks.select(
        "block_id", "block_ts", to_local_date("block_ts", timezone).alias("tx_date")
    )
    return dated_blocks.select("*", *date_parts("tx_date"))


def build_date_dimension(spark: SparkSession, years: Sequence[int]) -> DataFrame:
    """Return the year, month and day of every date in ``years``."""
    dates_expr = (
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date"
    )
    return (
        create_local_df(spark, zip(years), "year int")
        .selectExpr(dates_expr)
        .select(*date_parts("date"))
    )


def join_block_dates(
    tx_overview: DataFrame, blocks: DataFrame, timezone: str = "UTC"
) -> DataFrame:
    """Add the ``build_block_calendar`` columns to the overview, dropping transactions with unknown blocks."""
    return lookup(tx_overview, build_block_calendar(blocks, timezone), "block_id")


def with_dates(
    df: DataFrame, dated_transactions: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` from ``dated_transactions`` on ``tx_id``, dropping unmatched rows."""
    return lookup(df, dated_transactions.select("tx_id", *columns), "tx_id")


def deduplicate_with_dates(
    legs: DataFrame, dated_transactions: DataFrame, *columns: str
) -> DataFrame:
    """Deduplicate a stored table of legs and join dates as in ``with_dates``, in one shuffle instead of two."""
    dates = dated_transactions.select("tx_id", *columns)
    return apply_per_key(legs, "tx_id", lambda df: df.distinct().join(dates, "tx_id"))


def date_inputs(tx_inputs: DataFrame, dated_transactions: DataFrame) -> DataFrame:
    """Deduplicate inputs and add their transaction's block, date and declared counts."""
    return _join_leg_dates(tx_inputs, dated_transactions, "tx_id", "seq", "prev_tx_id")


def date_outputs(tx_outputs: DataFrame, dated_transactions: DataFrame) -> DataFrame:
    """Deduplicate outputs and add their transaction's block, date and declared counts."""
    return _join_leg_dates(tx_outputs, dated_transactions, "tx_id", "seq")


def _join_leg_dates(
    legs: DataFrame, dated_transactions: DataFrame, *leading_cols: str
) -> DataFrame:
    dated_legs = deduplicate_with_dates(
        legs.select(*leading_cols, "addr_id", "value_sat"),
        dated_transactions,
        *_HEADER_COLUMNS
    )
    return dated_legs.select(*leading_cols, *_HEADER_COLUMNS, "addr_id", "value_sat")
