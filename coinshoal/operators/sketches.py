"""Approximate aggregations using fixed-size sketches that tasks build independently and Spark merges.

Every task produces a sketch per period. Sketches are merged in two stages so that no task receives them all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    format_string,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.operators.dating import deduplicate_with_dates

# HyperLogLog with 2^14 registers has a standard error of about 0.8%.
HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a normalized rank error of at most about 0.0001, with 99% confidence.
KLL_SIZE = 32_768
# A frequent-items sketch with m counters has a count error of at most 3.5 / m times the row count.
FREQUENT_ITEMS_ERROR = 3.5

_MERGE_BRANCHES = 256


def _partially_merge_sketches(
    df: DataFrame, period_cols: Sequence[str], **sketch_exprs: str
) -> GroupedData:
    """Return partially merged sketches and their ``n_rows``, grouped by period for the final merge."""
    branch = (spark_partition_id() % _MERGE_BRANCHES).alias("branch")
    return (
        df.groupBy(*period_cols, branch)
        .agg(*aliased_exprs(n_rows="count(*)", **sketch_exprs))
        .groupBy(*period_cols)
    )


def monthly_address_sketches(
    legs: DataFrame, dated_transactions: DataFrame
) -> DataFrame:
    """Build monthly HLL sketches of senders and receivers, and count distinct legs with a non-null address."""
    partial_sketches = _partially_merge_sketches(
        deduplicate_with_dates(
            legs.filter(col("addr_id").isNotNull()), dated_transactions, "year", "month"
        ),
        ["year", "month"],
        senders=f"hll_sketch_agg(if(is_input, addr_id, NULL), {HLL_LOG_REGISTERS})",
        receivers=f"hll_sketch_agg(if(is_input, NULL, addr_id), {HLL_LOG_REGISTERS})",
    )
    merge_exprs = aliased_exprs(
        n_legs="sum(n_rows)",
        senders="hll_union_agg(senders)",
        receivers="hll_union_agg(receivers)",
    )
    return partial_sketches.agg(*merge_exprs)


def _address_estimates() -> list[Column]:
    return [
        F.sum("n_legs").alias("n_legs"),
        hll_sketch_estimate(hll_union_agg("senders")).alias("senders"),
        hll_sketch_estimate(hll_union_agg("receivers")).alias("receivers"),
        hll_sketch_estimate(hll_union_agg(hll_union("senders", "receivers"))).alias(
            "active"
        ),
    ]


def active_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct address counts per month (``YYYY-MM``), per year (``YYYY``) and in ``total``."""
    month = format_string("%04d-%02d", "year", "month")
    year = format_string("%04d", "year")
    periods = sketches.withColumn(
        "period_name", explode(array(month, year, lit("total")))
    )
    return periods.groupBy("period_name").agg(*_address_estimates())


def active_addresses_between(
    sketches: DataFrame, start: tuple[int, int], end: tuple[int, int]
) -> DataFrame:
    """Estimate distinct address counts between two (year, month) bounds, inclusive."""
    in_range = (col("year") * 12 + col("month")).between(
        *(year * 12 + month for year, month in (start, end))
    )
    return sketches.filter(in_range).agg(*_address_estimates()).fillna(0)


def value_quantiles(transactions: DataFrame, per_milles: Sequence[int]) -> DataFrame:
    """Estimate yearly quantiles of USD values. ``per_milles`` gives the quantile levels in thousandths."""
    probabilities = ", ".join(f"{per_mille} / 1000" for per_mille in per_milles)
    quantiles_expr = f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch, {KLL_SIZE}), array({probabilities}))"
    by_year = _partially_merge_sketches(
        transactions, ["year"], sketch=f"kll_sketch_agg_double(usd, {KLL_SIZE})"
    )
    by_year = by_year.agg(*aliased_exprs(n_tx="sum(n_rows)", usd=quantiles_expr))
    exploded_quantiles = inline(
        arrays_zip(lit(list(per_milles)).alias("per_mille"), "usd")
    )
    return by_year.select("year", "n_tx", exploded_quantiles).select(
        "year", "per_mille", "n_tx", "usd"
    )


def busiest_addresses(
    tx_outputs: DataFrame,
    dated_transactions: DataFrame,
    min_share: float,
    tolerance: float,
) -> DataFrame:
    """Find each year's heavy hitters: all addresses with at least ``min_share`` of the outputs.

    Addresses below ``min_share - tolerance`` are excluded. The estimation error is at most half the
    tolerance, so a cutoff midway between the two bounds separates them.
    """
    cutoff = min_share - tolerance / 2
    top_k = int(1 / (min_share - tolerance)) + 1
    n_counters = max(int(2 * FREQUENT_ITEMS_ERROR / tolerance) + 1, top_k)
    outputs = tx_outputs.filter(col("addr_id").isNotNull()).select(
        "tx_id", "seq", "addr_id"
    )
    dated_outputs = deduplicate_with_dates(outputs, dated_transactions, "year")
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {top_k})"
    )
    by_year = _partially_merge_sketches(
        dated_outputs,
        ["year"],
        sketch=f"approx_top_k_accumulate(addr_id, {n_counters})",
    )
    by_year = by_year.agg(*aliased_exprs(year_outputs="sum(n_rows)", top=top_k_expr))
    candidates = by_year.select(
        "year", inline("top").alias("addr_id", "est_outputs"), "year_outputs"
    )
    return candidates.filter(col("est_outputs") >= cutoff * col("year_outputs"))
