"""Ranks, running totals and order statistics within groups that are too large for one task."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, groupby
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from coinshoal.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_SLICE = "_slice"


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    For ``n`` up to the window group limit threshold, Spark applies the limit to each partition before
    the shuffle. Above it, groups are ranked using range partitioning.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked = with_rank(df, group_cols, order_by, rank_col)
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row.

    ``order_by`` must be unique within a group, and group keys must not be null. Rows are range
    partitioned, so a large group spans many partitions. Each partition's running total is offset by the
    group's total in preceding partitions. The partitions are materialized first because their bounds
    are sampled, and both passes must see the same partitioning.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    partition_cols = [*group_cols, _SLICE]
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so each has at most one offset.
    offsets = (
        partitioned.groupBy(partition_cols)
        .agg(F.sum(amount).alias("_total"))
        .select(*partition_cols, F.sum("_total").over(offset_window).alias("_offset"))
        .filter(col("_offset").isNotNull())
    )
    running_window = (
        Window.partitionBy(partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(offsets), partition_cols, "left").select(
        *df.columns,
        (F.sum(amount).over(running_window) + coalesce("_offset", lit(0))).alias(
            output_col
        ),
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, supporting groups of any size."""
    return with_running_total(df, group_cols, order_by, lit(1), output_col)


class _RankRange(NamedTuple):
    """A range of one group's sorted values, with a map from position in the range to requested rank."""

    key: tuple
    low: object
    high: object
    rank_at: dict[int, int]


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks_for_size: Callable[[int], Iterable[int]],
) -> dict[tuple, dict[int, object]]:
    """Return exact order statistics for a few groups, such as years: group key -> 1-based rank -> value.

    ``ranks_for_size`` maps a group's size to a small set of requested ranks. The first pass counts the
    rows in each range partition, and the second sorts only the ranges that contain a requested rank.
    """
    values = df.select(*group_cols, value_col)
    ranges = list(_ranges_with_ranks(values, group_cols, value_col, ranks_for_size))
    if not ranges:
        return {}

    def is_in_range(rank_range: _RankRange) -> Column:
        group_conditions = (
            col(name) == value for name, value in zip(group_cols, rank_range.key)
        )
        return reduce(
            and_,
            group_conditions,
            col(value_col).between(rank_range.low, rank_range.high),
        )

    range_index = coalesce(
        *(
            when(is_in_range(rank_range), index)
            for index, rank_range in enumerate(ranges)
        )
    )
    candidates = values.select(range_index.alias(_SLICE), value_col).dropna(
        subset=[_SLICE]
    )
    numbered = candidates.withColumn(
        "_place", row_number().over(Window.partitionBy(_SLICE).orderBy(value_col))
    )
    positions = ", ".join(
        {str(position) for rank_range in ranges for position in rank_range.rank_at}
    )
    values_by_group = defaultdict(dict)
    for index, value, position in numbered.filter(f"_place IN ({positions})").collect():
        if rank := ranges[index].rank_at.get(position):
            values_by_group[ranges[index].key][rank] = value
    return dict(values_by_group)


def _ranges_with_ranks(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks_for_size: Callable[[int], Iterable[int]],
) -> Iterator[_RankRange]:
    partitions = values.repartitionByRange(*group_cols, value_col).groupBy(
        *group_cols, spark_partition_id().alias(_SLICE)
    )
    partition_stats = sorted(
        partitions.agg(count("*"), F.min(value_col), F.max(value_col)).collect()
    )
    for key, group_stats in groupby(
        partition_stats, key=lambda row: row[: len(group_cols)]
    ):
        sizes, lows, highs = zip(*(row[-3:] for row in group_stats))
        requested_ranks = set(ranks_for_size(sum(sizes)))
        for size, offset, low, high in zip(
            sizes, accumulate(sizes, initial=0), lows, highs
        ):
            if rank_at := {
                rank - offset: rank
                for rank in requested_ranks
                if offset < rank <= offset + size
            }:
                yield _RankRange(key, low, high, rank_at)
