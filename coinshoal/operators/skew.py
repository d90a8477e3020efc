"""Joins and aggregations for skewed data.

Ledgers are skewed at every level: one betting address has a tenth of all outputs, one year has most
transactions, and one component has nearly all users. A window over such a key would put the group into a
single task, so the operators use the helpers here and in ``ranking`` instead.
"""

import math
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr

Steps = Callable[[DataFrame], DataFrame]

_MAX_BROADCAST_ROWS = 100_000
# Hot keys are detected from a sample. A key below the minimum row count cannot overload a task.
_HOT_KEY_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_ROWS = 5_000
# Below the minimum, task overhead dominates; above the maximum, a partition may not fit in memory.
_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 4_000_000
# Row budget for tasks that buffer their rows in several hash tables and sorts at once.
HELD_ROWS_PER_TASK = 500_000


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for a narrow table of known size that is scanned repeatedly."""
    parallelism = min(
        math.ceil(n_rows / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK), 2)


def bounded_task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int | None = None
) -> int:
    """Return a partition count that fits each task's rows in memory.

    Counts above the number of cores are rounded up to a multiple of it, so tasks run in full waves.
    """
    cores = spark.sparkContext.defaultParallelism
    min_partitions = math.ceil(n_rows / (rows_per_task or HELD_ROWS_PER_TASK))
    return (
        max(task_count(spark, n_rows), min_partitions)
        if min_partitions <= cores
        else math.ceil(min_partitions / cores) * cores
    )


def hot_keys(rows: DataFrame, key: str, n_partitions: int) -> list:
    """Return the keys that each fill over half an average partition (fewer than ``2 * n_partitions`` keys).

    They are estimated from a sample of the key column, so they may guide execution but must not affect results.
    """
    return _sampled_keys(rows, key, n_partitions)[0]


def _sampled_keys(rows: DataFrame, key: str, n_partitions: int) -> tuple[list, int]:
    """Return the hot keys and the estimated number of rows with a non-null key."""
    sample = rows.select(key).dropna().sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
    counts = dict(
        sample.rollup(key)
        .count()
        .orderBy(desc("count"))
        .limit(2 * n_partitions + 1)
        .collect()
    )
    n_sampled = counts.pop(None, 0)
    threshold = max(
        n_sampled / n_partitions / 2, _MIN_HOT_KEY_ROWS * _HOT_KEY_SAMPLE_FRACTION
    )
    return sorted(value for value, count in counts.items() if count > threshold), round(
        n_sampled / _HOT_KEY_SAMPLE_FRACTION
    )


def apply_per_key(
    rows: DataFrame,
    key: str,
    steps: Steps,
    hot_steps: Steps | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Apply steps that all group or join by a non-null ``key``, among other columns.

    Partitioning by the key first lets the steps share one shuffle. That would put a hot key into one
    task, so its rows go without it: through the same steps, whose own shuffles combine and spread
    them, or through ``hot_steps`` if the steps include a window. If the rows are costly to compute,
    ``sample_from`` is a stored table with the same keys in which to look for the hot ones.

    Spark sizes partitions by their compressed bytes, of which the steps together hold many times as
    much. Large inputs are therefore partitioned by their number of rows.
    """
    spark = rows.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_key_values, n_rows = _sampled_keys(
        rows if sample_from is None else sample_from, key, n_partitions
    )
    repartition_args = (
        [bounded_task_count(spark, n_rows), key]
        if n_rows > HELD_ROWS_PER_TASK
        else [key]
    )
    if not hot_key_values:
        return steps(rows.repartition(*repartition_args))
    is_hot = col(key).isin(hot_key_values)
    return steps(rows.filter(~is_hot).repartition(*repartition_args)).unionByName(
        (hot_steps or steps)(rows.filter(is_hot))
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join possibly skewed rows to a table with few rows per key. The first join key must be an integer.

    Adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits skewed
    partitions across tasks. Splitting requires both sides to come directly from a shuffle that no
    adjacent operator shares, so it is silently skipped next to an aggregation or another join on the
    same key. XORing the key with a mask on both sides preserves the matches but forces dedicated
    shuffles. The mask is derived from the join type and columns so that it differs between adjacent joins.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    mask = zlib.crc32(repr((how, rows.columns, table.columns)).encode())
    aliases = {key: f"_table_{key}" for key in join_keys}
    first_key, *other_keys = join_keys
    conditions = [
        f"({first_key} ^ {mask}L) = ({aliases[first_key]} ^ {mask}L)",
        *(f"{key} = {aliases[key]}" for key in other_keys),
    ]
    return rows.join(
        table.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def broadcast_if_small(table: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count is within the broadcast limit."""
    return broadcast(table) if n_rows <= _MAX_BROADCAST_ROWS else table


def hint_hash_join(table: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast or shuffle hash join, depending on the table's row count.

    This avoids shuffling or sorting a probe side that is already in suitable, size-bounded partitions.
    """
    return table.hint("broadcast" if n_rows <= _MAX_BROADCAST_ROWS else "shuffle_hash")


def hint_hash_join_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    """Apply ``hint_hash_join`` to a narrow ``lookup`` table to avoid buffering and sorting the probe side.

    A hash table cannot spill, so the hint is skipped if there are too few shuffle partitions for it to fit.
    """
    n_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        hint_hash_join(table, max_rows)
        if max_rows <= n_partitions * _MAX_ROWS_PER_TASK
        else table
    )


def anti_join_history(
    batch: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in the much larger ``history`` table.

    An anti-join cannot broadcast its left side, so it would shuffle the whole history. The history is
    first filtered to the batch's keys, which Spark can broadcast when they are few.
    """
    existing_keys = lookup(
        history.select(*key), batch.select(*key).distinct(), key, "left_semi"
    )
    return lookup(batch, existing_keys, key, "left_anti")


def with_group_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    max_groups: int | None = None,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row without moving a whole group into one task.

    Passing an upper bound as ``max_groups`` allows a hash join, which also avoids sorting the rows.
    """
    totals = rows.groupBy(*group_cols).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    # Use a left join: an inner join might broadcast the rows, leaving a hot group's output in one task.
    return lookup(
        rows,
        totals if max_groups is None else hint_hash_join_if_small(totals, max_groups),
        group_cols,
        "left",
    )
