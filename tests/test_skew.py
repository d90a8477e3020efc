"""Check that skew handling returns correct results and distributes hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from coinshoal.operators import ranking, skew
from tests.comparing import assert_rows, physical_plan

N_ROWS = 60_000

# Simulate large-cluster behaviour on test-sized data: no automatic broadcast joins or partition coalescing.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.fixture
def lopsided(spark, settings):
    """Yield a skewed DataFrame in which half the rows have key 0."""
    with settings(CLUSTER_LIKE_CONF):
        ids_df = spark.range(0, N_ROWS, numPartitions=12)
        yield ids_df.selectExpr(
            "id", "if(id % 2 = 0, 0, 1 + id % 997) AS key", "id % 7 AS value"
        )


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition. The hash prevents column pruning."""
    row_counts = [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(F.hash("*")))
        .collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_group_totals_avoid_the_skew_of_a_plain_join(lopsided):
    totals_df = skew.with_group_totals(lopsided, ["key"], total=F.sum("value"))
    assert get_max_partition_fraction(totals_df) < 0.15
    assert (
        get_max_partition_fraction(
            lopsided.join(lopsided.groupBy("key").count(), "key")
        )
        > 0.5
    )
    expected_df = lopsided.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert totals_df.exceptAll(expected_df).isEmpty() and totals_df.count() == N_ROWS


def test_chained_lookups_on_same_key_both_split_skewed_partitions(spark, lopsided):
    keys_df = spark.range(1_000).toDF("key")
    joined_df = skew.lookup(
        skew.lookup(lopsided, keys_df, "key", "left_semi"),
        keys_df.selectExpr("key", "-key AS other"),
        "key",
    )
    assert get_max_partition_fraction(joined_df) < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_treats_null_keys_like_a_plain_join(spark, how):
    left_df = spark.sql("VALUES (1, 'a'), (2, 'b'), (NULL, 'c') AS t(key, x)")
    right_df = spark.sql("VALUES (1, 'd'), (1, 'e'), (NULL, 'f') AS t(key, y)")
    assert_rows(
        skew.lookup(left_df, right_df, "key", how), left_df.join(right_df, "key", how)
    )


def test_running_totals_accumulate_across_partitions(lopsided):
    order_by = [desc("value"), "id"]
    totals_df = ranking.with_running_total(
        lopsided, ["key"], order_by, col("value"), "so_far"
    )
    expected_df = lopsided.withColumn(
        "so_far", F.sum("value").over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert totals_df.exceptAll(expected_df).isEmpty() and totals_df.count() == N_ROWS
    assert get_max_partition_fraction(totals_df) < 0.25


def test_values_at_ranks(lopsided):
    df = lopsided.selectExpr("id < 100 AS early", "id div 3 AS third")
    assert ranking.values_at_ranks(
        df, ["early"], "third", lambda n: [1, n // 2, n]
    ) == {
        (True,): {1: 0, 50: 16, 100: 33},
        (False,): {1: 33, 29_950: 10_016, 59_900: 19_999},
    }


@pytest.mark.parametrize("n", [3, 2_000])
def test_top_per_group(lopsided, n):
    top_df = ranking.top_per_group(lopsided, ["key"], [desc("id")], n, "place")
    assert ("WindowGroupLimit" in physical_plan(top_df)) == (n == 3)
    assert_rows(
        top_df.filter("key = 0").select("id", "place"),
        [(N_ROWS - 2 * rank, rank) for rank in range(1, n + 1)],
    )


def test_only_hot_keys_are_processed_separately(lopsided):
    assert skew.hot_keys(lopsided, "key", 24) == [0]
    assert skew.hot_keys(lopsided, "id", 24) == []
    assert (
        get_max_partition_fraction(
            skew.apply_per_key(lopsided, "key", lambda df: df.distinct())
        )
        < 0.15
    )

    def get_max_value_frequency(df):
        return df.groupBy("key", "value").count().groupBy("key").max("count")

    assert_rows(
        skew.apply_per_key(lopsided, "key", get_max_value_frequency),
        get_max_value_frequency(lopsided),
    )
