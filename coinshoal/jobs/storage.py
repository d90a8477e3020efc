"""Jobs that read, profile, repartition and compact a store of condensed transactions."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, pmod, quarter

from coinshoal.functions.dates import date_from_parts
from coinshoal.functions.literals import create_local_df
from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.sources.store import Store, Years
from coinshoal.sources.text_files import read_transactions_csv, write_transactions_csv

TARGET_FILE_BYTES = 128 * 1024 * 1024


def read_year(spark: SparkSession, source: str, year: int) -> DataFrame:
    """Read one year's transactions without the price column. The result is empty if the year is not stored."""
    columns = [
        "tx_id",
        "block_id",
        "in_addr",
        "out_addrs",
        "year",
        "month",
        "day",
        "usd",
    ]
    return Store(spark, source).read([year]).select(columns)


def export_csv(transactions: DataFrame, target: str) -> DataFrame:
    """Export transactions as headerless CSV for other tools, then read back and return the exported rows."""
    write_transactions_csv(transactions, target)
    return read_transactions_csv(transactions.sparkSession, target)


def store_by_quarter(
    transactions: DataFrame, target: str, years: Years = None
) -> DataFrame:
    """Store transactions partitioned by year and quarter, enabling partition pruning on ``quarter``."""
    store = Store(transactions.sparkSession, target, partition_by=("year", "quarter"))
    store.add(transactions.withColumn("quarter", quarter(date_from_parts())), years)
    return store.read(years)


def summarize_quarters(transactions: DataFrame) -> DataFrame:
    """Return the transaction count, distinct main sender count, total USD and date range for each quarter."""
    return transactions.groupBy("year", "quarter").agg(
        count("*").alias("n_tx"),
        count_distinct("in_addr").alias("n_senders"),
        F.sum("usd").alias("total_usd"),
        F.min(date_from_parts()).alias("first_day"),
        F.max(date_from_parts()).alias("last_day"),
    )


def get_year_sizes(store: Store, years: Years = None) -> DataFrame:
    """Return the row count, data file count and size in bytes of each stored year."""
    files_by_year = store.files(years).groupBy("year")
    return files_by_year.agg(
        F.sum("n_rows").alias("n_tx"),
        count("*").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
    )


def profile_storage(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``get_year_sizes`` metrics keyed by the year as a string, plus a ``total`` row."""
    sizes = get_year_sizes(Store(spark, source))
    metric_cols = sizes.columns[1:]
    periods = sizes.selectExpr(
        "explode(array(string(year), 'total')) AS period_name", *metric_cols
    )
    with_zero_total = periods.union(
        create_local_df(spark, [("total", 0, 0, 0)], periods.schema)
    )
    return with_zero_total.groupBy("period_name").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


def compact_years(
    spark: SparkSession,
    source: str,
    target: str,
    years: Years = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact years into files of about ``file_bytes``, never increasing the file count, and return a summary.

    If ``target`` equals ``source``, the compacted years replace the originals in a single commit.
    """
    source_store = Store(spark, source)
    target_store = Store(spark, target, **source_store.settings())
    years = source_store.years() if years is None else years
    sizes = get_year_sizes(source_store, years).collect()
    partition_counts = [
        min(size.n_files, math.ceil(size.n_bytes / file_bytes)) for size in sizes
    ]
    layout = create_local_df(
        spark,
        [
            (size.year, size.n_files, n, end - n)
            for size, n, end in zip(
                sizes, partition_counts, accumulate(partition_counts)
            )
        ],
        "year int, files_before bigint, n_slots int, first_slot int",
    )

    # Each slot is a partition, written by one task as one file. The broadcast layout has only one row per year.
    transactions = source_store.read(years)
    partition_id = col("first_slot") + pmod(F.hash("tx_id"), "n_slots")
    repartitioned = (
        transactions.join(broadcast(layout), "year")
        .repartitionById(max(sum(partition_counts), 1), partition_id)
        .select(transactions.columns)
    )
    write = (
        target_store.replace
        if source.rstrip("/") == target.rstrip("/")
        else target_store.add
    )
    write(repartitioned, years, rebalance=False)

    validation_aggs = aliased_exprs(
        total_usd="sum(usd)", min_tx_id="min(tx_id)", max_tx_id="max(tx_id)"
    )
    validation_stats = target_store.read(years).groupBy("year").agg(*validation_aggs)
    sizes_after = get_year_sizes(target_store, years).select(
        "year", col("n_files").alias("files_after"), "n_tx"
    )
    return (
        layout.select("year", "files_before")
        .join(sizes_after, "year")
        .join(validation_stats, "year")
    )
