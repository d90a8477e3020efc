"""Plans for writing, reading and exporting the aggregated transaction store."""

from pyspark.sql import DataFrame, SparkSession

from coinshoal.jobs import storage
from coinshoal.jobs.backfill import backfill, summarize_backfill
from coinshoal.plans.steps import store_transactions, transactions
from coinshoal.sources.scratch import scratch_path
from coinshoal.sources.tables import read_ledger, read_table


def read_stored_year(spark: SparkSession, data_dir: str, year: int = 2010) -> DataFrame:
    """Write all aggregated transactions and read back a single year partition."""
    return storage.read_year(spark, store_transactions(spark, data_dir), year)


def storage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transaction store's row count, file count and size in bytes, per year and in total."""
    return storage.profile_storage(spark, store_transactions(spark, data_dir))


def store_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write aggregated transactions partitioned by quarter and summarize each partition."""
    quarters = storage.store_by_quarter(
        transactions(spark, data_dir), scratch_path(spark, "quarters")
    )
    return storage.summarize_quarters(quarters)


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export aggregated transactions to CSV and read them back."""
    return storage.export_csv(
        transactions(spark, data_dir), scratch_path(spark, "export")
    )


def backfill_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial backfill, resume it to completion, and summarize the resulting stores."""
    ledger = read_ledger(spark, data_dir)
    price_book = read_table(spark, data_dir, "price_book")
    base_path = scratch_path(spark, "backfill")
    backfill(ledger, price_book, base_path, years_per_step=4, max_steps=1)
    backfill(ledger, price_book, base_path)
    return summarize_backfill(spark, base_path)
