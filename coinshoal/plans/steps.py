"""Upstream pipeline steps shared by multiple plans."""

from pyspark.sql import DataFrame, SparkSession

from coinshoal.jobs.condense import aggregate_ledger
from coinshoal.operators.condense import PUBLISHED, Valuation, condense
from coinshoal.operators.dating import join_block_dates
from coinshoal.operators.excerpts import filter_by_years
from coinshoal.operators.kmeans import (
    ClassModel,
    ValueCounts,
    fit_classes,
    value_counts,
)
from coinshoal.operators.labels import label_users
from coinshoal.operators.users import cluster_addresses, payments
from coinshoal.sources.scratch import materialize, scratch_path
from coinshoal.sources.store import Years
from coinshoal.sources.tables import read_ledger, read_legs, read_table


def dated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join block timestamps and dates onto the transaction overview."""
    return join_block_dates(
        read_table(spark, data_dir, "tx_overview"),
        read_table(spark, data_dir, "blocks"),
    )


def transactions(
    spark: SparkSession,
    data_dir: str,
    valuation: Valuation = PUBLISHED,
    years: Years = None,
) -> DataFrame:
    """Return aggregated transactions as a lazy plan, so Spark can prune unused columns.

    If ``years`` is given, legs from other years are filtered out during or immediately after the scan.
    """
    ledger = read_ledger(spark, data_dir)
    filtered_ledger = ledger if years is None else filter_by_years(ledger, years)
    return condense(
        filtered_ledger, read_table(spark, data_dir, "price_book"), valuation
    )


def store_transactions(spark: SparkSession, data_dir: str) -> str:
    """Write aggregated transactions to a new store and return its path."""
    output_path = scratch_path(spark, "condensed")
    aggregate_ledger(
        read_ledger(spark, data_dir),
        read_table(spark, data_dir, "price_book"),
        output_path,
    )
    return output_path


def transaction_values(spark: SparkSession, data_dir: str) -> ValueCounts:
    """Return each year's USD value counts for fitting spending classes."""
    return value_counts(transactions(spark, data_dir))


def classified_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, primary sender, USD value and spending class of every transaction."""
    tx_values = materialize(
        transactions(spark, data_dir).select("year", "in_addr", "usd")
    )
    return ClassModel.of(fit_classes(value_counts(tx_values))).assign(tx_values)


def address_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the address-to-user mapping."""
    return materialize(cluster_addresses(*read_legs(spark, data_dir)))


def owners_and_payments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``address_owners`` mapping and a lazy plan of user-to-user payments per transaction."""
    owners = address_owners(spark, data_dir)
    return owners, payments(*read_legs(spark, data_dir), owners)


def owner_labels(spark: SparkSession, data_dir: str, owners: DataFrame) -> DataFrame:
    """Look up address book labels for ``owners`` and materialize the result."""
    return materialize(label_users(owners, read_table(spark, data_dir, "address_book")))
