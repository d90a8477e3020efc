"""Plans that replay a directory's tables through the streaming jobs until all available data is processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coinshoal.jobs.classify import fit_models
from coinshoal.plans.steps import transaction_values
from coinshoal.session import run_concurrently
from coinshoal.sources.inbox import Inbox
from coinshoal.sources.schemas import TRANSACTION_COLUMNS
from coinshoal.sources.scratch import scratch_path
from coinshoal.sources.tables import Ledger, read_legs, read_table, read_tables
from coinshoal.streaming import alerts, condense, feeds, ingest, totals

N_BATCHES = 3


def _replay_as_streams(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    replay_actions = (
        partial(
            feeds.replay,
            read_table(spark, data_dir, name),
            scratch_path(spark, "feed"),
            name,
            N_BATCHES,
        )
        for name in table_names
    )
    return run_concurrently(spark, *replay_actions)


def stream_ingest_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery as a stream, and count the accepted and rejected lines per dump and day."""
    inbox_path = scratch_path(spark, "inbox")
    ingest.ingest_dumps(
        *_replay_as_streams(spark, data_dir, "dump_lines"), inbox_path
    ).awaitTermination()
    return Inbox(spark, inbox_path).daily_counts()


def stream_condense_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each streamed transaction as soon as all its declared inputs and outputs have arrived."""
    output_path = scratch_path(spark, "condensed")
    leg_streams = _replay_as_streams(spark, data_dir, "tx_inputs", "tx_outputs")
    static_tables = read_tables(spark, data_dir, "tx_overview", "blocks", "price_book")
    condense.condense_stream(
        *leg_streams, *static_tables, output_path
    ).awaitTermination()
    return (
        condense.transaction_store(spark, output_path)
        .read()
        .select(*TRANSACTION_COLUMNS)
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily network activity totals as transaction outputs arrive."""
    output_path = scratch_path(spark, "activity")
    static_tables = read_tables(spark, data_dir, "tx_overview", "blocks")
    totals.track_daily_activity(
        *_replay_as_streams(spark, data_dir, "tx_outputs"), *static_tables, output_path
    ).awaitTermination()
    return totals.activity_table(spark, output_path).read()


def stream_address_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update address balances as transaction inputs and outputs arrive."""
    output_path = scratch_path(spark, "balances")
    totals.track_balances(
        *_replay_as_streams(spark, data_dir, "tx_inputs", "tx_outputs"), output_path
    ).awaitTermination()
    return totals.balance_table(spark, output_path).read()


def stream_big_fish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming transaction that the prior year's model classifies as Big Fish."""
    models_path = scratch_path(spark, "classes")
    output_path = scratch_path(spark, "alerts")
    fit_models(transaction_values(spark, data_dir), models_path)
    blocks, price_book = read_tables(spark, data_dir, "blocks", "price_book")
    ledger = Ledger(
        blocks,
        *_replay_as_streams(spark, data_dir, "tx_overview"),
        *read_legs(spark, data_dir)
    )
    alerts.watch_big_fish(
        ledger, price_book, models_path, output_path
    ).awaitTermination()
    return alerts.alert_store(spark, output_path).read()


def stream_labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for incoming outputs that pay an address already reported at the time of payment."""
    output_path = scratch_path(spark, "hits")
    static_tables = read_tables(
        spark, data_dir, "tx_overview", "blocks", "address_book"
    )
    alerts.watch_labelled_payments(
        *_replay_as_streams(spark, data_dir, "tx_outputs"), *static_tables, output_path
    ).awaitTermination()
    return alerts.alert_store(spark, output_path).read()
