"""Streaming alerts for very large transactions and for payments to reported addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coinshoal.functions.centroids import BIG_FISH
from coinshoal.functions.dates import to_utc_time
from coinshoal.jobs.classify import load_model
from coinshoal.jobs.condense import get_stored_valuation
from coinshoal.operators.condense import (
    HEADER_COLUMNS,
    PUBLISHED,
    Valuation,
    value_summaries,
)
from coinshoal.operators.dating import (
    build_block_calendar,
    join_block_dates,
    with_dates,
)
from coinshoal.operators.labels import normalize_labels
from coinshoal.operators.legs import union_legs, summarise_legs
from coinshoal.operators.pricing import daily_prices
from coinshoal.operators.skew import lookup, anti_join_history
from coinshoal.sources.id_ranges import Batch, RangeIndexedStore, SortedTable
from coinshoal.sources.schemas import column_types
from coinshoal.sources.scratch import materialize
from coinshoal.sources.store import Store
from coinshoal.sources.tables import Ledger
from coinshoal.streaming.feeds import start

_BIG_FISH_ALERT_SCHEMA = "tx_id bigint, year int, month int, day int, in_addr bigint, usd double, centroid double"


def alert_store(spark: SparkSession, target: str) -> Store:
    """Return the store that this module's jobs write their alerts to."""
    return Store(spark, f"{target}/alerts", partition_by=())


def watch_big_fish(
    ledger: Ledger,
    price_book: DataFrame,
    models: str,
    target: str,
    interval: str | None = None,
    valuation: Valuation = PUBLISHED,
) -> StreamingQuery:
    """Emit an alert for each incoming transaction that the previous year's stored model classifies as Big Fish.

    The ledger's ``tx_overview`` is the streaming source; its other tables are static. Legs are netted
    once at startup. Models fitted with a different valuation are rejected.
    """
    spark = price_book.sparkSession
    model = load_model(spark, models)
    alerts = alert_store(spark, target)
    get_stored_valuation(Store(spark, f"{models}/models"), valuation)
    # Alerts do not include recipients, so skip aggregating the recipient lists.
    netted_df = summarise_legs(
        union_legs(ledger.tx_inputs, ledger.tx_outputs)
    ).withColumn("out_addrs", lit(""))
    summaries = SortedTable(netted_df)
    prices = materialize(daily_prices(build_block_calendar(ledger.blocks), price_book))

    def detect_big_fish(batch: Batch) -> DataFrame:
        dated_df = summaries.around(batch).join(
            join_block_dates(batch.rows, ledger.blocks).select(*HEADER_COLUMNS), "tx_id"
        )
        classified_df = model.assign(
            value_summaries(dated_df, prices, valuation), years_back=1
        )
        return classified_df.filter(col("class_name") == BIG_FISH).select(
            *column_types(_BIG_FISH_ALERT_SCHEMA)
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with Batch.of(batch_df) as batch:
            alerts.append(detect_big_fish(batch), batch_no)
        alerts.discard_own_leftovers()

    alerts.create(StructType.fromDDL(_BIG_FISH_ALERT_SCHEMA))
    return start(
        ledger.tx_overview.writeStream.foreachBatch(process_batch), target, interval
    )


def watch_labelled_payments(
    outputs: DataFrame,
    tx_overview: DataFrame,
    blocks: DataFrame,
    address_book: DataFrame,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """For each incoming output, emit one alert per label reported for its address as of the block timestamp.

    Reports without a timestamp always apply. Outputs are deduplicated against the stored alerts,
    so the job keeps no state for the many outputs that match no label.
    """
    tx_timestamps = join_block_dates(tx_overview, blocks).select("tx_id", "block_ts")
    alerts = RangeIndexedStore(alert_store(outputs.sparkSession, target))
    timestamp_table = SortedTable(tx_timestamps)
    valid_from = when(bool_and(col("reported_at").isNotNull()), F.min("reported_at"))
    watchlist = materialize(
        normalize_labels(address_book)
        .groupBy("addr_id", "addr_label")
        .agg(valid_from.alias("since"))
    )

    def build_alerts(labelled_outputs: DataFrame, transactions: DataFrame) -> DataFrame:
        dated_df = with_dates(labelled_outputs, transactions, "block_ts")
        active_df = dated_df.filter(
            col("since").isNull() | (col("since") <= to_utc_time("block_ts"))
        )
        return active_df.select(
            "tx_id", "seq", "addr_label", "addr_id", "value_sat", "block_ts"
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with Batch.of(lookup(batch_df, watchlist, "addr_id").distinct()) as batch:
            new_matches = anti_join_history(
                batch.rows, alerts.around(batch), ["tx_id", "seq", "addr_label"]
            )
            alerts.store.append(
                build_alerts(new_matches, timestamp_table.around(batch)), batch_no
            )
        alerts.store.discard_own_leftovers()

    alerts.store.create(
        build_alerts(lookup(outputs, watchlist, "addr_id"), tx_timestamps).schema
    )
    return start(outputs.writeStream.foreachBatch(process_batch), target, interval)
