"""Running totals, upserted into a table after every batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coinshoal.functions.amounts import sum_where
from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.operators.dating import join_block_dates
from coinshoal.operators.legs import union_legs, is_input
from coinshoal.operators.skew import lookup, anti_join_history
from coinshoal.sources.id_ranges import Batch, RangeIndexedStore, SortedTable
from coinshoal.sources.store import KeyedStore, Store
from coinshoal.streaming.feeds import start

_ACTIVITY_SCHEMA = "tx_date date, n_outputs bigint, total_sat bigint, max_sat bigint, minted_sat bigint"
_BALANCE_SCHEMA = "addr_id bigint, received_sat bigint, spent_sat bigint, balance_sat bigint, n_legs bigint"


def activity_table(spark: SparkSession, target: str) -> KeyedStore:
    """Return the store of daily totals maintained by ``track_daily_activity``."""
    aggregations = {
        "n_outputs": F.sum,
        "total_sat": F.sum,
        "max_sat": F.max,
        "minted_sat": F.sum,
    }
    return KeyedStore(spark, f"{target}/days", key=["tx_date"], combine=aggregations)


def balance_table(spark: SparkSession, target: str) -> KeyedStore:
    """Return the store of address balances maintained by ``track_balances``."""
    aggregations = dict.fromkeys(
        ("received_sat", "spent_sat", "balance_sat", "n_legs"), F.sum
    )
    return KeyedStore(
        spark, f"{target}/balances", key=["addr_id"], combine=aggregations
    )


def track_daily_activity(
    outputs: DataFrame,
    tx_overview: DataFrame,
    blocks: DataFrame,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the output count and the total, maximum and minted output value per day."""
    tx_dates = SortedTable(
        join_block_dates(tx_overview, blocks).select("tx_id", "tx_date", "n_inputs")
    )
    agg_exprs = aliased_exprs(
        n_outputs="count(*)",
        total_sat="sum(value_sat)",
        max_sat="max(value_sat)",
        minted_sat="sum(if(n_inputs = 0, value_sat, 0))",
    )

    def aggregate_by_day(batch: Batch) -> DataFrame:
        return (
            lookup(batch.rows, tx_dates.around(batch), "tx_id")
            .groupBy("tx_date")
            .agg(*agg_exprs)
        )

    activity = activity_table(outputs.sparkSession, target)
    activity.create(StructType.fromDDL(_ACTIVITY_SCHEMA))
    return _accumulate_totals(
        outputs, ["tx_id", "seq"], aggregate_by_day, activity, target, interval
    )


def track_balances(
    inputs: DataFrame, outputs: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the amounts received and spent, the balance and the leg count per address."""
    received = sum_where(~is_input(), "value_sat")
    spent = sum_where(is_input(), "value_sat")

    def aggregate_by_address(batch: Batch) -> DataFrame:
        return batch.rows.groupBy("addr_id").agg(
            received.alias("received_sat"),
            spent.alias("spent_sat"),
            (received - spent).alias("balance_sat"),
            count("*").alias("n_legs"),
        )

    balances = balance_table(inputs.sparkSession, target)
    balances.create(StructType.fromDDL(_BALANCE_SCHEMA))
    legs = union_legs(inputs, outputs).filter(col("addr_id").isNotNull())
    return _accumulate_totals(
        legs,
        ["tx_id", "is_input", "seq"],
        aggregate_by_address,
        balances,
        target,
        interval,
    )


def _accumulate_totals(
    stream: DataFrame,
    key_columns: Sequence[str],
    aggregate: Callable[[Batch], DataFrame],
    totals: KeyedStore,
    target: str,
    interval: str | None,
) -> StreamingQuery:
    """Deduplicate each batch against the keys of earlier batches, aggregate it and upsert it into ``totals``."""
    seen_keys = RangeIndexedStore(
        Store(stream.sparkSession, f"{target}/seen", partition_by=())
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and not seen_keys.store.has_batch(batch_id - 1):
            raise RuntimeError(
                f"{target} lacks the keys of earlier batches, so repeats would count twice"
            )
        with (
            Batch.of(batch_df.distinct()) as batch,
            batch.subset(
                anti_join_history(batch.rows, seen_keys.around(batch), key_columns)
            ) as deduplicated,
        ):
            # A failure between these commits replays the batch, and the upsert then skips it by batch id.
            totals.upsert(aggregate(deduplicated), batch_id)
            seen_keys.store.append(deduplicated.rows.select(*key_columns), batch_id)
        totals.discard_own_leftovers()
        seen_keys.store.discard_own_leftovers()

    seen_keys.store.create(stream.select(*key_columns).schema)
    return start(stream.writeStream.foreachBatch(process_batch), target, interval)
