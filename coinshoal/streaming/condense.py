"""Streaming aggregation of each transaction as soon as all its legs have arrived."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, when
from pyspark.sql.streaming import StreamingQuery

from coinshoal.operators.condense import (
    HEADER_COLUMNS,
    PUBLISHED,
    Valuation,
    aggregate_legs,
)
from coinshoal.operators.dating import (
    build_block_calendar,
    join_block_dates,
    with_dates,
)
from coinshoal.operators.legs import union_legs, is_input
from coinshoal.operators.pricing import daily_prices
from coinshoal.operators.skew import lookup, apply_per_key, with_group_totals
from coinshoal.sources.id_ranges import Batch, RangeIndexedStore, SortedTable
from coinshoal.sources.scratch import materialize, snapshot
from coinshoal.sources.store import Store
from coinshoal.streaming.feeds import start

_DECLARED_COLUMNS = (*HEADER_COLUMNS[1:], "n_inputs", "n_outputs")


def transaction_store(
    spark: SparkSession, target: str, **build_params: object
) -> Store:
    """Return the store of completed transactions written by ``condense_stream``."""
    return Store(spark, f"{target}/transactions", **build_params)


def condense_stream(
    inputs: DataFrame,
    outputs: DataFrame,
    tx_overview: DataFrame,
    blocks: DataFrame,
    price_book: DataFrame,
    target: str,
    interval: str | None = None,
    valuation: Valuation = PUBLISHED,
) -> StreamingQuery:
    """Write each transaction to its year partition exactly once, when all its declared legs have arrived.

    Legs of incomplete transactions are buffered in a table rather than in per-key state. This spreads a
    transaction of any size across tasks and retains no state once it is written: late duplicate legs are
    detected against the written partitions. Legs not declared in ``tx_overview`` are dropped.
    """
    spark = inputs.sparkSession
    completed = RangeIndexedStore(
        transaction_store(spark, target, valuation=asdict(valuation), zone="UTC")
    )
    pending = RangeIndexedStore(Store(spark, f"{target}/waiting", partition_by=()))
    two_sided_txs = tx_overview.filter("n_inputs > 0 AND n_outputs > 0")
    overview = join_block_dates(two_sided_txs, blocks).select(
        "tx_id", *_DECLARED_COLUMNS
    )
    headers = SortedTable(overview)
    prices = materialize(daily_prices(build_block_calendar(blocks), price_book))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if pending.store.has_batch(batch_id):
            return
        with Batch.of(batch_df) as batch:
            pending_folders = pending.folders_around(batch)
            written_txs = completed.around(batch)
            candidates = pending.store.read_folders(pending_folders).unionByName(
                batch.rows, allowMissingColumns=True
            )
            legs = snapshot(
                _with_completeness(
                    candidates, headers.around(batch), written_txs.select("tx_id")
                )
            )
        complete, incomplete = (
            legs.frame.filter(cond).drop("complete")
            for cond in ("complete", "NOT complete")
        )
        # A failure between these commits replays the batch, which then skips the transactions already written.
        completed.store.append(aggregate_legs(complete, prices, valuation), batch_id)
        pending.store.append(incomplete, batch_id, instead_of=pending_folders)
        completed.store.discard_own_leftovers()
        pending.store.discard_own_leftovers()
        legs.discard()

    stream = union_legs(inputs, outputs)
    pending.store.create(with_dates(stream, overview, *_DECLARED_COLUMNS).schema)
    completed.store.create(
        aggregate_legs(pending.store.read_folders([]), prices, valuation).schema
    )
    return start(stream.writeStream.foreachBatch(process_batch), target, interval)


def _with_completeness(
    legs: DataFrame, transactions: DataFrame, written_ids: DataFrame
) -> DataFrame:
    """Deduplicate the declared legs of unwritten transactions and add a ``complete`` flag, in one shuffle.

    Buffered legs already carry their transaction's header columns; new legs get them from ``transactions``.
    """
    headers = transactions.toDF(
        "tx_id", *(f"offered_{name}" for name in _DECLARED_COLUMNS)
    )
    header_exprs = {
        name: coalesce(name, f"offered_{name}") for name in _DECLARED_COLUMNS
    }
    n_declared = when(is_input(), col("n_inputs")).otherwise(col("n_outputs"))

    def select_declared(df: DataFrame, join: Callable[..., DataFrame]) -> DataFrame:
        joined = join(
            join(df, written_ids, "tx_id", "left_anti"), headers, "tx_id", "left"
        ).withColumns(header_exprs)
        return (
            joined.filter((col("seq") >= 0) & (col("seq") < n_declared))
            .select(legs.columns)
            .distinct()
        )

    n_legs = count("*").over(Window.partitionBy("tx_id"))
    legs_with_counts = apply_per_key(
        legs,
        "tx_id",
        steps=lambda df: select_declared(
            df, lambda left, *args: left.join(*args)
        ).withColumn("n_legs", n_legs),
        hot_steps=lambda df: with_group_totals(
            select_declared(df, lookup), ["tx_id"], n_legs=count("*")
        ),
    )
    return legs_with_counts.selectExpr(
        *legs.columns, "n_legs - n_inputs = n_outputs AS complete"
    )
