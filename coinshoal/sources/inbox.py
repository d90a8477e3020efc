"""Landing tables for all ingested dump lines: one typed table per dump, plus a quarantine table."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coinshoal.functions.literals import create_local_df
from coinshoal.session import run_concurrently
from coinshoal.sources.raw_lines import (
    accepted_rows,
    validate_lines,
    line_counts,
    rejected_lines,
)
from coinshoal.sources.schemas import DUMP_KEYS, TABLES
from coinshoal.sources.store import Store
from coinshoal.sources.tables import Ledger

_QUARANTINE = "quarantine"
_INGEST_METADATA_COLUMNS = ("received_at", "batch_no")


class Inbox:
    """Five landing tables under one root. Every row keeps its ``line_id``, ``received_at`` and ``batch_no``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._tables = {
            name: Store(spark, f"{root}/{name}", partition_by=())
            for name in (*DUMP_KEYS, _QUARANTINE)
        }

    def create(self) -> None:
        """Create any missing tables so that they can be read before the first batch arrives."""
        empty_df = _validate_batch(
            create_local_df(self._spark, [], TABLES["dump_lines"]), 0
        )
        for name, df in _route_lines(empty_df).items():
            self._tables[name].create(df.schema)

    def receive(self, dump_lines: DataFrame, batch_no: int) -> None:
        """Validate a batch of lines and append each line to its target table.

        Batches may arrive out of order. The write is idempotent: tables that already contain the batch
        are skipped, so an interrupted call can be retried.
        """
        validated = _validate_batch(dump_lines, batch_no).persist()
        try:
            appends = [
                partial(self._tables[name].append, df, batch_no)
                for name, df in _route_lines(validated).items()
            ]
            run_concurrently(self._spark, *appends)
        finally:
            validated.unpersist()
        for table in self._tables.values():
            table.discard_own_leftovers()

    def receive_delivery(self, dump_lines: DataFrame, delivery_no: int) -> None:
        """Call ``receive`` for a manually numbered delivery. Raises if the number is reused for different lines."""
        for name, df in _route_lines(_validate_batch(dump_lines, delivery_no)).items():
            if self._tables[name].has_batch(delivery_no):
                existing_df = (
                    self._tables[name].read().filter(col("batch_no") == delivery_no)
                )
                if (
                    not df.drop("received_at")
                    .subtract(existing_df.drop("received_at"))
                    .isEmpty()
                ):
                    raise ValueError(
                        f"delivery {delivery_no} was received with other lines; give these a new number"
                    )
        self.receive(dump_lines, delivery_no)

    def accepted(
        self, only: Collection[int] | None = None, without: Collection[int] = ()
    ) -> Ledger:
        """Return the typed rows, optionally filtered by batch. May contain duplicate keys with conflicting values."""
        batch_no = col("batch_no")
        batch_filter = (
            ~batch_no.isin(*without)
            if only is None
            else batch_no.isin(*set(only) - set(without))
        )
        return Ledger(
            **{
                name: self._tables[name].read().filter(batch_filter)
                for name in DUMP_KEYS
            }
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined lines from all batches, with their rejection reasons."""
        return self._tables[_QUARANTINE].read()

    def daily_counts(self) -> DataFrame:
        """Count the stored valid and rejected lines per dump and ingestion date."""
        dfs = [self.rejected().select("dump_name", "received_at", "reason")] + [
            self._tables[name].read().select(lit(name), "received_at", lit(None))
            for name in DUMP_KEYS
        ]
        return line_counts(
            reduce(DataFrame.union, dfs),
            col("received_at").cast("date").alias("received_on"),
        )


def _validate_batch(dump_lines: DataFrame, batch_no: int) -> DataFrame:
    return validate_lines(dump_lines).withColumn(
        "batch_no", lit(batch_no).cast("bigint")
    )


def _route_lines(validated: DataFrame) -> dict[str, DataFrame]:
    accepted_by_dump = {
        name: accepted_rows(validated, name, *_INGEST_METADATA_COLUMNS)
        for name in DUMP_KEYS
    }
    return {
        **accepted_by_dump,
        _QUARANTINE: rejected_lines(validated, *_INGEST_METADATA_COLUMNS),
    }
