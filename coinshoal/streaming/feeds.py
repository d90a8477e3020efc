"""Helpers for reading Parquet folders as streams and starting streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coinshoal.sources.schemas import TABLES

_ROWS_PER_FILE = 2_000_000


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(TABLES[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(history: DataFrame, folder: str, table: str, n_batches: int) -> DataFrame:
    """Replay a static table as a new file stream, so that a query processes it in micro-batches.

    A batch holds at most one size-limited file per core, so a large table takes more than ``n_batches``.
    Rows are assigned to batches by a hash of all columns, which distributes them without a shuffle.
    """
    spark = history.sparkSession
    files_per_batch = max(
        min(history.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism), 1
    )
    for batch_id in range(n_batches):
        batch = history.filter(
            pmod(xxhash64(*history.columns), n_batches) == batch_id
        ).coalesce(files_per_batch)
        batch.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
            folder, mode="append"
        )
    return read_feed(spark, folder, table, files_per_batch)


def start(
    writer: DataStreamWriter, target: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if that is None, processes available data and stops."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", f"{target}/checkpoint")
        .trigger(**trigger)
        .start()
    )
