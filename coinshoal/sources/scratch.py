"""Intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive executor
loss, allow column pruning downstream, and give the planner accurate size statistics.
"""

import tempfile
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from coinshoal.sources.filesystem import Folder
from coinshoal.sources.tables import write_table

_RUN_FOLDER = f"coinshoal-{uuid4().hex}"
_local_setup_lock = threading.Lock()
# Parquet v2 pages store integers with delta encoding and bit packing.
_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    with _local_setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="coinshoal-"))
        return sc.getCheckpointDir()


def _unique_relative_path(prefix: str) -> str:
    return f"{_RUN_FOLDER}/{prefix}-{uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in this run's scratch directory."""
    return f"{get_checkpoint_dir(spark)}/{_unique_relative_path(prefix)}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory. Results that were not saved become unreadable."""
    Folder(spark, get_checkpoint_dir(spark)).remove(_RUN_FOLDER)


def materialize(frame: DataFrame, packed: bool = False) -> DataFrame:
    """Materialize a DataFrame for reuse. ``packed`` compresses tables of ids and counts much better."""
    return write_table(
        frame,
        scratch_path(frame.sparkSession, "table"),
        **(_COMPRESSION_OPTIONS if packed else {}),
    )


@dataclass(frozen=True)
class Snapshot:
    """A materialized step of an iterative job, with the metrics observed during the write."""

    frame: DataFrame
    n_rows: int
    measures: dict[str, Any]
    _name: str

    def discard(self) -> None:
        """Delete the snapshot's files. Call only once it has no remaining readers."""
        spark = self.frame.sparkSession
        Folder(spark, get_checkpoint_dir(spark)).remove(self._name)


def snapshot(frame: DataFrame, packed: bool = False, **measures: Column) -> Snapshot:
    """Materialize a DataFrame, computing its row count and the given aggregates in the same pass."""
    relative_path = _unique_relative_path("step")
    observation = Observation()
    agg_exprs = [
        expr.alias(name) for name, expr in {"n_rows": count("*"), **measures}.items()
    ]
    path = f"{get_checkpoint_dir(frame.sparkSession)}/{relative_path}"
    df = write_table(
        frame.observe(observation, *agg_exprs),
        path,
        **(_COMPRESSION_OPTIONS if packed else {}),
    )
    metrics = dict(observation.get)
    return Snapshot(df, metrics.pop("n_rows"), metrics, relative_path)


@dataclass(frozen=True)
class BucketedTable:
    """A table that Spark can join and aggregate on its bucket key without a shuffle."""

    frame: DataFrame
    _name: str

    def discard(self) -> None:
        """Delete the table's files. Call only once it has no remaining readers."""
        spark = self.frame.sparkSession
        Folder(spark, get_checkpoint_dir(spark)).remove(self._name)


def materialize_bucketed(
    frame: DataFrame, key: Sequence[str], n_buckets: int
) -> BucketedTable:
    """Materialize a DataFrame that has ``n_buckets`` partitions by ``key``, preserving its partitioning.

    Bucketed reads require a catalog table. It is dropped immediately, which leaves the files in place.
    Sorted keys compress so well that Spark underestimates the table's size, so joins to it need a hint.
    """
    spark = frame.sparkSession
    relative_path = _unique_relative_path("buckets")
    table_name = f"coinshoal_{uuid4().hex}"
    options = {
        "path": f"{get_checkpoint_dir(spark)}/{relative_path}",
        **_COMPRESSION_OPTIONS,
    }
    try:
        frame.write.bucketBy(n_buckets, *key).sortBy(*key).saveAsTable(
            table_name, format="parquet", **options
        )
        return BucketedTable(
            spark.table(table_name).select(frame.columns), relative_path
        )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
