"""File pruning by ``tx_id`` range, so that the cost of a read scales with the size of the batch.

Transaction ids increase over time, so a batch covers a few narrow id ranges even with late-arriving rows.
"""

from bisect import bisect_left
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, lit

from coinshoal.functions.literals import create_local_df
from coinshoal.sources.scratch import Snapshot, scratch_path, snapshot
from coinshoal.sources.store import Store

ROWS_PER_FILE = 2_000_000

_MAX_SPANS = 1_024


@dataclass(frozen=True)
class Batch:
    """A materialized batch and the sorted, inclusive (min, max) ranges that cover its ``tx_id`` values."""

    stored: Snapshot
    spans: list[tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame) -> "Batch":
        stored = snapshot(df, low=F.min("tx_id"), high=F.max("tx_id"))
        if not stored.n_rows:
            return cls(stored, [])
        bucket_width = (
            stored.measures["high"] - stored.measures["low"]
        ) // _MAX_SPANS + 1
        ranges_df = stored.frame.groupBy(expr(f"tx_id div {bucket_width}L")).agg(
            F.min("tx_id"), F.max("tx_id")
        )
        return cls(stored, sorted((low, high) for _, low, high in ranges_df.collect()))

    def subset(self, df: DataFrame) -> "Batch":
        """Materialize other rows of the same transactions as a new batch, reusing this batch's id ranges."""
        return Batch(snapshot(df), self.spans)

    def __enter__(self) -> "Batch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stored.discard()

    @property
    def rows(self) -> DataFrame:
        return self.stored.frame

    def overlaps(self, low: int, high: int) -> bool:
        index = bisect_left(self.spans, low, key=lambda span: span[1])
        return index < len(self.spans) and self.spans[index][0] <= high

    def bounds(self) -> Column:
        """Return a ``tx_id`` range predicate that can be pushed down to skip Parquet row groups."""
        return (
            col("tx_id").between(self.spans[0][0], self.spans[-1][1])
            if self.spans
            else lit(False)
        )


def _id_ranges_by_file(df: DataFrame) -> dict[str, tuple[int, int]]:
    ranges_df = df.groupBy(input_file_name()).agg(F.min("tx_id"), F.max("tx_id"))
    return {unquote(file): (low, high) for file, low, high in ranges_df.collect()}


class SortedTable:
    """A static table, written once and sorted by ``tx_id`` for repeated range lookups."""

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._schema = df.schema
        path = scratch_path(self._spark, "sorted")
        unsorted = snapshot(df)
        unsorted.frame.orderBy("tx_id").write.option(
            "maxRecordsPerFile", ROWS_PER_FILE
        ).parquet(path)
        unsorted.discard()
        self._ranges = _id_ranges_by_file(self._read(path))

    def around(self, batch: Batch) -> DataFrame:
        """Read all rows for the batch's transactions. The result may also include rows with nearby ids."""
        files = [
            file for file, id_range in self._ranges.items() if batch.overlaps(*id_range)
        ]
        return self._read(*files).filter(batch.bounds())

    def _read(self, *paths: str) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        return (
            reader.parquet(*paths)
            if paths
            else create_local_df(self._spark, [], self._schema)
        )


class RangeIndexedStore:
    """A ``tx_id`` range index over a store that batches append to. Ranges are computed once per folder."""

    def __init__(self, store: Store):
        self.store = store
        self._ranges: dict[str, list[tuple[int, int]]] = {}

    def folders_around(self, batch: Batch) -> list[str]:
        """Return the folders whose id ranges overlap the batch."""
        folders = self.store.folders()
        if new := [folder for folder in folders if folder not in self._ranges]:
            files = _id_ranges_by_file(self.store.read_folders(new))
            self._ranges |= {
                folder: [ids for file, ids in files.items() if f"/{folder}/" in file]
                for folder in new
            }
        self._ranges = {folder: self._ranges[folder] for folder in folders}
        return [
            folder
            for folder, ranges in self._ranges.items()
            if any(batch.overlaps(*ids) for ids in ranges)
        ]

    def around(self, batch: Batch) -> DataFrame:
        """Read all stored rows for the batch's transactions. The result may also include rows with nearby ids."""
        return self.store.read_folders(self.folders_around(batch)).filter(
            batch.bounds()
        )
