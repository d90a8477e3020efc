"""Parquet tables with atomic appends and overwrites.

A store is a Snappy-compressed Parquet table partitioned by year, plus a commit log::

    <root>/year=2011/write_id=<id>/part-*.snappy.parquet
    <root>/_commits/0000000007.json

Each write goes to new folders and becomes visible only when the next commit file lists them.
Readers therefore never see partial writes, and a job can read the partitions that it overwrites.
Files from earlier runs are never deleted; ``Store.retire_unused`` archives them in a folder that
plain Parquet readers ignore. Concurrent writers are not supported.
"""

import json
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by
from pyspark.sql.types import StructType

from coinshoal.functions.literals import create_local_df
from coinshoal.sources.filesystem import Folder

Years = Sequence[int] | None

GRACE_SECONDS = 3_600

_WRITE_ID = "write_id"
_RETIRED = "_retired"


class YearsAlreadyStoredError(FileExistsError):
    """Raised when a job tries to add year partitions that already exist in its target."""


class SettingsMismatchError(ValueError):
    """Raised when a job's settings, such as its valuation, differ from those recorded for the stored data."""


@dataclass
class _Commit:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    complete_years: list[int] = field(default_factory=list)
    batches: list[list[int]] = field(default_factory=list)
    """Committed batch numbers, encoded as inclusive [first, last] ranges."""
    settings: dict = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> "_Commit":
        fields = json.loads(text)
        # Backward compatibility: version 0.1 recorded only the highest batch number.
        if (max_batch_no := fields.pop("batch_no", -1)) >= 0:
            fields["batches"] = [[0, max_batch_no]]
        return cls(**fields)

    @property
    def file(self) -> str:
        return f"_commits/{self.number:010d}.json"


def _merge_into_ranges(
    ranges: Iterable[list[int]], numbers: Iterable[int]
) -> list[list[int]]:
    merged = []
    for first, last in sorted([*ranges, *([number, number] for number in numbers)]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def year_of(folder: str) -> int:
    """Parse the year partition value from a path returned by ``Store.folders``."""
    return int(folder.split("/")[0].removeprefix("year="))


def filter_years(df: DataFrame, years: Years) -> DataFrame:
    """Filter to the given years, or return all rows if ``years`` is None."""
    return df if years is None else df.filter(col("year").isin(list(years)))


class Store:
    """A table with atomic writes, either unpartitioned or partitioned by ``year`` and optional further columns.

    ``settings`` is the configuration used to produce this instance's rows. The first write records it,
    and later writes with different values are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = ("year",),
        **settings: object,
    ):
        self._made_with = settings
        self._spark = spark
        self._root = Folder(spark, root)
        self._partition_by = list(partition_by)
        self._made_here: set[str] = set()
        self._unused_since: dict[str, float] = {}

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the store does not exist."""
        return self._latest().number

    def folders(self) -> list[str]:
        """Return the data folders in the latest commit, relative to the root."""
        return self._latest().folders

    def years(self) -> list[int]:
        """Return the years that contain data."""
        return sorted({year_of(folder) for folder in self.folders()})

    def complete_years(self) -> list[int]:
        """Return the years that were fully written, including empty ones."""
        return self._latest().complete_years

    def batches(self) -> set[int]:
        """Return all committed batch numbers, regardless of arrival order."""
        return {
            batch_no
            for first, last in self._latest().batches
            for batch_no in range(first, last + 1)
        }

    def has_batch(self, batch_no: int) -> bool:
        return any(first <= batch_no <= last for first, last in self._latest().batches)

    def settings(self) -> dict:
        """Return the settings used to produce the stored data."""
        return self._latest().settings

    def setting(self, name: str, expected: object = None) -> object:
        """Return a setting, validated against ``expected`` if given. ``expected`` is required if none is recorded."""
        recorded = self.settings().get(name, expected)
        if recorded is None:
            raise SettingsMismatchError(
                f"{self._root.location} has no {name} on record, so it must be given"
            )
        if expected not in (None, recorded):
            raise SettingsMismatchError(
                f"{self._root.location} was made with the {name} {recorded}, not {expected}"
            )
        return recorded

    def read(self, years: Years = None) -> DataFrame:
        """Read the latest version, optionally limited to ``years``. Partitions are pruned before file listing."""
        return self._read(lambda folder: years is None or year_of(folder) in years)

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given ``folders`` from the latest version."""
        return self._read(set(folders).__contains__)

    def files(self, years: Years = None) -> DataFrame:
        """Return the year, path, size in bytes and row count of each current data file."""
        _, scan = self._scan(lambda folder: years is None or year_of(folder) in years)
        if scan is None:
            return create_local_df(
                self._spark,
                [],
                "year int, file_path string, n_bytes bigint, n_rows bigint",
            )
        by_file = scan.groupBy(
            "year", "_metadata.file_path", col("_metadata.file_size").alias("n_bytes")
        )
        return by_file.agg(count("*").alias("n_rows"))

    def create(self, schema: StructType) -> None:
        """Create an empty store with the given schema if it does not exist."""
        commit = self._latest()
        if commit.schema is None:
            self._publish(commit, schema, [])

    def add(self, df: DataFrame, years: Years = None, rebalance: bool = True) -> None:
        """Write new year partitions, by default all years in ``df``. Raises if any already contains data.

        If ``rebalance`` is False, the DataFrame's existing partitioning determines the file layout.
        """
        if self.folders():
            self.refuse_stored(get_distinct_years(df) if years is None else years)
        commit = self._latest()
        new_folders = self._write(filter_years(df, years), rebalance)
        self._publish(
            commit,
            df.schema,
            commit.folders + new_folders,
            self._finished(years, new_folders),
        )

    def refuse_stored(self, years: Iterable[int]) -> None:
        """Raise if any of the years already contains data, so that a job can fail fast."""
        conflicts = sorted(set(years) & set(self.years()))
        if conflicts:
            raise YearsAlreadyStoredError(
                f"{self._root.location} already holds the years {conflicts}"
            )

    def require_complete(self, years: Iterable[int]) -> None:
        """Raise unless all the years were written, so that a missing partition is not mistaken for an empty one."""
        missing = sorted(set(years) - {*self.complete_years(), *self.years()})
        if missing:
            raise FileNotFoundError(f"{self._root.location} lacks the years {missing}")

    def replace(
        self,
        df: DataFrame,
        years: Years = None,
        rebalance: bool = True,
        batches: Iterable[int] = (),
    ) -> None:
        """Overwrite the given year partitions, or the whole table, with ``df``. Other partitions are untouched.

        ``batches`` are recorded as applied in the same commit.
        """
        commit = self._latest()
        retained_folders = (
            []
            if years is None
            else [name for name in commit.folders if year_of(name) not in years]
        )
        new_folders = self._write(filter_years(df, years), rebalance)
        self._publish(
            commit,
            df.schema,
            retained_folders + new_folders,
            self._finished(years, new_folders),
            batches,
        )

    def append(
        self, df: DataFrame, batch_no: int | None = None, instead_of: Sequence[str] = ()
    ) -> None:
        """Append rows, replacing any folders in ``instead_of``. Idempotent when ``batch_no`` is given."""
        if batch_no is None or not self.has_batch(batch_no):
            commit = self._latest()
            folders = [*set(commit.folders) - set(instead_of), *self._write(df)]
            self._publish(
                commit,
                df.schema,
                folders,
                batches=[] if batch_no is None else [batch_no],
            )

    def unused_folders(self) -> list[str]:
        """Return the paths of overwritten or uncommitted data that the latest commit does not reference."""
        return [self._root.path(name) for name in self._unused()]

    def retire_unused(self) -> list[str]:
        """Archive the ``unused_folders`` under ``_retired`` and return their new paths. Nothing is deleted.

        A plain Parquet read of the store, or of a year partition, then returns exactly the current rows.
        Call this only when no job is writing to the store or reading an older version of it.
        """
        if not self.version:
            raise FileNotFoundError(f"no store at {self._root.location}")
        return [self._root.move(name, f"{_RETIRED}/{name}") for name in self._unused()]

    def discard_own_leftovers(self, grace_seconds: float = GRACE_SECONDS) -> None:
        """Delete obsolete files written by this instance to limit storage growth in long-running streams.

        Readers may still be active, so deletion waits for the grace period after a path is first seen unreferenced.
        """
        commit, now = self._latest(), time.monotonic()
        for name in self._made_here - {commit.file, *commit.folders}:
            if now - self._unused_since.setdefault(name, now) >= grace_seconds:
                self._root.remove(name)
                self._made_here.remove(name)
                del self._unused_since[name]

    def _latest(self) -> _Commit:
        commit_files = self._root.glob("_commits/*.json")
        return (
            _Commit.parse(self._root.read_text(commit_files[-1]))
            if commit_files
            else _Commit()
        )

    def _unused(self) -> list[str]:
        return sorted(set(self._folders_of("*")) - set(self.folders()))

    def _read(self, folder_filter: Callable[[str], bool]) -> DataFrame:
        schema, scan = self._scan(folder_filter)
        return (
            create_local_df(self._spark, [], schema)
            if scan is None
            else scan.select(schema.names)
        )

    def _scan(
        self, folder_filter: Callable[[str], bool]
    ) -> tuple[StructType, DataFrame | None]:
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"no store at {self._root.location}")
        schema = StructType.fromJson(commit.schema)
        paths = [
            self._root.path(name) for name in commit.folders if folder_filter(name)
        ]
        reader = self._spark.read.schema(schema).option("basePath", self._root.location)
        return schema, reader.parquet(*paths) if paths else None

    def _folders_of(self, write_id: str) -> list[str]:
        return self._root.glob(
            "".join(f"{column}=*/" for column in self._partition_by)
            + f"{_WRITE_ID}={write_id}"
        )

    def _finished(self, years: Years, new_folders: list[str]) -> Sequence[int]:
        if years is not None:
            return years
        return [year_of(name) for name in new_folders] if self._partition_by else []

    def _write(self, df: DataFrame, rebalance: bool = True) -> list[str]:
        for name, value in self._made_with.items():
            self.setting(name, value)
        write_id = f"w{uuid4().hex}"
        if rebalance and self._partition_by:
            # Split large partitions across tasks, and avoid writing many small files for small ones.
            df = df.hint("rebalance", *self._partition_by)
        df.withColumn(_WRITE_ID, lit(write_id)).write.parquet(
            self._root.location,
            mode="append",
            partitionBy=[*self._partition_by, _WRITE_ID],
            compression="snappy",
        )
        new_folders = self._folders_of(write_id)
        self._made_here.update(new_folders)
        return new_folders

    def _publish(
        self,
        previous: _Commit,
        schema: StructType,
        folders: list[str],
        complete_years: Iterable[int] = (),
        batches: Iterable[int] = (),
    ) -> None:
        shares_files = not set(previous.folders).isdisjoint(folders)
        if (
            shares_files
            and StructType.fromJson(previous.schema).simpleString()
            != schema.simpleString()
        ):
            raise ValueError(
                f"{self._root.location} holds other columns than {schema.simpleString()}"
            )
        commit = _Commit(
            number=previous.number + 1,
            schema=schema.jsonValue(),
            folders=sorted(folders),
            complete_years=sorted({*previous.complete_years, *complete_years}),
            batches=_merge_into_ranges(previous.batches, batches),
            settings={**self._made_with, **previous.settings},
        )
        self._root.publish_text(commit.file, json.dumps(asdict(commit)))
        self._made_here.add(commit.file)


def get_distinct_years(df: DataFrame) -> list[int]:
    """Return the distinct years in a DataFrame in ascending order."""
    return sorted(row.year for row in df.select("year").distinct().collect())


def _latest_value(column: str) -> Column:
    return max_by(column, "layer")


class KeyedStore:
    """A merge-on-read table with one current row per key.

    Each upsert writes only the changed rows as a new layer, and reads select the latest row per key.
    Layers are compacted once there are more than ``max_layers``. Columns in ``combine`` are instead
    aggregated (for example, summed) over all values upserted for the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        max_layers: int = 16,
        combine: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        self._combine = combine or {}
        self._store = Store(spark, root, partition_by=())
        self._key = list(key)
        self._max_layers = max_layers

    def exists(self) -> bool:
        return self._store.version > 0

    def batches(self) -> set[int]:
        return self._store.batches()

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not exist."""
        self._store.create(schema)

    def read(self) -> DataFrame:
        """Merge the layers and return the current row for each key."""
        layers = self._store.read()
        columns = [name for name in layers.columns if name != "layer"]
        if len(self._store.folders()) <= 1:
            return layers.select(columns)
        aggs = [
            self._combine.get(name, _latest_value)(name).alias(name)
            for name in columns
            if name not in self._key
        ]
        return layers.groupBy(self._key).agg(*aggs).select(columns)

    def upsert(self, changes: DataFrame, batch_no: int | None = None) -> None:
        """Insert or update rows. Keys in ``changes`` must be unique. Idempotent when ``batch_no`` is given."""
        layer = self._store.version
        self._store.append(changes.withColumn("layer", lit(layer)), batch_no)
        if len(self._store.folders()) > self._max_layers:
            self._store.replace(self.read().withColumn("layer", lit(layer)))

    def discard_own_leftovers(self, grace_seconds: float = GRACE_SECONDS) -> None:
        """Delete layers written by this instance that have since been compacted."""
        self._store.discard_own_leftovers(grace_seconds)
