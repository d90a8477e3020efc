"""Arrow and NumPy helpers for executor-side functions that process chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 2 << 20
# Size of the Arrow batches sent to Python workers, unless the session configures its own.
BATCH_BYTES = 4 << 20
# An odd multiplier for polynomial hashes: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding each slice's last item, is below ``limit``."""
    split_points = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points, len(sizes)])
        if start < stop
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], payload_col: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch[payload_col]
        if pa.types.is_list(values.type):
            sizes = lengths(values) * values.type.value_type.byte_width
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, chunk_bytes))


def map_chunks(
    df: DataFrame,
    routine: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    payload_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``routine`` to each partition, in chunks holding about ``chunk_bytes`` of ``payload_col`` data.

    ``routine`` must yield its results as sequences of columns in ``schema`` order.

    Spark's default batch size is 64 MB, and a task holds several off-heap copies of a batch, so this sets
    a smaller size on the session if none is configured. The batch size does not affect results.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in routine(_iter_chunks(batches, payload_col, chunk_bytes)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Release cached allocator memory so the worker does not retain it while idle.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def sum_by_group(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the integers in each contiguous group."""
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def as_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per contiguous group of values."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def as_binary(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of each contiguous group of numbers."""
    byte_offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert strings or binary values to an array of Python ``bytes``."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


class Words(NamedTuple):
    """The words of a batch of texts, in order, dictionary-encoded as indices into a shared vocabulary."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, word_counts: Sequence[int]) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), np.asarray(word_counts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        return np.fromiter(
            map(xxh3_64_intdigest, as_bytes(self.vocabulary)), np.uint64
        )[self.codes]


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on runs of ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return Words.of(
        words if non_empty.all() else words.filter(non_empty),
        sum_by_group(non_empty, lengths(word_lists)),
    )


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Combine word hashes into one hash per short window of consecutive words."""
    window_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(np.max(widths, initial=0)):
        window_hashes = window_hashes * HASH_MULTIPLIER + hashes.take(
            starts + offset, mode="clip"
        ) * (offset < widths)
    return splitmix64(window_hashes)
