"""Flat token files: contiguous little-endian token IDs, with each document terminated by an end ID.

These files have no index. To find document boundaries, each block of a file is scanned for end IDs
independently, and a prefix scan over per-block summaries resolves the documents that span blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode

from coinshoal.llm.arrays import as_binary, as_lists, lengths, map_chunks
from coinshoal.llm.byte_bpe import Vocabulary, encoding
from coinshoal.llm.documents import select_keyed_texts
from coinshoal.llm.tokens import compose_chunk_functions
from coinshoal.sources.scratch import materialize

BLOCK_TOKENS = 4 << 20


def write_token_files(
    tokens: DataFrame, output_path: str, end_id: int, id_bytes: int = 2
) -> None:
    """Write the ``ids`` column to a new directory, one file per partition, preserving row order.

    A null list is an empty document. An ID that is null, out of range or equal to ``end_id`` fails the job.
    """
    packed = map_chunks(
        tokens.select("ids"),
        partial(_pack_ids, end_id=end_id, id_bytes=id_bytes),
        "bytes binary",
        "ids",
    )
    _write_packed(packed, output_path, end_id.to_bytes(id_bytes, "little"))


def encode_to_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_path: str,
    end_id: int,
    id_bytes: int = 2,
) -> None:
    """Run the equivalent of ``byte_bpe.encode`` and ``write_token_files``, encoding and packing in the same worker."""
    encode_and_pack = compose_chunk_functions(
        encoding(docs.sparkSession, vocabulary),
        partial(_pack_ids, end_id=end_id, id_bytes=id_bytes),
    )
    packed = map_chunks(
        select_keyed_texts(docs).drop("text_crc"), encode_and_pack, "bytes binary"
    )
    _write_packed(packed, output_path, end_id.to_bytes(id_bytes, "little"))


def _write_packed(packed: DataFrame, output_path: str, terminator: bytes) -> None:
    # The text writer emits each value's bytes followed by the line separator, which is set to the end ID.
    writer = packed.select(col("bytes").cast("string")).write.option(
        "encoding", "ISO-8859-1"
    )
    writer.text(output_path, compression="none", lineSep=terminator.decode("latin-1"))


def _pack_ids(
    chunks: Iterator[pa.RecordBatch], end_id: int, id_bytes: int
) -> Iterator[tuple]:
    dtype = np.dtype(f"<u{id_bytes}")
    for chunk in chunks:
        ids = chunk["ids"].flatten().cast(pa.from_numpy_dtype(dtype)).to_numpy()
        if (ids == end_id).any():
            raise ValueError(f"a document holds the end id {end_id}")
        yield (as_binary(ids, lengths(chunk["ids"])),)


def count_tokens(
    spark: SparkSession,
    input_path: str,
    end_id: int,
    id_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the token files at ``input_path``, for any file or document size.

    The columns are ``file``, ``doc_no`` and ``start`` (both zero-based within the file), ``n_tokens``
    (excluding the end ID) and ``closed``. Tokens after a file's last end ID count as a document with
    ``closed`` false. Two consecutive end IDs delimit an empty document, and an empty file has no documents.
    A file truncated in the middle of an ID fails the job. Tasks read their blocks through PyArrow filesystems.
    """
    files = (
        spark.read.format("binaryFile")
        .load(input_path)
        .selectExpr("_metadata.file_path AS file", "length")
    )
    block_starts_sql = (
        f"explode(sequence(0L, (length - 1) div {id_bytes}, {block_tokens}L)) AS first"
    )
    blocks = files.filter("length > 0").selectExpr("*", block_starts_sql)
    # The rows are tiny but each triggers a large read, so Spark must not coalesce their partitions.
    repartitioned = blocks.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "first"
    )
    find_ends = partial(
        _find_document_ends, end_id=end_id, id_bytes=id_bytes, block_tokens=block_tokens
    )
    ends_by_block = materialize(
        map_chunks(
            repartitioned,
            find_ends,
            "file string, first long, n_ids long, ends array<long>",
            "file",
        )
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = ends_by_block.selectExpr(
        "file", "first", "size(ends) AS n_ends", "try_element_at(ends, -1) AS last_end"
    ).select(
        "file",
        "first",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias("n_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    doc_ends = ends_by_block.join(
        block_offsets.hint("merge"), ["file", "first"]
    ).select("*", posexplode("ends").alias("place", "end"))
    docs = doc_ends.withColumn(
        "start", expr("coalesce(get(ends, place - 1), end_before) + 1")
    )
    return docs.selectExpr(
        "file",
        "n_before + place AS doc_no",
        "start",
        "end - start AS n_tokens",
        "end < n_ids AS closed",
    )


def _find_document_ends(
    chunks: Iterator[pa.RecordBatch], end_id: int, id_bytes: int, block_tokens: int
) -> Iterator[tuple]:
    for block in (row for chunk in chunks for row in chunk.to_pylist()):
        file, block_start = block["file"], block["first"]
        n_ids, trailing_bytes = divmod(block["length"], id_bytes)
        if trailing_bytes:
            raise ValueError(f"{file} ends within an id of {id_bytes} bytes")
        filesystem, path = FileSystem.from_uri(file)
        with filesystem.open_input_file(path) as reader:
            content = reader.read_at(
                min(block_tokens, n_ids - block_start) * id_bytes,
                block_start * id_bytes,
            )
        ids = np.frombuffer(content, f"<u{id_bytes}")
        ends = block_start + np.flatnonzero(ids == end_id)
        if block_start + len(ids) == n_ids and ids[-1] != end_id:
            ends = np.append(ends, n_ids)
        yield [file], [block_start], [n_ids], as_lists(ends, [len(ends)])
