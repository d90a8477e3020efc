"""Entropy-coded archives of token ids, sorted by ``doc_id``.

An archive is a directory. ``blocks/`` contains Parquet files with one row per block of whole documents:
their ids and lengths, the encoded tokens, the decoder checkpoint, and a checksum. Any task can decode
any block using only ``manifest.json``, which stores the shared frequency table and the offset of each
file's first token. The manifest is written last, so a partially written archive cannot be read.
"""

import json
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, spark_partition_id
from tokenizers import Tokenizer

from coinshoal.llm.arrays import (
    BATCH_BYTES,
    as_binary,
    as_bytes,
    as_lists,
    lengths,
    map_chunks,
    sizes_to_offsets,
)
from coinshoal.llm.documents import select_keyed_texts
from coinshoal.llm.rans import RansCodec, normalize_frequencies
from coinshoal.llm.tokens import compose_chunk_functions, make_chunk_tokenizer
from coinshoal.sources.filesystem import Folder
from coinshoal.sources.scratch import scratch_path

BLOCK_TOKENS = 1 << 20
# Capped because the frequency table has one entry per id and is sent to every task through the manifest.
MAX_VOCABULARY = 1 << 20

_MANIFEST_FILE = "manifest.json"
_BLOCKS_DIR = "blocks"
_BLOCK_SCHEMA = """
    part int, offset long, n_tokens long, first_doc_id long, last_doc_id long,
    doc_ids array<long>, doc_lengths array<long>, checkpoint binary, payload binary, checksum long"""
_PACKED_SCHEMA = "doc_id long, packed binary"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}


def write_archive(
    tokens: DataFrame,
    archive_path: str,
    vocabulary_size: int,
    end_id: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Write rows of ``doc_id`` and ``ids`` to a new archive, appending ``end_id`` to each if given.

    Every row is stored. Null document ids sort first, and rows that share an id are ordered by token
    checksum. A null list is treated as empty, and a document longer than a block extends its block. Empty
    input produces an empty archive. A null or out-of-vocabulary token fails the job.
    """
    typed_tokens = tokens.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    packed = map_chunks(
        typed_tokens, _make_packer(vocabulary_size, end_id), _PACKED_SCHEMA, "ids"
    )
    _write_packed(packed, archive_path, vocabulary_size, block_tokens)


def archive_texts(
    docs: DataFrame,
    archive_path: str,
    tokenizer_path: str,
    end_id: int | None = None,
    word_by_word: bool = False,
) -> None:
    """Tokenize documents and write them to a new archive.

    Equivalent to ``tokenize`` followed by ``write_archive``, but tokenizes and packs in the same worker.
    """
    vocabulary_size = Tokenizer.from_file(tokenizer_path).get_vocab_size()
    tokenize_and_pack = compose_chunk_functions(
        make_chunk_tokenizer(docs.sparkSession, tokenizer_path, word_by_word),
        _make_packer(vocabulary_size, end_id),
    )
    packed = map_chunks(
        select_keyed_texts(docs).drop("text_crc"),
        tokenize_and_pack,
        _PACKED_SCHEMA,
        chunk_bytes=BATCH_BYTES,
    )
    _write_packed(packed, archive_path, vocabulary_size, BLOCK_TOKENS)


def _get_id_dtype(vocabulary_size: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def _make_packer(vocabulary_size: int, end_id: int | None) -> Callable:
    if not 0 <= (end_id or 0) < vocabulary_size <= MAX_VOCABULARY:
        raise ValueError(
            f"the vocabulary must hold the end id and have at most {MAX_VOCABULARY} ids"
        )
    return partial(
        _pack_ids,
        dtype=_get_id_dtype(vocabulary_size),
        vocabulary_size=vocabulary_size,
        end_id=end_id,
    )


def _write_packed(
    packed: DataFrame, archive_path: str, vocabulary_size: int, block_tokens: int
) -> None:
    spark = packed.sparkSession
    folder = Folder(packed.sparkSession, archive_path)
    dtype = _get_id_dtype(vocabulary_size)
    # Encoding needs the frequency table up front, so stage the tokens for a second pass.
    packed = packed.withColumn("crc", crc32("packed"))
    staging_path = scratch_path(spark, "tokens")
    packed.write.options(**_PARQUET_OPTIONS).parquet(staging_path)
    staged = spark.read.schema(packed.schema).parquet(staging_path)

    count_tokens = partial(
        _count_token_ids, dtype=dtype, vocabulary_size=vocabulary_size
    )
    token_counts = (
        map_chunks(
            staged.select("packed"), count_tokens, "token long, n long", "packed"
        )
        .groupBy("token")
        .sum("n")
    )
    frequencies = normalize_frequencies(dict(token_counts.collect()))

    sorted_docs = staged.orderBy("doc_id", "crc").withColumn(
        "part", spark_partition_id()
    )
    broadcast_frequencies = spark.sparkContext.broadcast(frequencies)
    encode = partial(_encode_blocks, dtype=dtype, frequencies=broadcast_frequencies)
    blocks = map_chunks(
        sorted_docs,
        encode,
        _BLOCK_SCHEMA,
        "packed",
        chunk_bytes=block_tokens * dtype.itemsize,
    )
    blocks.write.options(**_PARQUET_OPTIONS).parquet(folder.path(_BLOCKS_DIR))

    part_sizes = dict(
        _read_blocks(spark, folder).groupBy("part").sum("n_tokens").collect()
    )
    part_starts = accumulate(
        (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0) + 1)),
        initial=0,
    )
    folder.publish_text(
        _MANIFEST_FILE,
        json.dumps({"frequencies": frequencies, "part_starts": list(part_starts)}),
    )


def read_archive(
    spark: SparkSession,
    archive_path: str,
    between: tuple[int, int] | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Decode each stored document into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

    ``start`` is the document's token offset in the archive. The checksum is computed over its ids as
    little-endian 32-bit integers. ``between`` selects an inclusive range of ``doc_id`` and decodes only
    the blocks that overlap it. A corrupt block fails the job.
    """
    folder = Folder(spark, archive_path)
    manifest = spark.sparkContext.broadcast(
        json.loads(folder.read_text(_MANIFEST_FILE))
    )
    blocks = _read_blocks(spark, folder)
    if between:
        starts_by_range_end = col("first_doc_id").isNull() | (
            col("first_doc_id") <= between[1]
        )
        blocks = blocks.filter(starts_by_range_end & (col("last_doc_id") >= between[0]))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    docs = map_chunks(
        blocks,
        partial(_decode_blocks, manifest=manifest, with_ids=with_ids),
        schema,
        "payload",
    )
    return docs.filter(col("doc_id").between(*between)) if between else docs


def _read_blocks(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(folder.path(_BLOCKS_DIR))


def _checksum(ids: np.ndarray, doc_lengths: np.ndarray, doc_ids: pa.Array) -> int:
    metadata = np.concatenate([doc_lengths, doc_ids.fill_null(0).to_numpy()]).astype(
        "<i8"
    )
    return zlib.crc32(ids.astype("<u4"), zlib.crc32(metadata))


def _pack_ids(
    chunks: Iterator[pa.RecordBatch],
    dtype: np.dtype,
    vocabulary_size: int,
    end_id: int | None,
) -> Iterator[tuple]:
    for chunk in chunks:
        ids = chunk["ids"].flatten().fill_null(-1).to_numpy()
        doc_lengths = lengths(chunk["ids"])
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= vocabulary_size:
            raise ValueError(
                f"a token is null or outside the vocabulary of {vocabulary_size} ids"
            )
        ids = ids.astype(dtype)
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(doc_lengths), end_id)
            doc_lengths = doc_lengths + 1
        yield chunk["doc_id"], as_binary(ids, doc_lengths)


def _count_token_ids(
    chunks: Iterator[pa.RecordBatch], dtype: np.dtype, vocabulary_size: int
) -> Iterator[tuple]:
    counts = np.zeros(vocabulary_size, np.int64)
    for chunk in chunks:
        counts += np.bincount(
            np.frombuffer(b"".join(as_bytes(chunk["packed"])), dtype),
            minlength=vocabulary_size,
        )
    yield np.flatnonzero(counts), counts[counts > 0]


def _encode_blocks(
    blocks: Iterator[pa.RecordBatch], dtype: np.dtype, frequencies: Broadcast
) -> Iterator[list]:
    codec, offset = RansCodec(frequencies.value), 0
    for block in blocks:
        packed, doc_ids = as_bytes(block["packed"]), block["doc_id"]
        ids, doc_lengths = (
            np.frombuffer(b"".join(packed), dtype),
            np.fromiter(map(len, packed), np.int64) // dtype.itemsize,
        )
        header = (
            block["part"][0],
            offset,
            len(ids),
            doc_ids[0],
            doc_ids[-1],
            doc_ids.to_pylist(),
            doc_lengths,
        )
        yield [
            [value]
            for value in (
                *header,
                *codec.encode(ids),
                _checksum(ids, doc_lengths, doc_ids),
            )
        ]
        offset += len(ids)


def _decode_blocks(
    chunks: Iterator[pa.RecordBatch], manifest: Broadcast, with_ids: bool
) -> Iterator[tuple]:
    codec = RansCodec(manifest.value["frequencies"])
    part_starts = manifest.value["part_starts"]
    for block in (row for chunk in chunks for row in chunk.to_pylist()):
        doc_ids = pa.array(block["doc_ids"], pa.int64())
        doc_lengths = np.array(block["doc_lengths"])
        ids = codec.decode(block["checkpoint"], block["payload"], block["n_tokens"])
        if _checksum(ids, doc_lengths, doc_ids) != block["checksum"]:
            raise ValueError(
                f"the block of tokens from document {block['first_doc_id']} on is damaged: wrong checksum"
            )
        doc_offsets = sizes_to_offsets(doc_lengths)
        checksums = list(
            map(zlib.crc32, np.split(ids.astype("<u4"), doc_offsets[1:-1]))
        )
        columns = (
            doc_ids,
            part_starts[block["part"]] + block["offset"] + doc_offsets[:-1],
            doc_lengths,
            checksums,
        )
        yield (*columns, as_lists(ids, doc_lengths)) if with_ids else columns
