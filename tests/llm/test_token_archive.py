import math
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coinshoal.llm.plans import WORD_BPE_TOKENIZER
from coinshoal.llm.rans import RansCodec, normalize_frequencies
from coinshoal.llm.token_archive import read_archive, write_archive
from coinshoal.llm.tokens import TOKENS_SCHEMA, tokenize, get_tokenizer_path
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCS, table

ROWS = [(n * 37 % 200, [n, 69_999, 2] * (n % 9)) for n in range(200)] + [
    (500, list(range(9000))),
    (None, None),
]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_archive(
        table(session, ROWS, TOKENS_SCHEMA),
        str(archive_dir),
        70_000,
        end_id=1,
        block_tokens=100,
    )
    return archive_dir


@given(st.lists(st.integers(0, 300), max_size=60), st.integers(1, 40))
def test_rans_codec_round_trip(ids, repeats):
    codec = RansCodec(normalize_frequencies(Counter(ids)))
    block = np.array(ids * repeats, np.uint16)
    assert codec.decode(*codec.encode(block), len(block)).tolist() == block.tolist()


def test_encoded_size_is_close_to_entropy():
    ids = np.random.default_rng(0).zipf(1.2, 300_001) % 30_000
    counts = Counter(ids.tolist())
    codec = RansCodec(normalize_frequencies(counts))
    checkpoint, payload = codec.encode(ids)
    entropy_bytes = sum(-n * math.log2(n / len(ids)) for n in counts.values()) / 8
    assert len(checkpoint) + len(payload) < 1.03 * entropy_bytes
    assert (codec.decode(checkpoint, payload, len(ids)) == ids).all()


def test_documents_round_trip_in_doc_id_order(spark, archive):
    sorted_docs = [
        (doc_id, [*(ids or []), 1]) for doc_id, ids in [ROWS[-1], *sorted(ROWS[:-1])]
    ]
    offsets = accumulate((len(ids) for _, ids in sorted_docs), initial=0)
    expected = [
        (doc_id, offset, len(ids), crc(ids), ids)
        for (doc_id, ids), offset in zip(sorted_docs, offsets)
    ]
    assert_rows(read_archive(spark, str(archive)), expected)
    assert_rows(read_archive(spark, str(archive), between=(0, 41)), expected[1:43])

    files = sorted(archive.glob("blocks/part-*"))
    written_doc_ids = [
        doc_id
        for file in files
        for ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in ids
    ]
    assert len(files) > 1 and written_doc_ids == [doc_id for doc_id, _ in sorted_docs]


@pytest.mark.parametrize("column", ["payload", "checkpoint", "doc_ids"])
def test_detects_corrupted_block(spark, archive, tmp_path, column):
    # Copy one part file and deliberately corrupt a value in it.
    blocks = pq.read_table(sorted(archive.glob("blocks/part-*"))[1])
    rows = blocks.to_pylist()
    rows[0][column] = rows[0][column][::-1]
    (tmp_path / "blocks").mkdir()
    pq.write_table(
        pa.Table.from_pylist(rows, blocks.schema), tmp_path / "blocks/part-0.parquet"
    )
    (tmp_path / "manifest.json").write_bytes((archive / "manifest.json").read_bytes())
    with pytest.raises(Exception, match="is damaged"):
        read_archive(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [])], [(1, [4]), (1, [4]), (1, [5, 6])]],
    ids=["none", "empty", "ties"],
)
def test_edge_case_tables_round_trip_without_end_id(spark, tmp_path, rows):
    write_archive(table(spark, rows, TOKENS_SCHEMA), str(tmp_path), 10)
    result = (
        read_archive(spark, str(tmp_path))
        .orderBy("start")
        .select("doc_id", "ids")
        .collect()
    )
    assert list(map(tuple, result)) == sorted(
        rows, key=lambda row: zlib.crc32(np.array(row[1], "<u2"))
    )


def test_rejects_out_of_vocabulary_ids(spark, tmp_path):
    with pytest.raises(Exception, match="outside the vocabulary"):
        write_archive(table(spark, [(1, [10])], TOKENS_SCHEMA), str(tmp_path), 10)


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(WORD_BPE_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_tokenize_matches_reference_tokenizer_on_full_texts(spark, name, word_by_word):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x310)), *" \n.,!'s" * 30]
    docs = EDGE_CASE_DOCS + [
        (100 + n, "".join(rng.choices(alphabet, k=200))) for n in range(500)
    ]
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in docs
    ]
    result = tokenize(
        table(spark, docs), get_tokenizer_path(name), word_by_word
    ).collect()
    assert list(map(tuple, result)) == expected
