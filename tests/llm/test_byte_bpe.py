import random

import pyarrow as pa
import pytest
import tiktoken

from coinshoal.llm import tokens
from coinshoal.llm.arrays import as_bytes, split_words
from coinshoal.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from coinshoal.llm.plans import BYTE_BPE_RANKS
from tests.comparing import assert_rows, physical_plan
from tests.llm.brute_force import rank_encoder
from tests.llm.corpora import EDGE_CASE_DOCS, table

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def test_encoding_matches_tiktoken_and_round_trips(spark):
    path = tokens.get_tokenizer_path(BYTE_BPE_RANKS)
    rng = random.Random(0)
    alphabet = [
        *" \n's" * 3000,
        *map(chr, range(0xD800)),
        *map(chr, range(0x10000, 0x20000, 7)),
    ]
    docs = EDGE_CASE_DOCS + [
        (100 + n, "".join(rng.choices(alphabet, k=n % 30))) for n in range(2000)
    ]
    vocabulary = Vocabulary.load(path)
    result = decode(encode(table(spark, docs), vocabulary), vocabulary)
    expected = [
        (doc_id, rank_encoder(path).encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in docs
    ]
    assert_rows(result, expected)
    assert "Exchange" not in physical_plan(result)


def test_encode_handles_rank_gaps_ties_and_unreachable_tokens(spark):
    ranks = SINGLE_BYTES | {
        b"aa": 300,
        b"bc": 310,
        b"ab": 320,
        b"aaaa": 330,
        b"xyz": 999,
    }
    docs = list(enumerate(["aaaaaaa", "abc", "aabc", "xyz", "xyzz"]))
    oracle = tiktoken.Encoding(
        "small", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert_rows(
        encode(table(spark, docs), Vocabulary.from_ranks(ranks)),
        [(n, oracle.encode(text)) for n, text in docs],
    )


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark):
    rows = [(1, [0xC3]), (2, []), (3, None), (4, [97, None]), (5, [97, 256])]
    decoded = decode(
        table(spark, rows, tokens.TOKENS_SCHEMA), Vocabulary.from_ranks(SINGLE_BYTES)
    ).drop("ids")
    assert_rows(decoded, [(1, b"\xc3"), (2, b""), (3, None), (4, None), (5, None)])


def test_empty_table(spark):
    vocabulary = Vocabulary.from_ranks(SINGLE_BYTES)
    assert decode(encode(table(spark, []), vocabulary), vocabulary).collect() == []


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="single bytes"):
        Vocabulary.from_ranks({b"a": 0})


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_CACHE_BYTES", 64)
    cache = tokens.PieceCache(
        lambda words: pa.array(map(list, as_bytes(words)), pa.list_(pa.int32()))
    )
    for n in range(30):
        text = f"a b{n} a c{n // 2} b{n - 3}"
        assert cache.encode(split_words(pa.array([text, ""]))).to_pylist() == [
            list(text.replace(" ", "").encode()),
            [],
        ]
