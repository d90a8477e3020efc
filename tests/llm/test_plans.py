"""Check the plans against reference implementations on the sample corpus."""

import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from coinshoal.llm import plans
from coinshoal.llm.quality import score_quality
from coinshoal.llm.tokens import get_tokenizer_path
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256


def read_pairs(data_dir: str, table_name: str) -> list[tuple]:
    first_column, second_column, *_ = (
        pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict().values()
    )
    return sorted(zip(first_column, second_column))


@pytest.fixture(scope="module")
def docs(small_dir) -> list[tuple]:
    return read_pairs(small_dir, "documents")


def test_flag_contaminated_documents(spark, small_dir, docs):
    items = read_pairs(small_dir, "benchmark")
    expected = [
        (doc_id, [item_id for item_id, item in items if item.upper() in text.upper()])
        for doc_id, text in docs
    ]
    assert_rows(
        plans.flag_contaminated_documents(spark, small_dir).select(
            "doc_id", "item_ids"
        ),
        expected,
    )
    assert any(item_ids for _, item_ids in expected)


def test_compute_url_verdicts(spark, small_dir):
    expected = duckdb.read_parquet(f"{small_dir}/pages.parquet").query(
        "pages", plans.URL_VERDICTS_SQL
    )
    result = plans.compute_url_verdicts(spark, small_dir)
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())


def test_byte_bpe_round_trip(spark, small_dir, docs):
    encode = brute_force.rank_encoder(
        get_tokenizer_path(plans.BYTE_BPE_RANKS)
    ).encode_ordinary
    expected = [
        (n, len(encode(text)), sha256(",".join(map(str, encode(text)))), sha256(text))
        for n, text in docs
    ]
    assert_rows(plans.byte_bpe_round_trip(spark, small_dir), expected)


def test_find_near_duplicate_groups(spark, medium_dir):
    expected = brute_force.near_duplicate_groups(
        read_pairs(medium_dir, "documents"), percent=85
    )
    assert_rows(plans.find_near_duplicate_groups(spark, medium_dir), expected)


def test_compute_language_model_scores(spark, small_dir, docs):
    docs_with_split = [
        (doc_id, text, zlib.crc32(str(doc_id).encode()) % 7 != 2)
        for doc_id, text in docs
    ]
    result = plans.compute_language_model_scores(spark, small_dir).selectExpr(
        "doc_id",
        "NOT held_out",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "train_tokens",
    )
    assert_rows(
        result,
        brute_force.language_model_scores(docs_with_split, order=2, prior=1000.0),
    )


def test_deduplicate_corpus_lines(spark, small_dir, docs):
    result = plans.deduplicate_corpus_lines(spark, small_dir).collect()
    before, after = (
        [line for row in rows for line in row[1].split("\n") if line.split()]
        for rows in (docs, result)
    )
    assert (
        len(result) == len(docs)
        and len(after) == len(set(after))
        and set(after) <= set(before)
    )
    assert sum(row.n_exact for row in result) == len(before) - len(set(before)) > 0
    assert sum(row.n_near for row in result) == len(set(before) - set(after))


def test_compute_quality_verdicts(spark, small_dir, docs):
    result = plans.compute_quality_verdicts(spark, small_dir).collect()
    assert_rows(
        [row[:7] for row in result],
        [(doc_id, *brute_force.rule_statistics(text)) for doc_id, text in docs],
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_score_quality_on_held_out_labels(spark, medium_dir):
    docs_df, labels_df = (
        plans.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(docs_df, labels_df.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    held_out_df = scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    retention_by_label = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_by_label[1] >= 0.98 and retention_by_label[0] <= 0.1


def test_token_archive_round_trip(spark, small_dir, docs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(plans.WORD_BPE_TOKENIZER))
    encoded = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for _, text in docs
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, _), offset, ids in zip(docs, offsets, encoded)
    ]
    assert_rows(plans.token_archive_round_trip(spark, small_dir), expected)
