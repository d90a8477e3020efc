import numpy as np
import pyarrow as pa
import pytest

from coinshoal.llm import documents, near_dedup
from coinshoal.llm.minhash import ShingleSets
from coinshoal.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparing import assert_rows
from tests.llm.brute_force import near_duplicate_groups
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, generate_text, table


def make_shingle_text(prefix: str, start: int, n_shingles: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, start + n_shingles + 4))


@pytest.mark.parametrize(("percent", "broadcast_values"), [(85, 1_000_000), (80, 0)])
def test_groups_match_brute_force(spark, monkeypatch, percent, broadcast_values):
    monkeypatch.setattr(documents, "_MAX_BROADCAST_VALUES", broadcast_values)
    # Many of these variants are too dissimilar to match the cluster centre, but have a near-duplicate of their own.
    variants = [
        apply_random_edits(generate_text("base", 150), n % 7, n) for n in range(120)
    ]
    variants += [apply_random_edits(text, 1, text) for text in variants[::3]]
    chain = [make_shingle_text("c", 6 * n, 100) for n in range(12)]
    borderline = [
        make_shingle_text("a", 0, 100),
        make_shingle_text("a", 0, percent),
        make_shingle_text("b", 0, 100),
        make_shingle_text("b", 0, percent - 1),
    ]
    short_texts = ["Two words", "two\nWORDS ", "two words two", "É", "é", None, " "]
    docs = list(
        enumerate(
            [
                *chain,
                *borderline,
                *short_texts,
                *EDGE_CASE_TEXTS,
                apply_random_edits(EDGE_CASE_TEXTS[-1], 300, 0),
                *variants[::-1],
            ],
            -5,
        )
    )
    result = find_near_duplicates(table(spark, docs), SimilarityConfig(percent))
    assert_rows(
        result.select("doc_id", "n_shingles", "component_id", "kept"),
        near_duplicate_groups(docs, percent),
    )


def test_large_duplicate_groups_need_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_confirm = near_dedup._confirm
    monkeypatch.setattr(
        near_dedup,
        "_confirm",
        lambda edges, *args: pair_counts.append(edges.count())
        or original_confirm(edges, *args),
    )
    base_text = generate_text("near", 200)
    docs = [
        (n, "the same text" if n % 2 else apply_random_edits(base_text, 1, n))
        for n in range(3000)
    ]
    assert_rows(
        find_near_duplicates(table(spark, docs)).groupBy("component_id").count(),
        [(0, 1500), (1, 1500)],
    )
    assert sum(pair_counts) < 10 * 1500


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    docs = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 1, 0)),
        (8, other_text),
        (None, text),
        (None, text),
        (9, None),
        (10, None),
    ]
    source_df = table(spark, [*docs, (11, "tie a"), (11, "tie b")])
    deduped_df = drop_near_duplicates(source_df)
    assert deduped_df.columns == source_df.columns
    assert_rows(
        deduped_df.select("doc_id", "kept"),
        [(doc_id, "extra") for doc_id in (5, 8, None, None, 9, 10, 11)],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


@pytest.mark.parametrize("n_shingles", [4, 40, 4000])
def test_minhash_estimates_jaccard_similarity_regardless_of_empty_bins(n_shingles):
    texts = [
        make_shingle_text(f"p{pair}-", start, n_shingles)
        for pair in range(100)
        for start in (0, n_shingles // 4)
    ]
    signatures = ShingleSets.of(pa.array(texts), 5).signatures(128)
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.6, abs=0.02)
