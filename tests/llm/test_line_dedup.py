import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coinshoal.llm import documents
from coinshoal.llm.line_dedup import dedup_lines, drop_duplicate_lines
from coinshoal.llm.line_variants import HashedLines, is_within_edit_distance
from tests.comparing import assert_rows
from tests.llm.brute_force import deduplicated_lines, edit_distance
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, generate_text, table


@pytest.mark.parametrize(
    ("max_edits", "min_words", "broadcast_values"),
    [(0, 1, 10**6), (1, 5, 0), (2, 7, 10**6)],
)
def test_line_dedup_matches_brute_force(
    spark, monkeypatch, max_edits, min_words, broadcast_values
):
    monkeypatch.setattr(documents, "_MAX_BROADCAST_VALUES", broadcast_values)
    rng = random.Random(max_edits)

    def random_line() -> str:
        return rng.choice([" ", "\t "]).join(
            rng.choices("aabc", k=rng.randint(0, 6 + 4 * max_edits))
        )

    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS[1:-1],
                *("\n".join(random_line() for _ in range(6)) for _ in range(80)),
            ]
        )
    )
    expected = deduplicated_lines(docs, max_edits, min_words)
    assert_rows(dedup_lines(table(spark, docs[::-1]), max_edits, min_words), expected)
    assert sum(n_near for *_, n_near in expected) > 20


def test_handles_edge_cases_long_lines_and_shared_boilerplate(spark):
    long_line = generate_text("line", 50_000)
    footer = "this is page {} of a site that has many pages"
    docs = [
        (1, "a\n\nb\n\na", "a\n\nb\n"),
        (1, "a\n\nb\n\na", "a\n\nb\n"),
        (None, "a\na", "a\na"),
        (2, None, None),
        (3, "", ""),
        (4, long_line, long_line),
        (5, f"{apply_random_edits(long_line, 1, 0)}\nc", "c"),
        (6, "tie\na", "tie"),
        (7, footer.format("x"), footer.format("x")),
        *((n, f"{footer.format(n)}\n{n}\nb", str(n)) for n in range(10, 2000)),
    ]
    duplicate_only_docs = [(6, "tie\nb"), (8, "b\n \na")]
    source_df = table(spark, duplicate_only_docs + [doc[:2] for doc in docs])
    deduped_df = drop_duplicate_lines(source_df)
    assert deduped_df.columns == source_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text", "lines"),
        [(doc_id, expected_text, "extra") for doc_id, _, expected_text in docs],
    )


def test_near_duplicate_lines_require_at_least_five_words(spark):
    lines = [generate_text(n_words, n_words) for n_words in range(4, 9)]
    edited_lines = [f"changed {line.partition(' ')[2]}" for line in lines]
    docs = [(1, "\n".join(lines)), (2, "\n".join(edited_lines))]
    assert_rows(
        dedup_lines(table(spark, docs)),
        [(*docs[0], 5, 0, 0), (2, edited_lines[0], 5, 0, 4)],
    )


def test_duplicate_rows_count_as_one_document(spark):
    docs = [(1, "a\na")] * 3 + [(2, None), (None, "a")]
    assert_rows(
        dedup_lines(table(spark, docs)),
        [(1, "a", 2, 1, 0)] * 3 + [(2, None, 0, 0, 0), (None, "a", 1, 0, 0)],
    )


def test_empty_table(spark):
    assert dedup_lines(table(spark, [])).collect() == []


def test_run_of_identical_words_has_one_variant():
    assert (
        sum(
            len(line)
            for line, _, _ in HashedLines(pa.array(["a " * 10_000])).variants(1)
        )
        == 2
    )


@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_is_within_edit_distance_matches_brute_force(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(list(left), list(right)) <= max_edits
    )
