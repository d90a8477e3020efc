import pytest

from coinshoal.llm import documents
from coinshoal.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
    with_long_lines,
)
from tests.comparing import assert_rows, physical_plan
from tests.llm.brute_force import find_contamination_matches
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, generate_text, table

ITEM_SCHEMA = "item_id long, text string"
# Synthetic benchmark items. Half of them share a prefix, which lowers that prefix's weight.
BENCHMARK = [
    (
        n,
        ("answer the question that follows in full " if n % 2 else "")
        + generate_text(n, 12 + 9 * n),
    )
    for n in range(8)
]
BENCHMARK += [(8, "la " * 20), (9, "three odd words")]
CORPUS = [
    (
        n,
        f"{generate_text(-n, n % 4 + 1)} {apply_random_edits(BENCHMARK[n % 10][1], n // 10 % 3, n)} {generate_text(n + 99, 9)}",
    )
    for n in range(90)
]
CORPUS += [
    (90, BENCHMARK[4][1]),
    (91, BENCHMARK[4][1].split(" ", 3)[3]),
    (92, "answer the question that follows in full"),
]


@pytest.fixture(scope="module")
def at_any_distance(spark):
    exhaustive_config = ContaminationConfig(percent=60, radius=64, n_blocks=32)
    return find_benchmark_matches(
        table(spark, CORPUS), table(spark, BENCHMARK, ITEM_SCHEMA), exhaustive_config
    ).collect()


def test_window_pruning_matches_brute_force(at_any_distance):
    matches = [
        (row.doc_id, row.item_id, row.similarity, row.first_word)
        for row in at_any_distance
    ]
    assert_rows(matches, find_contamination_matches(CORPUS, BENCHMARK, percent=60))


def test_index_returns_all_fingerprints_within_radius(
    spark, monkeypatch, at_any_distance
):
    monkeypatch.setattr(documents, "_MAX_BROADCAST_VALUES", 0)
    small_radius_config = ContaminationConfig(percent=60, radius=9, n_blocks=5)
    matches = find_benchmark_matches(
        table(spark, CORPUS), table(spark, BENCHMARK, ITEM_SCHEMA), small_radius_config
    ).collect()
    assert {row for row in at_any_distance if row.distance <= 9} <= set(matches)
    assert (
        max(row.distance for row in matches)
        == 9
        < max(row.distance for row in at_any_distance)
    )


@pytest.mark.parametrize(
    ("search", "broadcast_values"),
    [(ContaminationConfig(), 10**6), (ContaminationConfig(percent=60), 0)],
)
def test_finds_edited_items_regardless_of_fingerprint_distance(
    spark, monkeypatch, search, broadcast_values
):
    monkeypatch.setattr(documents, "_MAX_BROADCAST_VALUES", broadcast_values)
    # Synthetic items, sized so that a one-word edit gives a similarity of 0.8 or just above.
    items = [
        (n, f"answer the question that follows {generate_text(n, 44 + n)}")
        for n in range(5)
    ]
    docs = [
        (
            n,
            f"{generate_text(-n, 3)} {apply_random_edits(items[n % 5][1], 1, n)} {generate_text(n + 99, 3)}",
        )
        for n in range(400)
    ]
    matches = find_benchmark_matches(
        table(spark, docs), table(spark, items, ITEM_SCHEMA), search
    ).collect()
    expected = find_contamination_matches(docs, items, search.percent)
    assert_rows(
        [(row.doc_id, row.item_id, row.similarity, row.first_word) for row in matches],
        expected,
    )
    assert max(row.distance for row in matches) > search.index_radius


def test_handles_edge_cases_and_ignores_case_and_punctuation(spark):
    item = f"Die Maße {generate_text('item', 30)}"
    contaminated_docs = [
        (50, item.upper().replace(" ", "!! ")),
        (51, f"{EDGE_CASE_TEXTS[-1]} {item}"),
        (None, item),
        (3, item),
        (3, item),
    ]
    clean_docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (52, item[: len(item) // 2]),
    ]
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, " ?! "),
        (None, "an item without any id"),
    ]
    result = flag_contaminated(
        table(spark, [*contaminated_docs, *clean_docs, (53, items[-1][1])]),
        table(spark, items, ITEM_SCHEMA),
    )
    expected = [(doc_id, True, [1, 2], 1.0) for doc_id, _ in contaminated_docs] + [
        (doc_id, False, [], None) for doc_id, _ in clean_docs
    ]
    assert_rows(result, [*expected, (53, True, [], 1.0)])
    assert not any(
        node in physical_plan(result)
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_with_long_lines_matches_single_long_line_of_item(spark):
    items_df = table(
        spark,
        [(1, f"{generate_text(1, 10)}\n{generate_text(2, 30)}\nshort end")],
        ITEM_SCHEMA,
    )
    source_df = table(
        spark,
        [
            (1, f"{generate_text(0, 9)} {generate_text(1, 10)}\nshort end"),
            (2, "a short end"),
            (3, None),
        ],
    )
    assert_rows(
        drop_contaminated(source_df, with_long_lines(items_df)),
        source_df.filter("doc_id > 1"),
    )


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            table(spark, []), table(spark, BENCHMARK[:1], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert_rows(
        flag_contaminated(table(spark, [(1, "a")]), table(spark, [], ITEM_SCHEMA)),
        [(1, False, [], None)],
    )
