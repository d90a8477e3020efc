import numpy as np
import pytest

from coinshoal.llm.isolation_forest import IsolationForest
from coinshoal.llm.quality import STATISTIC_COLUMNS, score_quality, filter_by_quality
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCS, generate_text, table

LABEL_SCHEMA = "doc_id long, quality int"


def test_statistics_match_brute_force(spark):
    half_repeated = (
        f"{generate_text(1, 25)} x {generate_text(1, 25)} {generate_text(2, 49)}"
    )
    docs = [
        *EDGE_CASE_DOCS,
        (50, generate_text(1, 49)),
        (51, generate_text(1, 50)),
        (52, half_repeated),
        (53, half_repeated.rpartition(" ")[0]),
    ]
    scored_df = score_quality(table(spark, docs), table(spark, [], LABEL_SCHEMA))
    expected = [
        (doc_id, *stats, not stats[-1])
        for doc_id, text in docs
        for stats in [brute_force.rule_statistics(text)]
    ]
    assert_rows(
        scored_df.select("doc_id", *STATISTIC_COLUMNS[:5], "base_failed", "kept"),
        expected,
    )
    assert [row[-1] for row in expected[-4:]] == [False, True, True, False]


def test_drops_unlabelled_low_quality_docs_and_keeps_clean_docs(spark):
    # Deliberately corrupt the text in three ways that pass the fixed thresholds.
    corruptions = {
        0: lambda text: text.replace(" ", " | "),
        1: lambda text: text.replace(" ", "$$$ "),
        2: str.upper,
    }
    docs = [
        (n, corruptions.get(n % 30, str)(generate_text(n, 60 + n))) for n in range(600)
    ]
    docs += [
        (None, generate_text("good", 200) + " costs $5"),
        (None, generate_text("bad", 80).upper()),
        docs[599],
    ]
    labels = [(n, int(n % 30 not in corruptions)) for n in range(300)] + [
        (0, 1),
        (5, None),
        (None, 0),
        (9999, 0),
    ]
    source_df = table(spark, docs)
    filtered_df = filter_by_quality(source_df, table(spark, labels, LABEL_SCHEMA))
    assert filtered_df.columns == source_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [doc for doc in docs[:600] if doc[0] % 30 > 2] + [docs[600], docs[599]],
    )


def test_detects_duplicate_lines_and_low_rate_defects_but_tolerates_isolated_noise(
    spark,
):
    # Deliberately corrupt the text with fewer than one defect per ten words.
    corruptions = {
        0: lambda text: text + "\nmore" * 6,
        1: lambda text: text + " a$ b$ c$ d$ e$ f$ g$",
    }
    corruptions[2] = lambda text: text + " AA BB CC DD EE FF GG"
    docs = [
        (n, corruptions.get(n % 20, str)(generate_text(n, 100, 10))) for n in range(400)
    ]
    low_noise_docs = [
        (400 + n, generate_text(n, 100, 10) + suffix)
        for n, suffix in enumerate([" $5", " OK", "\nmore\nmore"])
    ]
    labels = [(n, int(n % 20 not in corruptions)) for n in range(200)]
    filtered_df = filter_by_quality(
        table(spark, docs + low_noise_docs), table(spark, labels, LABEL_SCHEMA)
    )
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [doc for doc in docs if doc[0] % 20 not in corruptions] + low_noise_docs,
    )


@pytest.mark.parametrize("labels", [[(1, 1)], [(1, 1), (2, 1), (3, None)]])
def test_only_fixed_thresholds_apply_without_negative_labels(spark, labels):
    docs_df = table(
        spark,
        [(1, generate_text(1, 90)), (2, generate_text(2, 90).upper()), (3, "short")],
    )
    assert_rows(
        score_quality(docs_df, table(spark, labels, LABEL_SCHEMA)).select(
            "doc_id", "kept"
        ),
        [(1, True), (2, True), (3, False)],
    )


def test_empty_table(spark):
    assert (
        filter_by_quality(
            table(spark, []), table(spark, [(1, 0)], LABEL_SCHEMA)
        ).collect()
        == []
    )


def test_outliers_have_higher_anomaly_scores():
    points = np.random.default_rng(0).normal(size=(2000, 2))
    centre_score, edge_score, outlier_score = IsolationForest.fit(
        points, 100, 256, seed=0
    ).score(np.array([[0, 0], [2, 0], [6, 6]]))
    assert centre_score < 0.45 < edge_score < 0.65 < outlier_score


def test_identical_points_are_not_anomalies():
    assert IsolationForest.fit(np.ones((50, 2)), 5, 32, seed=0).score(
        np.ones((1, 2))
    ) == pytest.approx(0.5)
