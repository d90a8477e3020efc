import math
import random

import pytest
from pyspark.sql.functions import col, lit

from coinshoal.llm.language_model import score_texts
from tests.comparing import assert_rows, physical_plan
from tests.llm.brute_force import language_model_scores
from tests.llm.corpora import DOC_SCHEMA, EDGE_CASE_DOCS, table

SCHEMA = f"{DOC_SCHEMA}, trains boolean"


def test_scores_match_hand_computed_example(spark):
    # The training data contains a, b and the end token once each, so N + V + 1 = 7.
    result = score_texts(
        table(spark, [(1, "a B", True), (2, "A c", False)], SCHEMA),
        col("trains"),
        prior=1.0,
    )
    p_seen = (1 + 2 / 7) / 2
    p_unseen = (0 + 1 / 7) / 2
    assert_rows(
        result,
        [
            (1, True, 3, 3, math.log10((2 / 7) ** 3), math.log10(p_seen**3), 3),
            (
                2,
                False,
                3,
                2,
                math.log10(2 / 7 * 1 / 7 * 2 / 7),
                math.log10(p_seen * p_unseen * 2 / 7),
                3,
            ),
        ],
    )
    assert "Broadcast" not in physical_plan(result)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_scores_match_recursive_formula(spark, order):
    rng = random.Random(order)
    docs = [
        (
            100 + n,
            " ".join(rng.choices("aAbcd", k=rng.choice([0, 1, 3, 300]))),
            n % 4 > 0,
        )
        for n in range(80)
    ]
    docs += [(*doc, [True, False, None][n % 3]) for n, doc in enumerate(EDGE_CASE_DOCS)]
    result = score_texts(
        table(spark, docs, SCHEMA), col("trains"), order, prior=2.0, block_tokens=5000
    )
    assert_rows(result, language_model_scores(docs, order, prior=2.0))


def test_held_out_text_scores_higher_in_training_order_than_reversed(spark):
    words = [f"w{n % 50}" for n in range(5000)]
    docs = [
        (1, " ".join(words), True),
        (2, " ".join(words[7:90]), False),
        (3, " ".join(words[89:6:-1]), False),
    ]
    _, forward_row, reversed_row = sorted(
        score_texts(table(spark, docs, SCHEMA), col("trains")).collect()
    )
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert forward_row.score > forward_row.base_score > reversed_row.score


def test_empty_training_set_and_empty_table(spark):
    assert_rows(
        score_texts(table(spark, [(1, "a")]), lit(False)),
        [(1, False, 2, 0, 0.0, 0.0, 0)],
    )
    assert score_texts(table(spark, []), lit(True)).collect() == []
