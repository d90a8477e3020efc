"""Check that randomized or approximate plans stay within tolerance of exact reference results."""

import bisect
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from coinshoal.operators.behaviour import INDUSTRIES
from coinshoal.plans.sql import build_statement
from tests import brute_force
from tests.comparing import assert_rows, rows


def parametrize_ledgers(plan_name: str):
    """Parametrize a plan test over the messy and realistic ledger datasets."""
    cases = [
        pytest.param(id=dataset, marks=pytest.mark.plan(plan_name, dataset))
        for dataset in ("messy_dir", "medium_dir")
    ]
    return pytest.mark.parametrize((), cases)


@pytest.fixture
def usd_by_year(stated):
    return dict(
        stated(
            "condense_transactions",
            "SELECT year, list(usd ORDER BY usd) FROM stated GROUP BY year",
        )
    )


@pytest.fixture
def dated_addresses(stated):
    query = "SELECT year, month, addr_id FROM stated WHERE addr_id IS NOT NULL"
    return stated("dated_inputs", query), stated("dated_outputs", query)


def group_rows(result, *key_columns):
    groups = defaultdict(list)
    for row in sorted(result):
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


@pytest.mark.plan("predict_user_industry", "medium_dir")
def test_predict_user_industry_beats_majority_class_baseline(result, stated):
    known_labels = {
        user: label
        for user, label, _, is_main in stated("label_users")
        if is_main and label in INDUSTRIES
    }
    all_users = {user for _, user, _ in stated("cluster_addresses")}
    expected = [
        (user, known_labels.get(user), user in known_labels and user % 5 == 0)
        for user in all_users
    ]
    assert_rows([row[:3] for row in result], expected)
    assert {row.predicted_label for row in result} <= {
        label for user, label in known_labels.items() if user % 5
    }

    holdout_rows = [row for row in result if row.held_out]
    n_correct = sum(row.predicted_label == row.known_label for row in holdout_rows)
    assert n_correct >= max(
        Counter(row.known_label for row in holdout_rows).values()
    ) + 0.1 * len(holdout_rows)


@parametrize_ledgers("segment_users")
def test_segment_users(result, stated):
    activity_query = f"""
        SELECT user_id, n_addrs, count(DISTINCT tx_id) FILTER (side = 'in'),
            count(DISTINCT tx_id) FILTER (side = 'out'), sum(if(side = 'out', value_sat, 0))
        FROM stated JOIN ({build_statement("legs")}) USING (addr_id) GROUP BY ALL"""
    assert_rows(
        [row[:5] for row in result], stated("cluster_addresses", activity_query)
    )

    features = np.array([row[1:5] for row in result], float)
    segments = np.array([row[5] for row in result])
    log_features = np.log1p(features)
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(segments) == set(range(5))
    assert np.all(
        np.diff([features[segments == segment_id, 3].mean() for segment_id in range(5)])
        >= 0
    )
    centroids = np.array(
        [
            scaled_features[segments == segment_id].mean(axis=0)
            for segment_id in range(5)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.35 * (
        scaled_features**2
    ).sum()


@parametrize_ledgers("graph_growth")
def test_graph_growth(result, stated):
    tx_ids = [
        tx_id
        for (tx_id,) in stated("legs", "SELECT tx_id FROM tx_overview ORDER BY tx_id")
    ]
    legs = stated(
        "legs", "SELECT side, tx_id, addr_id FROM stated WHERE addr_id IS NOT NULL"
    )
    expected = []
    for prefix_size in [
        10**power for power in range(3, math.ceil(math.log10(len(tx_ids))))
    ] + [len(tx_ids)]:
        prefix_ids = set(tx_ids[:prefix_size])
        user_by_address, edges = brute_force.user_graph(
            *(
                [leg[1:] for leg in legs if leg[0] == side and leg[1] in prefix_ids]
                for side in ("in", "out")
            )
        )
        sizes = Counter(
            brute_force.components(user_by_address.values(), edges).values()
        )
        expected.append(
            (
                prefix_size,
                len(user_by_address),
                sizes.total(),
                len(edges),
                len(sizes),
                max(sizes.values()),
            )
        )
    assert_rows(result, expected)
