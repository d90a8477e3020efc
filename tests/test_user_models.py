import itertools
import random

import pytest
from pyspark.ml import PipelineModel

from coinshoal.functions.literals import create_local_df
from coinshoal.jobs import models
from coinshoal.operators import behaviour, sketches
from coinshoal.operators.legs import distinct_legs
from coinshoal.plans import users
from coinshoal.plans.steps import address_owners
from coinshoal.sources.tables import read_ledger, read_legs, read_table
from tests.comparing import assert_rows, rows

ACTIVITY_SCHEMA = "user_id bigint, n_addrs bigint, n_spending bigint, n_receiving bigint, received_sat bigint"
LABELS_SCHEMA = "user_id bigint, addr_label string, is_main boolean"


def test_holdout_labels_do_not_affect_predictions(spark):
    rng = random.Random(5)
    features_df = create_local_df(
        spark,
        [(user, *rng.choices(range(50), k=4)) for user in range(200)],
        ACTIVITY_SCHEMA,
    )
    labels = {user: rng.choice(["dice", "pool", "theft"]) for user in range(120)}
    modified_labels = {
        user: "faucet" if user % 5 == 0 else label
        for user, label in labels.items()
        if user != 10
    }

    def predict_labels(known_labels: dict[int, str]) -> list[tuple]:
        labels_df = create_local_df(
            spark, [(*entry, True) for entry in known_labels.items()], LABELS_SCHEMA
        )
        return rows(
            behaviour.predict_industries(features_df, labels_df).users.select(
                "user_id", "predicted_label"
            )
        )

    predictions = predict_labels(labels)
    assert predictions == predict_labels(modified_labels)
    assert {label for _, label in predictions} == {"dice", "pool"}
    assert {label for _, label in predict_labels({5: "dice", 6: "theft"})} == {None}


def test_saved_model_reproduces_predictions(spark, worked_dir, tmp_path):
    legs = read_legs(spark, worked_dir)
    owners_df = address_owners(spark, worked_dir)
    original_df = models.predict_industries(
        *legs, owners_df, read_table(spark, worked_dir, "address_book"), str(tmp_path)
    )
    rescored_df = PipelineModel.load(f"{tmp_path}/model").transform(
        behaviour.compute_user_features(distinct_legs(*legs), owners_df)
    )
    expected = [(user, "dice") for user in (10, 11, 13, 15, 16, 18, 19)]
    for predictions_df in (original_df, rescored_df):
        assert_rows(predictions_df.select("user_id", "predicted_label"), expected)


def test_accuracy_counts_only_holdout_users(spark):
    predictions = [
        ("dice", True, "dice"),
        ("dice", True, "pool"),
        ("pool", True, "pool"),
        ("pool", False, "dice"),
    ]
    predictions_df = create_local_df(
        spark,
        predictions,
        "known_label string, held_out boolean, predicted_label string",
    )
    assert_rows(
        behaviour.compute_holdout_accuracy(predictions_df),
        [(None, 3, 2 / 3), ("dice", 2, 0.5), ("pool", 1, 1.0)],
    )


@pytest.mark.parametrize(
    "amounts", [[], [7], [0, 5, 10**9], [0, 1_000, 1_001, 1_002, 10**12]]
)
def test_low_cardinality_input_yields_one_segment_per_distinct_point(spark, amounts):
    activity = [
        (10 * i + replica, 1, 0, 1, amount)
        for i, amount in enumerate(amounts)
        for replica in range(4)
    ]
    segmentation = behaviour.segment_users(
        create_local_df(spark, activity, ACTIVITY_SCHEMA)
    )
    assert_rows(segmentation.users, [(*row, row[0] // 10) for row in activity])
    assert (segmentation.means.count(), segmentation.scaling.count()) == (
        len(amounts),
        4,
    )


def test_segmentation_raises_without_cluster_structure(spark):
    corners = [
        (user, *point)
        for user, point in enumerate(itertools.product((1, 1_000), repeat=4))
    ]
    with pytest.raises(behaviour.SegmentationError):
        behaviour.segment_users(
            create_local_df(spark, corners, ACTIVITY_SCHEMA).coalesce(1)
        )


def test_returns_addresses_for_selected_users(spark, worked_dir):
    selected_df = create_local_df(spark, [(11,), (11,), (12,), (19,)], "user_id bigint")
    assert_rows(
        users.user_addresses(spark, worked_dir, selected_df),
        [(11, 3, [11, 12, 17]), (19, 1, [19])],
    )
    assert_rows(
        users.user_address_rows(spark, worked_dir, selected_df),
        [(11, 11), (11, 12), (11, 17), (19, 19)],
    )


@pytest.mark.parametrize(
    ("max_hops", "traced"), [(0, [(3, 1, 0)]), (1, [(3, 1, 0), (4, 0, 1), (4, 1, 1)])]
)
def test_tracing_respects_label_and_max_hops(spark, worked_dir, max_hops, traced):
    assert_rows(
        users.trace_stolen_coins(spark, worked_dir, "DICE ", max_hops).select(
            "tx_id", "seq", "hops"
        ),
        traced,
    )


def test_saved_sketches_support_arbitrary_month_ranges(spark, worked_dir, tmp_path):
    models.write_address_sketches(
        read_ledger(spark, worked_dir), f"{tmp_path}/sketches"
    )
    sketches_df = spark.read.parquet(f"{tmp_path}/sketches")
    assert_rows(
        sketches.active_addresses_between(sketches_df, (2009, 1), (2009, 1)),
        [(1, 0, 1, 1)],
    )
    assert_rows(
        sketches.active_addresses_between(sketches_df, (2010, 8), (2011, 3)),
        [(7, 3, 4, 5)],
    )
    assert_rows(
        sketches.active_addresses_between(sketches_df, (2020, 1), (2021, 1)),
        [(0, 0, 0, 0)],
    )
