"""Build user models and address sketches, and save them for use without the ledger."""

from pyspark.sql import DataFrame

from coinshoal.operators import behaviour
from coinshoal.operators.dating import join_block_dates
from coinshoal.operators.labels import label_users
from coinshoal.operators.legs import union_legs, distinct_legs
from coinshoal.operators.sketches import monthly_address_sketches
from coinshoal.session import run_concurrently
from coinshoal.sources.tables import Ledger, write_table


def predict_industries(
    tx_inputs: DataFrame,
    tx_outputs: DataFrame,
    users: DataFrame,
    address_book: DataFrame,
    target: str,
    seed: int = 0,
) -> DataFrame:
    """Predict each user's industry from behavioural features.

    Writes ``users``, the holdout ``accuracy``, and a ``model`` that can be loaded with ``PipelineModel.load``
    and applied to any ``compute_user_features`` output. No model is saved if there are no labelled users.
    """
    features = behaviour.compute_user_features(
        distinct_legs(tx_inputs, tx_outputs), users
    )
    result = behaviour.predict_industries(
        features, label_users(users, address_book), seed
    )

    def write_predictions() -> DataFrame:
        predictions = write_table(result.users, f"{target}/users")
        write_table(
            behaviour.compute_holdout_accuracy(predictions), f"{target}/accuracy"
        )
        return predictions

    def write_model() -> None:
        if result.model is not None:
            result.model.save(f"{target}/model")

    return run_concurrently(users.sparkSession, write_predictions, write_model)[0]


def segment_users(
    tx_inputs: DataFrame,
    tx_outputs: DataFrame,
    users: DataFrame,
    target: str,
    seed: int = 0,
) -> DataFrame:
    """Cluster users into five segments by activity. Writes ``users``, ``means`` and ``scaling``."""
    segments = behaviour.segment_users(
        behaviour.compute_user_activity(distinct_legs(tx_inputs, tx_outputs), users),
        seed=seed,
    )
    return run_concurrently(
        users.sparkSession,
        lambda: write_table(segments.users, f"{target}/users"),
        lambda: write_table(segments.means, f"{target}/means"),
        lambda: write_table(segments.scaling, f"{target}/scaling"),
    )[0]


def write_address_sketches(ledger: Ledger, target: str) -> DataFrame:
    """Write monthly sketches for estimating the distinct active addresses over any range of months."""
    legs = union_legs(ledger.tx_inputs, ledger.tx_outputs)
    return write_table(
        monthly_address_sketches(
            legs, join_block_dates(ledger.tx_overview, ledger.blocks)
        ),
        target,
    )
