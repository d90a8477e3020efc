"""Behavioural features of ledger users, and models that cluster and classify users by them."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from coinshoal.functions.amounts import sum_where
from coinshoal.functions.literals import create_local_df
from coinshoal.operators.labels import get_primary_labels
from coinshoal.operators.legs import is_input
from coinshoal.operators.skew import lookup, task_count
from coinshoal.sources.scratch import materialize, snapshot

INDUSTRIES = ("dice", "exchange", "faucet", "merchant", "personal", "pool")
# Labelled users whose ID is a multiple of this are held out of training for model evaluation.
HOLD_OUT_EVERY = 5

ACTIVITY_COLUMNS = ("n_addrs", "n_spending", "n_receiving", "received_sat")


def _aggregate_user_transactions(legs: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate input and output counts and amounts per user and transaction."""
    grouped = lookup(legs, users, "addr_id").groupBy("user_id", "n_addrs", "tx_id")
    return grouped.agg(
        count_if(is_input()).alias("n_in"),
        count_if(~is_input()).alias("n_out"),
        sum_where(is_input(), "value_sat").alias("in_sat"),
        sum_where(~is_input(), "value_sat").alias("out_sat"),
    )


def _activity_aggregates() -> list[Column]:
    return [
        count_if(col("n_in") > 0).alias("n_spending"),
        count_if(col("n_out") > 0).alias("n_receiving"),
        F.sum("out_sat").alias("received_sat"),
    ]


def _log_scale(col_name: str) -> Column:
    return log1p(greatest(col_name, lit(0)))


def compute_user_activity(legs: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each user's address count, spending and receiving transaction counts, and total received."""
    return (
        _aggregate_user_transactions(legs, users)
        .groupBy("user_id", "n_addrs")
        .agg(*_activity_aggregates())
    )


def compute_user_features(legs: DataFrame, users: DataFrame) -> DataFrame:
    """Extend ``compute_user_activity`` with amount and fan-in/fan-out features of sent and received transactions."""
    tx_degrees = legs.groupBy("tx_id").agg(
        count_if(is_input()).alias("fan_in"), count_if(~is_input()).alias("fan_out")
    )
    is_sender = col("n_in") > 0
    is_payee = col("n_in") == 0
    feature_aggs = {
        "spent_sat": F.sum("in_sat"),
        "n_paid": count_if(is_payee),
        "sending_share": avg(is_sender.cast("int")),
        "minting_share": avg((col("fan_in") == 0).cast("int")),
        "change_share": avg(when(is_sender, (col("n_out") > 0).cast("int"))),
        "receipts_per_addr": F.sum("n_out") / col("n_addrs"),
    }
    for role, condition, amount_col in (
        ("sent", is_sender, "in_sat"),
        ("paid", is_payee, "out_sat"),
    ):
        feature_aggs[f"{role}_fan_in"] = avg(when(condition, col("fan_in")))
        feature_aggs[f"{role}_fan_out"] = avg(when(condition, col("fan_out")))
        # Quantise to integer tenths so that the mean is exact and independent of row order.
        magnitude = when(condition, floor(10 * _log_scale(amount_col)))
        feature_aggs[f"{role}_magnitude"] = avg(magnitude)
        feature_aggs[f"{role}_magnitude_range"] = F.max(magnitude) - F.min(magnitude)
    per_user = lookup(
        _aggregate_user_transactions(legs, users), tx_degrees, "tx_id"
    ).groupBy("user_id", "n_addrs")
    return per_user.agg(
        *_activity_aggregates(),
        *(expr.alias(name) for name, expr in feature_aggs.items()),
    ).fillna(0)


@dataclass(frozen=True)
class IndustryPrediction:
    """Every user's ``known_label``, ``held_out`` and ``predicted_label``, and the model if one was trained."""

    users: DataFrame
    model: PipelineModel | None


def predict_industries(
    user_features: DataFrame, user_labels: DataFrame, seed: int = 0
) -> IndustryPrediction:
    """Train a random forest on ``compute_user_features`` rows with a known industry, and predict for all users."""
    known_labels = (
        get_primary_labels(user_labels)
        .filter(col("addr_label").isin(*INDUSTRIES))
        .toDF("user_id", "known_label")
    )
    is_held_out = col("known_label").isNotNull() & (
        col("user_id") % HOLD_OUT_EVERY == 0
    )
    is_training = col("known_label").isNotNull() & ~col("held_out")
    users = snapshot(
        user_features.join(known_labels, "user_id", "left").withColumn(
            "held_out", is_held_out
        ),
        n_training=count_if(is_training),
    )
    columns = ["user_id", "known_label", "held_out", "predicted_label"]
    if not users.measures["n_training"]:
        null_predictions = users.frame.withColumn(
            "predicted_label", lit(None).cast("string")
        )
        return IndustryPrediction(null_predictions.select(columns), None)

    # Bagging samples by partition and row position, so make both depend only on the training set.
    n_partitions = task_count(user_features.sparkSession, users.measures["n_training"])
    training = (
        users.frame.filter(is_training)
        .repartition(n_partitions, "user_id")
        .sortWithinPartitions("user_id")
    )
    assembler = VectorAssembler(
        inputCols=user_features.drop("user_id").columns, outputCol="features"
    )
    label_indexer = StringIndexerModel.from_labels(
        list(INDUSTRIES), inputCol="known_label", outputCol="label"
    )
    forest = RandomForestClassifier(
        numTrees=30, maxDepth=7, minInstancesPerNode=2, seed=seed
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=list(INDUSTRIES)
    )
    model = PipelineModel(
        [
            assembler,
            forest.fit(label_indexer.transform(assembler.transform(training))),
            label_converter,
        ]
    )
    return IndustryPrediction(model.transform(users.frame).select(columns), model)


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on held-out users, per label and overall. The overall row has a null label."""
    is_correct = (col("predicted_label") == col("known_label")).cast("int")
    held_out = predictions.filter("held_out").select(
        "known_label", is_correct.alias("right")
    )
    return held_out.rollup("known_label").agg(
        count("*").alias("n_users"), avg("right").alias("accuracy")
    )


class SegmentationError(RuntimeError):
    """Raised when no k-means attempt produces k non-empty clusters that explain enough of the variance."""


@dataclass(frozen=True)
class Segmentation:
    """Users with their ``segment``, the segment centroids, and the feature scaling parameters."""

    users: DataFrame
    means: DataFrame
    scaling: DataFrame


def segment_users(activity: DataFrame, k: int = 5, seed: int = 0) -> Segmentation:
    """Cluster users with k-means on log-transformed, standardised ``compute_user_activity`` metrics.

    Segments are numbered in ascending order of mean amount received. Raises ``SegmentationError`` if
    clustering quality is too low.
    """
    spark = activity.sparkSession
    log_features = {name: _log_scale(name) for name in ACTIVITY_COLUMNS}
    activity_snapshot = snapshot(
        activity,
        **{
            name: struct(avg(expr), stddev_pop(expr))
            for name, expr in log_features.items()
        },
    )
    scaling_stats = [
        (name, *activity_snapshot.measures[name]) for name in ACTIVITY_COLUMNS
    ]
    scaled_features = [
        (log_features[name] - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in scaling_stats
    ]
    points = activity_snapshot.frame.withColumn(
        "point", array(*scaled_features)
    ).withColumn("features", array_to_vector(col("point")))

    if activity_snapshot.n_rows:
        total_sum_of_squares = activity_snapshot.n_rows * sum(
            1 for _, _, stddev in scaling_stats if stddev
        )
        clustered = materialize(
            _fit_kmeans_with_restarts(points, k, seed, total_sum_of_squares)
            .transform(points)
            .drop("features")
        )
    else:
        clustered = points.withColumn("prediction", lit(0))

    centroid = array(
        *(avg(col("point")[axis]) for axis in range(len(ACTIVITY_COLUMNS)))
    )
    cluster_stats = clustered.groupBy("prediction").agg(
        avg("received_sat").alias("received"), count("*"), centroid
    )
    sorted_clusters = sorted(
        cluster_stats.collect(),
        key=lambda cluster: (cluster.received, cluster.prediction),
    )
    means = create_local_df(
        spark,
        [(segment, *cluster) for segment, cluster in enumerate(sorted_clusters)],
        "segment int, prediction int, mean_received_sat double, n_users bigint, mean_point array<double>",
    )
    # Safe to broadcast: there are at most k segments.
    users = clustered.join(broadcast(means), "prediction").select(
        *activity.columns, "segment"
    )
    scaling = create_local_df(
        spark, scaling_stats, "measure string, log_mean double, log_stddev double"
    )
    return Segmentation(users, means.drop("prediction"), scaling)


def _fit_kmeans_with_restarts(
    points: DataFrame,
    k: int,
    seed: int,
    total_sum_of_squares: float,
    max_cost_ratio: float = 0.35,
    max_attempts: int = 8,
) -> KMeansModel:
    """Restart k-means until no cluster is empty and at most ``max_cost_ratio`` of the variance is unexplained."""
    costs = []
    for attempt in range(max_attempts):
        model = KMeans(
            k=k, seed=seed + attempt, initSteps=2 + attempt, maxIter=100, tol=1e-3
        ).fit(points)
        all_non_empty = sum(size > 0 for size in model.summary.clusterSizes) == k
        costs.append(model.summary.trainingCost)
        is_exact_fit = costs[-1] <= 1e-12 * total_sum_of_squares
        if is_exact_fit or (
            all_non_empty and costs[-1] <= max_cost_ratio * total_sum_of_squares
        ):
            return model
    raise SegmentationError(
        f"none of {max_attempts} starts filled {k} groups that leave at most {max_cost_ratio:.0%} of the spread; "
        f"the least was {min(costs) / total_sum_of_squares:.0%}"
    )
