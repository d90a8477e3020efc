"""Plans for clustering addresses into users, analysing their payment graph and applying address book labels."""

from pyspark.sql import DataFrame, SparkSession

from coinshoal.jobs import models, network
from coinshoal.operators import labels, users
from coinshoal.plans.steps import (
    address_owners,
    dated_transactions,
    owner_labels,
    owners_and_payments,
)
from coinshoal.sources.scratch import materialize, scratch_path
from coinshoal.sources.tables import read_legs, read_table, write_table


def cluster_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the address-to-user mapping, assigning co-spent addresses to the same user."""
    return network.build_users(
        *read_legs(spark, data_dir), scratch_path(spark, "graph")
    )


def build_user_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the directed user payment graph, weighted by transaction count."""
    return network.build_user_graph(
        *read_legs(spark, data_dir), scratch_path(spark, "graph")
    )


def value_weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight user graph edges by coin volume, so a few large payments count as much as many small ones."""
    _, payments = owners_and_payments(spark, data_dir)
    return users.with_value_share(materialize(users.valued_edges(payments)))


def user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the user graph."""
    owners, payments = owners_and_payments(spark, data_dir)
    return users.user_components(payments, users.user_ids(owners))


def user_addresses(
    spark: SparkSession,
    data_dir: str,
    selected_users: DataFrame | None = None,
    n: int = 100,
) -> DataFrame:
    """List all addresses for each of ``selected_users``, defaulting to the top ``n`` users by degree."""
    owners, payments = owners_and_payments(spark, data_dir)
    return users.address_lists(
        owners,
        (
            users.top_users_by_degree(payments, n)
            if selected_users is None
            else selected_users
        ),
    )


def user_address_rows(
    spark: SparkSession,
    data_dir: str,
    selected_users: DataFrame | None = None,
    n: int = 100,
) -> DataFrame:
    """Like ``user_addresses``, but write one row per address so a user's addresses need not fit in a single task."""
    owners, payments = owners_and_payments(spark, data_dir)
    addresses = users.get_user_addresses(
        owners,
        (
            users.top_users_by_degree(payments, n)
            if selected_users is None
            else selected_users
        ),
    )
    return write_table(addresses, scratch_path(spark, "addresses"))


def address_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per address, flagging each user's primary address and any spam-like or rarely used ones."""
    return users.address_activity(
        users.address_usage(
            *read_legs(spark, data_dir), address_owners(spark, data_dir)
        )
    )


def steady_partners(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find groups of users linked by recurring monthly transactions."""
    _, payments = owners_and_payments(spark, data_dir)
    return users.find_recurring_partners(
        payments, dated_transactions(spark, data_dir), min_months
    )


def graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure user graph connectivity as the ledger grows."""
    return users.graph_growth(
        read_table(spark, data_dir, "tx_overview"), *read_legs(spark, data_dir)
    )


def user_influence(
    spark: SparkSession, data_dir: str, n_iterations: int = 20
) -> DataFrame:
    """Score user influence with PageRank on the value-weighted payment graph."""
    owners, payments = owners_and_payments(spark, data_dir)
    return users.compute_influence(users.valued_edges(payments), owners, n_iterations)


def label_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label users based on the address book entries for their addresses."""
    return labels.label_users(
        address_owners(spark, data_dir), read_table(spark, data_dir, "address_book")
    )


def labelled_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who paid, or were paid by, a labelled service such as a betting site or mining pool."""
    owners, payments = owners_and_payments(spark, data_dir)
    user_labels = labels.label_users(
        owners, read_table(spark, data_dir, "address_book")
    )
    return labels.labelled_counterparties(users.user_edges(payments), user_labels)


def industry_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly coin flows between user industries."""
    owners, payments = owners_and_payments(spark, data_dir)
    return labels.industry_flows(
        payments,
        dated_transactions(spark, data_dir),
        owner_labels(spark, data_dir, owners),
    )


def nearest_labelled_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's nearest labelled user in the graph, as an indicator of affiliation."""
    owners, payments = owners_and_payments(spark, data_dir)
    return labels.find_nearest_labelled_users(
        users.user_edges(payments), owners, owner_labels(spark, data_dir, owners)
    )


def trace_stolen_coins(
    spark: SparkSession, data_dir: str, label: str = "theft", max_hops: int = 10
) -> DataFrame:
    """Trace coins from addresses reported under ``label`` to their downstream outputs."""
    return labels.trace_coins(
        *read_legs(spark, data_dir),
        read_table(spark, data_dir, "address_book"),
        label,
        max_hops
    )


def predict_user_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's industry with a model trained on the behaviour of labelled users."""
    owners = address_owners(spark, data_dir)
    output_path = scratch_path(spark, "industries")
    address_book = read_table(spark, data_dir, "address_book")
    return models.predict_industries(
        *read_legs(spark, data_dir), owners, address_book, output_path
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users, rather than transactions, into five segments by economic behaviour."""
    owners = address_owners(spark, data_dir)
    return models.segment_users(
        *read_legs(spark, data_dir), owners, scratch_path(spark, "segments")
    )
