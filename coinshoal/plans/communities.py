"""Community detection on the user graph. Given the same settings, all plans use the same community assignments."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coinshoal.functions.centroids import BIG_FISH
from coinshoal.jobs import network
from coinshoal.jobs.watchlist import build_watchlist
from coinshoal.operators import communities, lineage
from coinshoal.operators.dating import with_dates
from coinshoal.operators.graph.fluid import FluidSettings
from coinshoal.operators.market import user_classes
from coinshoal.operators.users import user_edges, user_ids, valued_edges
from coinshoal.plans.steps import (
    classified_senders,
    dated_transactions,
    owner_labels,
    owners_and_payments,
)
from coinshoal.session import run_concurrently
from coinshoal.sources.scratch import materialize, scratch_path
from coinshoal.sources.tables import read_ledger, read_legs, read_tables

DEFAULTS = FluidSettings()


def _detect_and_store_communities(
    spark: SparkSession, data_dir: str, settings: FluidSettings, weighted: bool = False
) -> tuple[str, str]:
    """Write the user graph and its detected communities, and return both paths."""
    graph_path = scratch_path(spark, "graph")
    communities_path = scratch_path(spark, "communities")
    network.build_user_graph(*read_legs(spark, data_dir), graph_path)
    network.detect_communities(spark, graph_path, communities_path, settings, weighted)
    return graph_path, communities_path


def _edges_and_membership(
    spark: SparkSession, data_dir: str, settings: FluidSettings
) -> tuple[DataFrame, DataFrame]:
    graph_path, communities_path = _detect_and_store_communities(
        spark, data_dir, settings
    )
    return network.read_edges(spark, graph_path), network.read_members(
        spark, communities_path
    )


def _valued_edges_and_membership(
    spark: SparkSession, data_dir: str, settings: FluidSettings
) -> tuple[DataFrame, DataFrame]:
    owners, payments = owners_and_payments(spark, data_dir)
    edges = materialize(valued_edges(payments))
    (result,) = communities.detect_user_communities(edges, user_ids(owners), settings)
    return edges, materialize(result.members)


def _owners_and_edges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    owners, payments = owners_and_payments(spark, data_dir)
    return owners, materialize(user_edges(payments))


def _yearly_membership(
    spark: SparkSession, data_dir: str, settings: FluidSettings
) -> DataFrame:
    _, payments = owners_and_payments(spark, data_dir)
    edges = materialize(
        user_edges(
            with_dates(payments, dated_transactions(spark, data_dir), "year"), ["year"]
        )
    )
    (result,) = communities.detect_user_communities(
        edges, None, replace(settings, limit_size=False), scope=["year"]
    )
    return materialize(result.members)


def detect_communities(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Partition each connected component of the user graph into communities (ten by default)."""
    return network.read_members(
        spark, _detect_and_store_communities(spark, data_dir, settings)[1]
    )


def weighted_communities(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Detect communities with edges weighted by transaction count."""
    return network.read_members(
        spark,
        _detect_and_store_communities(spark, data_dir, settings, weighted=True)[1],
    )


def coin_weighted_communities(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Detect communities weighted by coin volume, so a few large payments count as much as many small ones."""
    return network.detect_coin_communities(
        *read_legs(spark, data_dir), scratch_path(spark, "communities"), settings
    )


def community_stats(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Compute each community's size and internal connectivity."""
    return communities.community_stats(
        communities.compute_internal_degrees(
            *_edges_and_membership(spark, data_dir, settings)
        )
    )


def prolific_users(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Rank the members of each community by internal degree."""
    return communities.rank_members(
        communities.compute_internal_degrees(
            *_edges_and_membership(spark, data_dir, settings)
        )
    )


def community_report(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Report addresses of interest: each community's top-ranked users, enriched with address book data."""
    graph_path, communities_path = _detect_and_store_communities(
        spark, data_dir, settings
    )
    tables = read_tables(spark, data_dir, "tx_inputs", "tx_outputs", "address_book")
    return network.community_report(
        *tables, graph_path, communities_path, scratch_path(spark, "report")
    )


def address_watchlist(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Build the final watchlist of addresses flagged for spending, wealth, activity or community, with reasons."""
    reference_tables = read_tables(spark, data_dir, "price_book", "address_book")
    return build_watchlist(
        read_ledger(spark, data_dir),
        *reference_tables,
        scratch_path(spark, "watchlist"),
        settings
    )


def community_spending(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Aggregate each community's outgoing transaction count and USD value by year and spending class."""
    classified, (graph_path, communities_path) = run_concurrently(
        spark,
        lambda: classified_senders(spark, data_dir),
        lambda: _detect_and_store_communities(spark, data_dir, settings),
    )
    owners = network.get_user_store(spark, graph_path).read()
    return communities.summarize_community_spending(
        classified, owners, network.read_members(spark, communities_path)
    )


def community_industries(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Infer each community's industry, such as betting or mining, from its labelled members."""
    graph_path, communities_path = _detect_and_store_communities(
        spark, data_dir, settings
    )
    user_labels = owner_labels(
        spark, data_dir, network.get_user_store(spark, graph_path).read()
    )
    return communities.community_industries(
        network.read_members(spark, communities_path), user_labels
    )


def community_flows(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Aggregate payment volume within and between communities."""
    return communities.community_flows(
        *_valued_edges_and_membership(spark, data_dir, settings)
    )


def biggest_traders(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Return each community's top members by coin volume, flagging those missed by the degree ranking."""
    return communities.biggest_traders(
        *_valued_edges_and_membership(spark, data_dir, settings)
    )


def community_quality(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Compute each community's conductance and modularity contribution."""
    return communities.community_quality(
        *_edges_and_membership(spark, data_dir, settings)
    )


def community_stability(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Measure community stability against runs with a different seed (``b``) and half as many communities (``c``)."""
    owners, edges = _owners_and_edges(spark, data_dir)
    variants = (
        settings,
        replace(settings, seed=settings.seed + 1),
        replace(settings, k=-(-settings.k // 2)),
    )
    baseline, reseeded, half_k = (
        result.members
        for result in communities.detect_user_communities(
            edges, user_ids(owners), *variants
        )
    )
    return communities.compare_memberships(baseline, b=reseeded, c=half_k)


def big_fish_communities(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Detect communities in the subgraph of Big Fish senders and their direct neighbours."""
    classified, (owners, edges) = run_concurrently(
        spark,
        lambda: classified_senders(spark, data_dir),
        lambda: _owners_and_edges(spark, data_dir),
    )
    big_fish_users = user_classes(
        classified.filter(col("class_name") == BIG_FISH), owners
    )
    members, subgraph_edges = communities.extract_neighbourhood(
        edges.drop("n_tx"), big_fish_users
    )
    (result,) = communities.detect_user_communities(
        subgraph_edges, members, replace(settings, limit_size=False)
    )
    return members.withColumnRenamed("is_centre", "is_big").join(
        result.members, "user_id"
    )


def yearly_communities(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Detect communities per year and compute the year-over-year overlap of each user's community."""
    return lineage.with_yearly_overlap(_yearly_membership(spark, data_dir, settings))


def community_lineage(
    spark: SparkSession, data_dir: str, settings: FluidSettings = DEFAULTS
) -> DataFrame:
    """Assign stable IDs to yearly communities and track when they form, split, merge and dissolve."""
    return lineage.community_lineage(_yearly_membership(spark, data_dir, settings))
