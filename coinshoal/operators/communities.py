"""User community detection and reporting.

A *membership* table has one row per user with its ``component_id`` and its ``community`` number
within that component.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    min_by,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from coinshoal.functions.amounts import USD_DECIMALS, jaccard
from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.operators.graph.adjacency import symmetrize_edges
from coinshoal.operators.graph.blocks import BlockedGraph
from coinshoal.operators.graph.fluid import (
    FluidSettings,
    CommunityResult,
    fluid_communities,
)
from coinshoal.operators.labels import get_primary_labels
from coinshoal.operators.ranking import top_per_group, with_rank, with_running_total
from coinshoal.operators.skew import hint_hash_join_if_small, lookup, apply_per_key
from coinshoal.operators.users import (
    RARE_USAGE_THRESHOLD,
    as_graph_edges,
    neighbours,
    user_components,
)
from coinshoal.session import run_concurrently
from coinshoal.sources.scratch import materialize, snapshot

COMMUNITY_KEY_COLUMNS = ("component_id", "community")
N_PROLIFIC = 10

Weighting = Literal["partners", "transactions", "coins"]
_WEIGHT_COLUMNS = {"partners": None, "transactions": "n_tx", "coins": "value_sat"}


def detect_user_communities(
    edges: DataFrame,
    members: DataFrame | None,
    *settings: FluidSettings,
    by: Weighting = "partners",
    scope: Sequence[str] = (),
) -> list[CommunityResult]:
    """Detect communities in the undirected user graph, once per entry in ``settings``; see ``graph.fluid``.

    ``edges`` is read repeatedly, so it should be stored or materialized. ``members`` adds users that may
    have no edges. ``by`` selects the edge weight: uniform, transaction count, or the coin value from
    ``valued_edges``. With coin weights, negative sums are clamped to 0, and a user's self-weight is the
    mean weight of its partners.
    """
    raw_components = user_components(edges, members, scope).toDF(
        *scope, "id", "component", "size"
    )
    components = materialize(raw_components, packed=True)
    seeds = [config.seed for config in settings]
    with BlockedGraph(
        components, as_graph_edges(edges), scope, _WEIGHT_COLUMNS[by], seeds
    ) as graph:
        runs = (
            partial(fluid_communities, graph, config, by == "coins")
            for config in settings
        )
        results = run_concurrently(edges.sparkSession, *runs)
    return [
        replace(
            result,
            members=result.members.toDF(
                *scope, "user_id", *COMMUNITY_KEY_COLUMNS, "settled"
            ),
        )
        for result in results
    ]


def extract_neighbourhood(
    edges: DataFrame, centres: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized users (flagged by ``is_centre``) and edges of the one-hop subgraph around ``centres``."""
    centre_ids = snapshot(centres.select(col("user_id").alias("src")).distinct())
    symmetric_edges = symmetrize_edges(as_graph_edges(edges))
    partners = lookup(
        symmetric_edges,
        hint_hash_join_if_small(centre_ids.frame, centre_ids.n_rows),
        "src",
        "left_semi",
    )
    roles = centre_ids.frame.selectExpr("src AS user_id", "true AS is_centre").union(
        partners.selectExpr("dst", "false")
    )
    members = snapshot(
        roles.groupBy("user_id").agg(F.max("is_centre").alias("is_centre"))
    )
    for join_key in ("src_user", "dst_user"):
        member_ids = hint_hash_join_if_small(
            members.frame.select(col("user_id").alias(join_key)), members.n_rows
        )
        edges = lookup(edges, member_ids, join_key, "left_semi")
    return members.frame, materialize(edges)


def _join_edge_communities(
    edges: DataFrame, membership: DataFrame, distinct: bool = False
) -> DataFrame:
    """Add source and destination communities to edges. ``distinct`` deduplicates in the first join's shuffle."""
    senders = membership.select("user_id", *COMMUNITY_KEY_COLUMNS).toDF(
        "src_user", "component_id", "src_community"
    )
    receivers = membership.select("user_id", "community").toDF(
        "dst_user", "dst_community"
    )
    n_users = membership.count()

    def join_senders(df: DataFrame) -> DataFrame:
        return lookup(df, hint_hash_join_if_small(senders, n_users), "src_user")

    if distinct:
        edges_with_senders = apply_per_key(
            edges,
            "src_user",
            steps=lambda df: df.distinct().join(
                hint_hash_join_if_small(senders, n_users), "src_user"
            ),
            hot_steps=lambda df: join_senders(df.distinct()),
        )
    else:
        edges_with_senders = join_senders(edges)
    return lookup(
        edges_with_senders, hint_hash_join_if_small(receivers, n_users), "dst_user"
    )


def _get_partner_pairs(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Apply ``_join_edge_communities`` to the distinct undirected partner pairs."""
    endpoints = edges.select("src_user", "dst_user").dropna()
    pairs = endpoints.selectExpr(
        "greatest(src_user, dst_user) AS src_user",
        "least(src_user, dst_user) AS dst_user",
    )
    return _join_edge_communities(pairs, membership, distinct=True)


def community_flows(valued_edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Aggregate edges, transactions and value by source and destination community, including internal flows."""
    pairs = _join_edge_communities(valued_edges, membership).groupBy(
        "component_id", "src_community", "dst_community"
    )
    return pairs.agg(
        F.count("*").alias("n_edges"),
        F.sum("n_tx").alias("n_tx"),
        F.sum("value_sat").alias("value_sat"),
    )


def community_quality(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Compute quality metrics for each community that has an edge, counting each partner pair once.

    ``conductance`` is the fraction of its members' total degree that leaves the community. ``modularity``
    is its fraction of the component's edges minus the fraction expected under random rewiring; summed
    over a component, it gives Newman's modularity.
    """
    endpoints = _get_partner_pairs(edges, membership).selectExpr(
        "component_id",
        "explode(if(src_user = dst_user, array(src_community), array(src_community, dst_community))) AS community",
        "src_community != dst_community AS leads_out",
    )
    counts = endpoints.groupBy(*COMMUNITY_KEY_COLUMNS).agg(
        *aliased_exprs(n_ends="count(*)", n_outward="count_if(leads_out)")
    )
    # Each window partition has only one row per community.
    return counts.selectExpr(
        "*", "sum(n_ends) OVER (PARTITION BY component_id) AS all_ends"
    ).selectExpr(
        *COMMUNITY_KEY_COLUMNS,
        "(n_ends - n_outward) div 2 AS n_inner",
        "n_outward",
        "n_outward / n_ends AS conductance",
        "(n_ends - n_outward) / all_ends - pow(n_ends / all_ends, 2) AS modularity",
    )


def compute_internal_degrees(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Compute each user's ``degree``: the number of distinct partners within its own community."""
    internal_edges = _get_partner_pairs(edges, membership).filter(
        col("src_community") == col("dst_community")
    )
    endpoints = internal_edges.selectExpr(
        "explode(array_distinct(array(src_user, dst_user))) AS user_id"
    )
    degrees = hint_hash_join_if_small(
        endpoints.groupBy("user_id").agg(F.count("*").alias("degree")),
        membership.count(),
    )
    return (
        membership.select("user_id", *COMMUNITY_KEY_COLUMNS)
        .join(degrees, "user_id", "left")
        .fillna(0, ["degree"])
    )


def community_stats(degrees: DataFrame) -> DataFrame:
    """Compute each community's size and the mean, population standard deviation and maximum of its internal degrees."""
    return degrees.groupBy(*COMMUNITY_KEY_COLUMNS).agg(
        F.count("*").alias("n_users"),
        avg("degree").alias("mean_degree"),
        stddev_pop("degree").alias("stddev_degree"),
        F.max("degree").alias("max_degree"),
    )


def rank_members(degrees: DataFrame, n_prolific: int = N_PROLIFIC) -> DataFrame:
    """Rank members by internal degree, flagging each community's top members with nonzero degree as ``prolific``."""
    ranked = with_rank(
        degrees, COMMUNITY_KEY_COLUMNS, [desc("degree"), "user_id"], "member_rank"
    )
    return ranked.withColumn(
        "prolific", (col("member_rank") <= n_prolific) & (col("degree") > 0)
    )


def get_most_prolific(degrees: DataFrame, n_prolific: int = N_PROLIFIC) -> DataFrame:
    """Return only the prolific rows of ``rank_members``, without sorting entire communities."""
    connected_users = degrees.filter(col("degree") > 0)
    top_members = top_per_group(
        connected_users,
        COMMUNITY_KEY_COLUMNS,
        [desc("degree"), "user_id"],
        n_prolific,
        "member_rank",
    )
    return top_members.select(
        "user_id", *COMMUNITY_KEY_COLUMNS, col("member_rank").cast("bigint"), "degree"
    )


def biggest_traders(
    valued_edges: DataFrame, membership: DataFrame, n: int = N_PROLIFIC
) -> DataFrame:
    """Return each community's top ``n`` members by value sent to or received from other members.

    ``overlooked`` flags those outside the top ``n`` by degree, such as users with a few very large payments.
    """
    internal_edges = _join_edge_communities(valued_edges, membership).filter(
        "src_community = dst_community"
    )
    partners = neighbours(internal_edges, weight="value_sat").groupBy(
        col("src").alias("user_id")
    )
    volumes = materialize(
        membership.join(
            partners.agg(*aliased_exprs(degree="count(*)", traded_sat="sum(weight)")),
            "user_id",
        )
    )
    top_traders = top_per_group(
        volumes, COMMUNITY_KEY_COLUMNS, [desc("traded_sat"), "user_id"], n, "value_rank"
    )
    return top_traders.join(
        get_most_prolific(volumes, n).select("user_id", "member_rank"),
        "user_id",
        "left",
    ).selectExpr(
        "user_id",
        *COMMUNITY_KEY_COLUMNS,
        "value_rank",
        "traded_sat",
        "degree",
        "member_rank IS NULL AS overlooked",
    )


def busiest_address() -> Column:
    """Aggregate ``address_usage`` rows to the address with the most transactions, breaking ties by lowest id."""
    return min_by("addr_id", struct(-col("n_tx"), "addr_id"))


def describe_users(
    users: DataFrame, usage: DataFrame, edges: DataFrame, user_labels: DataFrame
) -> DataFrame:
    """Enrich users with their most used address, address counts, own labels and partner labels.

    ``usage`` is an ``address_usage`` table covering at least these users. The users and labels should be stored.
    """
    address_stats = usage.groupBy("user_id").agg(
        F.count("*").alias("n_addrs"),
        busiest_address().alias("top_addr"),
        F.max("n_tx").alias("top_addr_tx"),
        count_if(col("n_tx") < RARE_USAGE_THRESHOLD).alias("n_rare_addrs"),
    )
    enriched = users.join(address_stats, "user_id")
    symmetric_edges = symmetrize_edges(as_graph_edges(edges)).selectExpr(
        "src AS user_id", "dst AS partner"
    )
    user_ids = hint_hash_join_if_small(users.select("user_id"), users.count())
    partners, own_labels = (
        lookup(df, user_ids, "user_id", "left_semi")
        for df in (symmetric_edges, user_labels)
    )
    label_lookup = hint_hash_join_if_small(
        user_labels.selectExpr("user_id AS partner", "addr_label"), user_labels.count()
    )
    partner_labels = lookup(partners, label_lookup, "partner")
    for name, labels in {
        "own_labels": own_labels,
        "partner_labels": partner_labels,
    }.items():
        label_arrays = labels.groupBy("user_id").agg(
            sort_array(collect_set("addr_label")).alias(name)
        )
        enriched = enriched.join(label_arrays, "user_id", "left").withColumn(
            name, coalesce(name, array())
        )
    return enriched


def community_industries(membership: DataFrame, user_labels: DataFrame) -> DataFrame:
    """Count each community's labelled members and find their most common primary label."""
    label, count = col("addr_label"), col("count")
    primary_labels = hint_hash_join_if_small(
        get_primary_labels(user_labels), user_labels.count()
    )
    label_counts = (
        membership.join(primary_labels, "user_id", "left")
        .groupBy(*COMMUNITY_KEY_COLUMNS, label)
        .count()
    )
    n_labelled = when(label.isNotNull(), count).otherwise(0)
    return label_counts.groupBy(*COMMUNITY_KEY_COLUMNS).agg(
        F.sum(count).alias("n_users"),
        F.sum(n_labelled).alias("n_labelled"),
        min_by(label, struct(-n_labelled, label)).alias("top_label"),
        F.max(n_labelled).alias("n_top"),
    )


def summarize_community_spending(
    classified: DataFrame, users: DataFrame, membership: DataFrame
) -> DataFrame:
    """Aggregate transaction counts and USD values by the main sender's community, year and class.

    ``median_usd`` is the lower median. ``tx_pct`` is the class's percentage of the community's transactions that year.
    """
    group_cols = [*COMMUNITY_KEY_COLUMNS, "year", "class_name"]
    amounts = classified.groupBy("in_addr", "year", "class_name", "usd").agg(
        *aliased_exprs(n_equal="count(*)")
    )
    for lookup_df, join_key in (
        (users.selectExpr("addr_id AS in_addr", "user_id"), "in_addr"),
        (membership, "user_id"),
    ):
        amounts = lookup(
            amounts, hint_hash_join_if_small(lookup_df, lookup_df.count()), join_key
        )
    spending = materialize(amounts.select(*group_cols, "user_id", "usd", "n_equal"))
    counts = snapshot(
        spending.groupBy(group_cols).agg(
            *aliased_exprs(n_tx="sum(n_equal)", n_senders="count(DISTINCT user_id)")
        )
    )

    value_counts = spending.groupBy(*group_cols, "usd").agg(
        *aliased_exprs(n_equal="sum(n_equal)")
    )
    cumulative_counts = with_running_total(
        value_counts, group_cols, ["usd"], col("n_equal"), "n_up_to"
    )
    agg_exprs = aliased_exprs(
        total_usd=f"round(sum(usd * n_equal), {USD_DECIMALS})",
        median_usd="min(if(2 * n_up_to >= n_tx, usd, NULL))",
        max_usd="max(usd)",
    )
    with_totals = lookup(
        cumulative_counts,
        hint_hash_join_if_small(counts.frame, counts.n_rows),
        group_cols,
    )
    class_stats = with_totals.groupBy(*group_cols, "n_tx", "n_senders").agg(*agg_exprs)
    # Each window partition has only one row per class.
    tx_pct_expr = f"100D * n_tx / sum(n_tx) OVER (PARTITION BY {', '.join(COMMUNITY_KEY_COLUMNS)}, year) AS tx_pct"
    return class_stats.selectExpr(
        *group_cols,
        "n_tx",
        "n_senders",
        "total_usd",
        "median_usd",
        "max_usd",
        tx_pct_expr,
    )


def compare_memberships(base: DataFrame, **others: DataFrame) -> DataFrame:
    """Compare each user's community in the base membership ``a`` with its community in each named membership.

    ``overlap_<name>`` is the Jaccard similarity of the two communities' member sets.
    """
    joined = base.select(
        "user_id", "component_id", col("community").alias("community_a")
    )
    for name, other in others.items():
        joined = joined.join(
            other.select("user_id", col("community").alias(f"community_{name}")),
            "user_id",
        )
    joined = materialize(joined)

    # Users with identical assignments in every membership have the same overlaps, so compute them once per group.
    group_cols = joined.columns[1:]
    group_counts = joined.groupBy(group_cols).count()

    def count_shared_members(*names: str):
        return F.sum("count").over(
            Window.partitionBy("component_id", *(f"community_{name}" for name in names))
        )

    overlaps = {
        f"overlap_{name}": jaccard(
            count_shared_members("a", name),
            count_shared_members("a"),
            count_shared_members(name),
        )
        for name in others
    }
    group_counts = group_counts.repartition("component_id").withColumns(overlaps)
    return lookup(
        joined,
        hint_hash_join_if_small(group_counts.drop("count"), joined.count()),
        group_cols,
    )
