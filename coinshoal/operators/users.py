"""Address clustering and the user payment graph.

Clustering uses the common-input-ownership heuristic: spending from several addresses in one transaction
requires all their keys, so they belong to one *user*. Clusters that share an address are merged. A
user's ID is its smallest address ID.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    rank,
    row_number,
    sort_array,
    try_divide,
    when,
)

from coinshoal.functions.literals import create_local_df
from coinshoal.operators.dating import with_dates
from coinshoal.operators.graph.adjacency import symmetrize_edges
from coinshoal.operators.graph.components import connected_components
from coinshoal.operators.graph.pagerank import pagerank
from coinshoal.operators.legs import union_legs
from coinshoal.operators.ranking import values_at_ranks, with_rank
from coinshoal.operators.skew import (
    hint_hash_join_if_small,
    lookup,
    apply_per_key,
    with_group_totals,
)
from coinshoal.sources.scratch import materialize

# Transaction counts above which an address is considered spam-like, and below which it is considered rare.
SPAM_USAGE_THRESHOLD = 16_000
RARE_USAGE_THRESHOLD = 5


def _drop_null_addresses(legs: DataFrame) -> DataFrame:
    return legs.filter(col("addr_id").isNotNull())


def cluster_addresses(
    inputs: DataFrame, outputs: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Map each address to its ``user_id`` and that user's ``n_addrs``. Receive-only addresses are singletons."""
    addresses = _drop_null_addresses(
        inputs.select(*scope, "addr_id").union(outputs.select(*scope, "addr_id"))
    )
    components = connected_components(
        co_spend_edges(inputs, scope), addresses.toDF(*scope, "id"), scope
    )
    return components.toDF(*scope, "addr_id", "user_id", "n_addrs")


def co_spend_edges(inputs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Link each input address to the smallest one in its transaction, forming a star rather than a clique."""
    tx_keys = [*scope, "tx_id"]
    star_edges = apply_per_key(
        inputs.select(*tx_keys, col("addr_id").alias("src")).dropna(),
        "tx_id",
        steps=lambda df: df.withColumn(
            "dst", F.min("src").over(Window.partitionBy(tx_keys))
        ),
        hot_steps=lambda df: with_group_totals(df, ["tx_id", *scope], dst=F.min("src")),
    )
    return star_edges.filter(col("src") != col("dst")).drop("tx_id")


def user_ids(users: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per user, avoiding a shuffle by keeping the address whose ID is the user ID."""
    return users.filter(col("addr_id") == col("user_id")).select(
        *scope, "user_id", "n_addrs"
    )


def merge_into_users(
    users: DataFrame, new_inputs: DataFrame, new_outputs: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``users`` for a batch of new legs, each with its ``old_user_id``.

    ``new_inputs`` must contain all inputs, old and new, of the transactions it references. Known addresses
    are replaced by their user IDs, so the graph to merge is only as large as the batch.
    """
    spends = lookup(
        new_inputs.select("tx_id", "addr_id"),
        users.select("addr_id", "user_id"),
        "addr_id",
        "left",
    )
    resolved_inputs = materialize(
        spends.select("tx_id", coalesce("user_id", "addr_id").alias("addr_id"))
    )
    components = connected_components(co_spend_edges(resolved_inputs)).selectExpr(
        "id AS stand_in", "component"
    )

    batch_addrs = _drop_null_addresses(
        new_inputs.select("addr_id").union(new_outputs.select("addr_id"))
    ).distinct()
    existing_addrs = users.toDF("addr_id", "old_user_id", "old_n_addrs")
    all_addrs = existing_addrs.unionByName(
        batch_addrs.join(users, "addr_id", "left_anti"), allowMissingColumns=True
    )
    assignments = lookup(
        all_addrs.withColumn("stand_in", coalesce("old_user_id", "addr_id")),
        components,
        "stand_in",
        "left",
    )
    affected_addrs = assignments.filter(
        "component IS NOT NULL OR old_user_id IS NULL"
    ).select(
        "addr_id", coalesce("component", "addr_id").alias("user_id"), "old_user_id"
    )
    updates = with_group_totals(
        materialize(affected_addrs), ["user_id"], n_addrs=count("*")
    )
    return updates.select("addr_id", "user_id", "n_addrs", "old_user_id")


def payments(
    inputs: DataFrame, outputs: DataFrame, users: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the amount that each transaction's sender (``src_user``) paid to each other user (``dst_user``).

    All input addresses of a transaction have one owner, so any of them identifies the sender and there is
    no need to pair inputs with outputs. ``users`` is read several times, so it should be materialized.
    """
    tx_keys = [*scope, "tx_id"]
    addr_keys = [*scope, "addr_id"]
    owners = hint_hash_join_if_small(users.select(*addr_keys, "user_id"), users.count())
    sender_legs = inputs.groupBy(tx_keys).agg(
        F.min("addr_id").alias("addr_id"), lit(True).alias("sends")
    )
    output_legs = outputs.selectExpr(
        *tx_keys, "addr_id", "false AS sends", "seq", "value_sat"
    )
    user_legs = lookup(
        output_legs.unionByName(sender_legs.dropna(), allowMissingColumns=True),
        owners,
        addr_keys,
    ).drop("addr_id")

    def sum_payments(legs: DataFrame) -> DataFrame:
        transfers = legs.withColumnRenamed("user_id", "dst_user").filter(
            "NOT sends AND src_user != dst_user"
        )
        return transfers.groupBy(*tx_keys, "src_user", "dst_user").agg(
            F.sum("value_sat").alias("value_sat")
        )

    def aggregate_with_window(legs: DataFrame) -> DataFrame:
        tx_window = Window.partitionBy(tx_keys)
        dedup_cols = ["sends", "user_id", "seq", "value_sat"]
        is_first_copy = row_number().over(tx_window.orderBy(dedup_cols)) == rank().over(
            tx_window.orderBy(dedup_cols)
        )
        deduplicated = legs.withColumn(
            "value_sat", when(is_first_copy, col("value_sat"))
        )
        return sum_payments(
            deduplicated.withColumn(
                "src_user", F.max(when(col("sends"), col("user_id"))).over(tx_window)
            )
        )

    def aggregate_with_join(legs: DataFrame) -> DataFrame:
        senders = legs.filter("sends").select(
            *tx_keys, col("user_id").alias("src_user")
        )
        return sum_payments(lookup(legs.distinct(), senders, ["tx_id", *scope]))

    return apply_per_key(
        user_legs,
        "tx_id",
        aggregate_with_window,
        hot_steps=aggregate_with_join,
        sample_from=outputs,
    )


def user_edges(payments: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build one directed edge per sender and receiver, weighted by transaction count."""
    return payments.groupBy(*scope, "src_user", "dst_user").agg(
        count("*").alias("n_tx")
    )


def update_edges(
    edges: DataFrame,
    old_payments: DataFrame,
    new_payments: DataFrame,
    user_id_mapping: DataFrame,
) -> DataFrame:
    """Incrementally update ``user_edges`` by retracting ``old_payments`` and adding ``new_payments``.

    ``user_id_mapping`` maps each ``old_user_id`` removed by a merge to its new ``user_id``. The payments
    must cover every transaction that paid such a user, since one that paid two merged users now counts once.
    """

    def to_edge_deltas(df: DataFrame, delta: int) -> DataFrame:
        return df.selectExpr("src_user", "dst_user", f"{delta}L AS n_tx")

    adjusted = edges.select("src_user", "dst_user", "n_tx").union(
        to_edge_deltas(old_payments, -1)
    )
    adjusted = lookup(
        adjusted,
        user_id_mapping.selectExpr("old_user_id AS src_user", "user_id"),
        "src_user",
        "left",
    )
    counts = adjusted.selectExpr(
        "coalesce(user_id, src_user) AS src_user", "dst_user", "n_tx"
    ).union(to_edge_deltas(new_payments, 1))
    totals = counts.groupBy("src_user", "dst_user").agg(F.sum("n_tx").alias("n_tx"))
    return totals.filter("n_tx > 0 AND src_user != dst_user")


def valued_edges(payments: DataFrame) -> DataFrame:
    """Build ``user_edges`` with the total amount paid and the largest amount paid in one transaction."""
    return payments.groupBy("src_user", "dst_user").agg(
        count("*").alias("n_tx"),
        F.sum("value_sat").alias("value_sat"),
        F.max("value_sat").alias("max_tx_sat"),
    )


def with_value_share(valued_edges: DataFrame) -> DataFrame:
    """Add each edge's share of its sender's total amount paid, or null if that total is zero."""
    with_totals = with_group_totals(
        valued_edges, ["src_user"], valued_edges.count(), sent_sat=F.sum("value_sat")
    )
    return with_totals.withColumn(
        "value_share", try_divide("value_sat", "sent_sat")
    ).drop("sent_sat")


def as_graph_edges(edges: DataFrame) -> DataFrame:
    """Rename the user edge columns to ``src`` and ``dst``, as the graph algorithms expect."""
    return edges.withColumnsRenamed({"src_user": "src", "dst_user": "dst"})


def neighbours(
    edges: DataFrame, scope: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return one edge per direction for each pair of partners, weighted by 1 or by ``weight`` summed over both directions."""
    pairs = symmetrize_edges(as_graph_edges(edges)).groupBy(*scope, "src", "dst")
    return pairs.agg(
        (F.sum(weight) if weight else lit(1).cast("bigint")).alias("weight")
    )


def user_components(
    edges: DataFrame, users: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each user's ``component_id`` and ``component_size``. Pass ``users`` to include isolated users."""
    vertices = (
        None if users is None else users.select(*scope, col("user_id").alias("id"))
    )
    components = connected_components(as_graph_edges(edges), vertices, scope)
    return components.toDF(*scope, "user_id", "component_id", "component_size")


def top_users_by_degree(edges: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` users with the most distinct partners in either direction, breaking ties by lowest ID."""
    degrees = (
        neighbours(edges)
        .groupBy(col("src").alias("user_id"))
        .agg(count("*").alias("n_partners"))
    )
    return degrees.orderBy(desc("n_partners"), "user_id").limit(n)


def get_user_addresses(users: DataFrame, selected_users: DataFrame) -> DataFrame:
    """One row per address of the chosen users, with the other columns of ``chosen``."""
    return lookup(
        users.select("user_id", "addr_id"), selected_users.distinct(), "user_id"
    )


def address_lists(users: DataFrame, selected_users: DataFrame) -> DataFrame:
    """Return one row per selected user with an array of its addresses in ascending order.

    Each array must fit in one task's memory; ``get_user_addresses`` returns the same data without that limit.
    """
    by_user = get_user_addresses(users, selected_users).groupBy(
        selected_users.drop("n_addrs").columns
    )
    return by_user.agg(
        count("*").alias("n_addrs"),
        sort_array(collect_list("addr_id")).alias("addr_ids"),
    )


def address_usage(
    inputs: DataFrame, outputs: DataFrame, users: DataFrame, few_users: bool = False
) -> DataFrame:
    """Count the transactions in which each address of ``users`` appears as an input or output.

    With ``few_users``, legs of other addresses are filtered out before counting, and ``users`` should be materialized.
    """
    legs = all_legs = _drop_null_addresses(union_legs(inputs, outputs)).select(
        "addr_id", "tx_id"
    )
    if few_users:
        legs = lookup(
            legs,
            hint_hash_join_if_small(users.select("addr_id"), users.count()),
            "addr_id",
            "left_semi",
        )

    def count_transactions(df: DataFrame) -> DataFrame:
        return df.distinct().groupBy("addr_id").agg(count("*").alias("n_tx"))

    return users.select("addr_id", "user_id").join(
        apply_per_key(legs, "addr_id", count_transactions, sample_from=all_legs),
        "addr_id",
    )


def address_activity(usage: DataFrame) -> DataFrame:
    """Rank ``address_usage`` rows within each user and label them ``spam_like``, ``rare`` or ``usual``."""
    n_tx = col("n_tx")
    activity = (
        when(n_tx > SPAM_USAGE_THRESHOLD, "spam_like")
        .when(n_tx < RARE_USAGE_THRESHOLD, "rare")
        .otherwise("usual")
    )
    return with_rank(
        usage, ["user_id"], [n_tx.desc(), "addr_id"], "addr_rank"
    ).withColumn("activity", activity)


def find_recurring_partners(
    payments: DataFrame, dated_transactions: DataFrame, min_months: int
) -> DataFrame:
    """Find connected components of user pairs with payments, in either direction, in at least ``min_months`` months."""
    pair_months = with_dates(payments, dated_transactions, "year", "month").select(
        least("src_user", "dst_user").alias("src"),
        greatest("src_user", "dst_user").alias("dst"),
        "year",
        "month",
    )
    recurring_pairs = materialize(
        pair_months.distinct()
        .groupBy("src", "dst")
        .count()
        .filter(col("count") >= min_months)
    )
    degrees = symmetrize_edges(recurring_pairs).groupBy(col("src").alias("id")).count()
    return degrees.join(connected_components(recurring_pairs), "id").toDF(
        "user_id", "n_partners", "group_id", "group_size"
    )


def compute_influence(
    valued_edges: DataFrame, users: DataFrame, n_passes: int
) -> DataFrame:
    """Compute each user's PageRank, with edges weighted by amount paid."""
    weighted_edges = with_value_share(valued_edges.filter(col("value_sat") > 0))
    edges = as_graph_edges(weighted_edges).withColumnRenamed("value_share", "share")
    return pagerank(
        user_ids(users).select(col("user_id").alias("id")), edges, n_passes
    ).toDF("user_id", "score")


def graph_growth(
    tx_overview: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    min_prefix_size: int = 1_000,
) -> DataFrame:
    """Measure the user graph on ledger prefixes that grow tenfold from ``min_prefix_size`` transactions to all.

    The prefixes are processed together as separate graphs. Their sizes form a geometric series, so
    combined they have at most about twice the rows of the full ledger.
    """

    def get_prefix_sizes(total: int) -> list[int]:
        return [
            size
            for power in range(len(str(total)))
            if (size := min_prefix_size * 10**power) < total
        ] + [total]

    last_ids = values_at_ranks(tx_overview, [], "tx_id", get_prefix_sizes).get(
        (), {0: 0}
    )
    prefix_exprs = [
        when(col("tx_id") <= last_id, lit(size).cast("bigint"))
        for size, last_id in last_ids.items()
    ]

    def explode_by_prefix(legs: DataFrame) -> DataFrame:
        matched_legs = lookup(legs, tx_overview.select("tx_id"), "tx_id", "left_semi")
        materialized_legs = materialize(
            matched_legs.select("tx_id", "seq", "addr_id", "value_sat")
        )
        return materialized_legs.withColumn(
            "prefix", explode(array(*prefix_exprs))
        ).filter(col("prefix").isNotNull())

    scope = ["prefix"]
    inputs = explode_by_prefix(inputs)
    outputs = explode_by_prefix(outputs)
    users = materialize(cluster_addresses(inputs, outputs, scope))
    edges = materialize(user_edges(payments(inputs, outputs, users, scope), scope))
    components = user_components(edges, user_ids(users, scope), scope)
    metrics = [
        create_local_df(
            tx_overview.sparkSession, [(size,) for size in last_ids], "prefix bigint"
        ),
        user_ids(users, scope)
        .groupBy(scope)
        .agg(F.sum("n_addrs").alias("n_addrs"), count("*").alias("n_users")),
        edges.groupBy(scope).agg(count("*").alias("n_edges")),
        components.groupBy(scope).agg(
            count_if(col("user_id") == col("component_id")).alias("n_components"),
            F.max("component_size").alias("largest_component"),
        ),
    ]
    joined = reduce(lambda left, right: left.join(right, scope, "left"), metrics)
    return joined.fillna(0).withColumnRenamed("prefix", "n_tx")
