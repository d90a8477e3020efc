"""Label users, their counterparties and their coins using a public address book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
)

from coinshoal.functions.text import normalize_label
from coinshoal.operators.dating import with_dates
from coinshoal.operators.graph.adjacency import symmetrize_edges
from coinshoal.operators.graph.search import nearest_sources
from coinshoal.operators.skew import hint_hash_join_if_small, lookup, with_group_totals
from coinshoal.operators.users import as_graph_edges, user_ids
from coinshoal.sources.scratch import materialize


def normalize_labels(address_book: DataFrame) -> DataFrame:
    """Lowercase and trim labels, and drop entries that have no label."""
    return address_book.withColumn(
        "addr_label", normalize_label(col("addr_label"))
    ).dropna(subset=["addr_label"])


def label_users(users: DataFrame, address_book: DataFrame) -> DataFrame:
    """Return each user's labels with the address count per label.

    ``is_main`` flags the primary label: the one with the most addresses, with ties going to the first by code point.
    """
    address_labels = (
        normalize_labels(address_book).select("addr_id", "addr_label").distinct()
    )
    user_addresses = lookup(
        users.select("addr_id", "user_id"),
        hint_hash_join_if_small(address_labels, address_book.count()),
        "addr_id",
    )
    label_counts = user_addresses.groupBy("user_id", "addr_label").agg(
        count("*").alias("n_addrs")
    )
    primary_label = min_by("addr_label", struct(-col("n_addrs"), "addr_label"))
    with_primary = with_group_totals(
        label_counts, ["user_id"], main_label=primary_label
    )
    return with_primary.withColumn(
        "is_main", col("addr_label") == col("main_label")
    ).drop("main_label")


def get_primary_labels(user_labels: DataFrame) -> DataFrame:
    """Return the primary label of each user in the output of ``label_users``."""
    return user_labels.filter("is_main").select("user_id", "addr_label")


def labelled_counterparties(edges: DataFrame, user_labels: DataFrame) -> DataFrame:
    """Count counterparties and transactions by user, counterparty label and direction (``paid`` or ``received``)."""
    user_edges = edges.selectExpr(
        "stack(2, src_user, dst_user, 'paid', dst_user, src_user, 'received') AS (user_id, partner, direction)",
        "n_tx",
    )
    labelled_edges = lookup(
        user_edges,
        user_labels.select(col("user_id").alias("partner"), "addr_label"),
        "partner",
    )
    return labelled_edges.groupBy("user_id", "addr_label", "direction").agg(
        count("*").alias("n_partners"), F.sum("n_tx").alias("n_tx")
    )


def industry_flows(
    payments: DataFrame, dated_transactions: DataFrame, user_labels: DataFrame
) -> DataFrame:
    """Aggregate yearly transaction counts and value between primary labels. Unlabelled users get an empty label."""
    flows = with_dates(payments, dated_transactions, "year")
    for side in ("src", "dst"):
        flows = lookup(
            flows,
            get_primary_labels(user_labels).toDF(f"{side}_user", f"{side}_label"),
            f"{side}_user",
            "left",
        )
    grouped = flows.fillna("", ["src_label", "dst_label"]).groupBy(
        "year", "src_label", "dst_label"
    )
    return grouped.agg(
        count_distinct("tx_id").alias("n_tx"), F.sum("value_sat").alias("value_sat")
    )


def find_nearest_labelled_users(
    edges: DataFrame, users: DataFrame, user_labels: DataFrame
) -> DataFrame:
    """Find each user's nearest labelled user in the undirected graph, returning nulls if none is reachable."""
    labelled_users = get_primary_labels(user_labels).withColumnRenamed(
        "user_id", "known_user"
    )
    nearest = nearest_sources(
        symmetrize_edges(as_graph_edges(edges)),
        labelled_users.select(col("known_user").alias("id")),
    )
    nearest_labels = lookup(
        nearest.toDF("user_id", "hops", "known_user"), labelled_users, "known_user"
    )
    return user_ids(users).select("user_id").join(nearest_labels, "user_id", "left")


def trace_coins(
    inputs: DataFrame,
    outputs: DataFrame,
    address_book: DataFrame,
    label: str,
    max_hops: int,
) -> DataFrame:
    """Return the outputs to addresses with ``label`` (hop 0) and all downstream outputs within ``max_hops``.

    When a traced output is spent, all outputs of the spending transaction are traced. The search
    therefore runs on the transaction graph and never pairs up a transaction's inputs and outputs.
    """
    source_addresses = normalize_labels(address_book).filter(
        col("addr_label") == normalize_label(lit(label))
    )
    source_addresses = materialize(
        source_addresses.select("addr_id", lit(0).alias("own_hops")).distinct()
    )
    flagged_outputs = lookup(outputs, source_addresses, "addr_id", "left")

    join_keys = ["prev_tx_id", "prev_output_seq"]
    outpoints = (
        flagged_outputs.select("tx_id", "seq", "own_hops")
        .distinct()
        .toDF(*join_keys, "own_hops")
    )
    spends = materialize(
        lookup(inputs.select("tx_id", *join_keys), outpoints, join_keys)
    )
    first_hop_txs = spends.filter((col("own_hops") == 0) & lit(max_hops > 0)).select(
        col("tx_id").alias("id")
    )
    reachable_txs = nearest_sources(
        spends.selectExpr("prev_tx_id AS src", "tx_id AS dst"),
        first_hop_txs,
        max_hops - 1,
    )

    traced = lookup(
        flagged_outputs,
        reachable_txs.selectExpr("id AS tx_id", "hops + 1 AS tx_hops"),
        "tx_id",
        "left",
    )
    hops = coalesce("own_hops", "tx_hops").alias("hops")
    return (
        traced.select("tx_id", "seq", hops, "addr_id", "value_sat")
        .dropna(subset=["hops"])
        .distinct()
    )
