"""Jobs that build the user graph, detect communities and report addresses of interest.

A *graph* directory contains ``users`` (the address-to-user mapping) and ``edges``. A *communities* directory
contains ``members`` (the user-to-community mapping) and ``run`` (detection settings and convergence statistics).
"""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from coinshoal.functions.literals import create_local_df
from coinshoal.operators.communities import (
    describe_users,
    compute_internal_degrees,
    get_most_prolific,
    detect_user_communities,
)
from coinshoal.operators.graph.fluid import FluidSettings, CommunityResult
from coinshoal.operators.labels import label_users
from coinshoal.operators.users import (
    address_usage,
    get_user_addresses,
    cluster_addresses,
    payments,
    user_edges,
    user_ids,
    valued_edges,
)
from coinshoal.session import run_concurrently
from coinshoal.sources.scratch import materialize
from coinshoal.sources.store import KeyedStore, Store
from coinshoal.sources.tables import write_table

_MEMBERS_SCHEMA = "user_id bigint, component_id bigint, community int, settled boolean"
_RUN_SCHEMA = (
    "k int, seed bigint, max_sweeps int, min_settled double, limit_size boolean, "
    "n_sweeps int, n_unsettled bigint, n_restless bigint, stopped_changing boolean"
)


def get_user_store(spark: SparkSession, graph_path: str) -> KeyedStore:
    """Return the store for a graph's address-to-user mapping."""
    return KeyedStore(spark, f"{graph_path}/users", key=["addr_id"])


def get_edge_store(spark: SparkSession, graph_path: str) -> Store:
    """Return the store for a graph's payment edges."""
    return Store(spark, f"{graph_path}/edges", partition_by=())


def read_edges(spark: SparkSession, graph_path: str) -> DataFrame:
    """Read a graph's edges. Raises ``ValueError`` if the edge and user stores reflect different batches."""
    edge_store = get_edge_store(spark, graph_path)
    if mismatched_batches := sorted(
        edge_store.batches() ^ get_user_store(spark, graph_path).batches()
    ):
        raise ValueError(
            f"the users and edges of {graph_path} differ by the deliveries {mismatched_batches}; run merge-graph"
        )
    return edge_store.read()


def read_members(spark: SparkSession, communities_path: str) -> DataFrame:
    """Read the user-to-community mapping written by ``detect_communities``."""
    return spark.read.schema(_MEMBERS_SCHEMA).parquet(f"{communities_path}/members")


def build_users(
    tx_inputs: DataFrame, tx_outputs: DataFrame, graph_path: str
) -> DataFrame:
    """Cluster addresses into users and store them. Raises ``FileExistsError`` if the user store already exists."""
    user_store = get_user_store(tx_inputs.sparkSession, graph_path)
    if user_store.exists():
        raise FileExistsError(f"{graph_path} already holds users")
    user_store.upsert(cluster_addresses(tx_inputs, tx_outputs))
    return user_store.read()


def build_user_graph(
    tx_inputs: DataFrame, tx_outputs: DataFrame, graph_path: str
) -> DataFrame:
    """Build and store the users and their payment edges, and return the edges."""
    users = build_users(tx_inputs, tx_outputs, graph_path)
    edge_store = get_edge_store(tx_inputs.sparkSession, graph_path)
    edge_store.replace(user_edges(payments(tx_inputs, tx_outputs, users)))
    return edge_store.read()


def detect_communities(
    spark: SparkSession,
    graph_path: str,
    target: str,
    settings: FluidSettings = FluidSettings(),
    weighted: bool = False,
) -> DataFrame:
    """Detect communities in each component of a stored graph. If ``weighted``, weight edges by transaction count."""
    vertices = user_ids(get_user_store(spark, graph_path).read())
    (result,) = detect_user_communities(
        read_edges(spark, graph_path),
        vertices,
        settings,
        by="transactions" if weighted else "partners",
    )
    return _write_communities(result, settings, target)


def detect_coin_communities(
    tx_inputs: DataFrame,
    tx_outputs: DataFrame,
    target: str,
    settings: FluidSettings = FluidSettings(),
) -> DataFrame:
    """Detect communities weighted by coins exchanged, which requires transaction legs rather than a stored graph."""
    users = materialize(cluster_addresses(tx_inputs, tx_outputs))
    edges = materialize(valued_edges(payments(tx_inputs, tx_outputs, users)))
    (result,) = detect_user_communities(edges, user_ids(users), settings, by="coins")
    return _write_communities(result, settings, target)


def _write_communities(
    result: CommunityResult, settings: FluidSettings, target: str
) -> DataFrame:
    spark = result.members.sparkSession
    convergence_stats = (
        result.n_sweeps,
        result.n_unsettled,
        result.n_restless,
        result.stopped_changing,
    )
    run_summary = create_local_df(
        spark, [(*astuple(settings), *convergence_stats)], _RUN_SCHEMA
    )
    members, _ = run_concurrently(
        spark,
        lambda: write_table(result.members, f"{target}/members"),
        lambda: write_table(run_summary, f"{target}/run"),
    )
    return members


def community_report(
    tx_inputs: DataFrame,
    tx_outputs: DataFrame,
    address_book: DataFrame,
    graph_path: str,
    communities_path: str,
    target: str,
) -> DataFrame:
    """Write a summary of each community's most prolific users to ``<target>/report``.

    All their addresses, with per-address transaction counts, are written to ``<target>/addresses`` for lookups.
    """
    spark = tx_inputs.sparkSession
    users = get_user_store(spark, graph_path).read()
    edges = read_edges(spark, graph_path)
    prolific_users, user_labels = run_concurrently(
        spark,
        lambda: materialize(
            get_most_prolific(
                compute_internal_degrees(edges, read_members(spark, communities_path))
            )
        ),
        lambda: materialize(label_users(users, address_book)),
    )
    prolific_addresses = materialize(
        get_user_addresses(users, prolific_users.select("user_id"))
    )
    usage = write_table(
        address_usage(tx_inputs, tx_outputs, prolific_addresses, few_users=True),
        f"{target}/addresses",
    )
    return write_table(
        describe_users(prolific_users, usage, edges, user_labels), f"{target}/report"
    )
