import itertools
import math
import random
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from coinshoal.functions.literals import create_local_df
from coinshoal.operators.communities import detect_user_communities
from coinshoal.operators.graph import search
from coinshoal.operators.graph.adjacency import Adjacency
from coinshoal.operators.graph.components import (
    ComponentsNotConvergedError,
    connected_components,
)
from coinshoal.operators.graph.fluid import FluidSettings, CommunityConstraintError
from coinshoal.operators.graph.search import nearest_sources
from coinshoal.operators.kernels import contract_edges
from coinshoal.operators.lineage import community_lineage
from tests import brute_force, laws
from tests.comparing import assert_rows, rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def path_edges(first: int, last: int) -> list[tuple[int, int]]:
    return list(itertools.pairwise(range(first, last + 1)))


def random_edges(n_vertices: int, n_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(n_edges)
    return [tuple(rng.sample(range(n_vertices), 2)) for _ in range(n_edges)]


@pytest.fixture
def graph(spark):
    return lambda edges: create_local_df(spark, edges, "src bigint, dst bigint")


@pytest.fixture
def ids(spark):
    return lambda vertices: create_local_df(
        spark, [(vertex,) for vertex in vertices], "id bigint"
    )


VERTICES = st.integers(-9, 9) | st.sampled_from([-(2**63), 2**63 - 1, 2**53 + 1])


@given(
    st.lists(st.tuples(VERTICES, VERTICES), min_size=1, max_size=25), st.integers(1, 30)
)
def test_edge_contraction_preserves_connectivity(edges, chunk_size):
    batches = (
        pd.DataFrame(batch, columns=["src", "dst"])
        for batch in itertools.batched(edges, 5)
    )
    links = pd.concat(contract_edges(batches, (), 12345, chunk_size))
    assert brute_force.components(
        [], zip(links["id"], links["root"])
    ) == brute_force.components([], edges)


def test_components_of_paths_hubs_and_isolated_vertices_over_multiple_levels(
    graph, ids, settings
):
    edges = path_edges(1_000, 1_400) + [(-5, leaf) for leaf in range(-900, -5)]
    edges += random_edges(600, 400) * 2 + [(7_000, 7_000)]
    with settings(NO_COALESCE_CONF):
        result = connected_components(
            graph(edges).repartition(8), ids([2**62, 1_000, 2**62])
        )
        expected = brute_force.components([2**62], edges)
        sizes = Counter(expected.values())
        assert_rows(
            result,
            [
                (vertex, component, sizes[component])
                for vertex, component in expected.items()
            ],
        )


def test_components_are_computed_per_scope(spark):
    edges = create_local_df(
        spark,
        [(1, 1, 2), (1, 2, 3), (2, 2, 3), (2, 1, 9)],
        "year int, src bigint, dst bigint",
    )
    assert_rows(
        connected_components(edges, scope=["year"]).drop("size"),
        [(1, 1, 1), (1, 2, 1), (1, 3, 1), (2, 1, 1), (2, 2, 2), (2, 3, 2), (2, 9, 1)],
    )


def test_connected_components_raises_when_not_converged(graph, settings):
    with settings(NO_COALESCE_CONF), pytest.raises(ComponentsNotConvergedError):
        connected_components(graph(path_edges(0, 500)).repartition(8), max_levels=2)


def test_hub_edges_span_partitions_and_messages_reach_all_neighbours(spark, ids):
    edges = spark.range(1, 60_001).selectExpr(
        "if(id % 2 = 0, 0, id) AS src", "id + 1 AS dst"
    )
    with Adjacency(edges, n_partitions=8) as adjacency:
        assert adjacency.hubs == [0]
        assert (
            adjacency.edges.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 15_000
        )
        assert adjacency.send(ids([0, 7])).selectExpr(
            "count(*)", "count(DISTINCT id)"
        ).first() == (30_001, 30_001)


@pytest.mark.parametrize("max_hops", [0, 2, 13, None])
def test_nearest_sources(graph, ids, max_hops):
    edges = (
        random_edges(80, 150)
        + path_edges(79, 95)
        + path_edges(200, 222)
        + path_edges(300, 312)
    )
    edges += [(312, 92), (95, 90), (600, 601)]
    # Add a distant clique that cannot be contracted and is reachable by paths of different lengths.
    edges += [
        *itertools.permutations(range(700, 706), 2),
        (222, 700),
        (312, 701),
        (705, 710),
        (701, 221),
    ]
    sources = [3, 40, 79, 200, 300, 500]
    reachable = brute_force.nearest_sources(edges, sources).items()
    expected = [
        (vertex, hops, source)
        for vertex, (hops, source) in reachable
        if max_hops is None or hops <= max_hops
    ]
    assert_rows(nearest_sources(graph(edges), ids(sources * 2), max_hops), expected)


def test_long_path_is_searched_in_logarithmic_rounds(graph, ids, monkeypatch):
    calls, original_to_bypass = [], search._to_bypass
    monkeypatch.setattr(
        search,
        "_to_bypass",
        lambda *args: calls.append(None) or original_to_bypass(*args),
    )
    first, last = 2**60 + 1, 2**60 + 5_001
    edges = path_edges(first, last) + [edge[::-1] for edge in path_edges(first, last)]
    expected = [
        (vertex, *min((vertex - first, first), (last - vertex, last)))
        for vertex in range(first, last + 1)
    ]
    assert_rows(nearest_sources(graph(edges), ids([first, last])), expected)
    assert len(calls) < 2 * math.log2(last - first)


def split(graph, edges: list, **settings):
    return detect_user_communities(
        graph(edges).toDF("src_user", "dst_user"), None, FluidSettings(**settings)
    )[0]


def test_two_cliques_become_two_communities(graph):
    edges = [
        *itertools.combinations(range(1, 7), 2),
        *itertools.combinations(range(7, 13), 2),
        (6, 7),
    ]
    result = split(graph, edges, k=2)
    assert_rows(
        result.members, [(vertex, 1, vertex // 7, True) for vertex in range(1, 13)]
    )
    assert result.stopped_changing


def test_communities_are_independent_of_row_order_edge_direction_and_partitioning(
    graph, settings
):
    edges = random_edges(150, 300) + path_edges(200, 204)
    baseline = rows(split(graph, edges, seed=4).members)
    laws.check_detected_communities(baseline, [], edges)
    with settings({**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "3"}):
        assert (
            rows(split(graph, [edge[::-1] for edge in reversed(edges)], seed=4).members)
            == baseline
        )


def test_communities_stay_balanced_and_converge_with_dominant_hub(spark):
    rng = random.Random(2)
    hub_edges = [(-1, leaf, rng.choice([1, 1, 2, 3, 8])) for leaf in range(1_500)]
    edges = hub_edges + [(*edge, 1) for edge in set(random_edges(1_500, 350))]
    weighted_edges = create_local_df(
        spark, edges, "src_user bigint, dst_user bigint, n_tx bigint"
    )
    (result,) = detect_user_communities(
        weighted_edges, None, FluidSettings(), by="transactions"
    )
    laws.check_detected_communities(rows(result.members), [], edges)
    assert result.n_sweeps < 20


def test_star_graph_hub_community_is_capped_at_size_limit(spark):
    edges = [(0, leaf, 14) for leaf in range(1, 1_000)]
    weighted_edges = create_local_df(
        spark, edges, "src_user bigint, dst_user bigint, n_tx bigint"
    )
    (result,) = detect_user_communities(
        weighted_edges, None, FluidSettings(), by="transactions"
    )
    members = rows(result.members)
    laws.check_detected_communities(members, [], edges)
    assert sum(community == 0 for _, _, community, _ in members) == 666
    assert result.stopped_changing and result.n_unsettled == sum(
        not settled for *_, settled in members
    )


def test_path_longer_than_sweep_limit_yields_connected_communities(graph):
    result = split(graph, path_edges(0, 4_999), max_sweeps=4)
    members = sorted(rows(result.members))
    laws.check_detected_communities(members, [], path_edges(0, 4_999))
    assert [
        community for community, _ in itertools.groupby(row[2] for row in members)
    ] == list(range(10))
    assert (
        result.n_restless == sum(not settled for *_, settled in members) > 0
        and not result.stopped_changing
    )


@pytest.mark.parametrize(
    ("edges", "flaw"),
    [
        ([(0, leaf) for leaf in range(1, 600)], "two thirds"),
        (random_edges(300, 3_000), "not settled"),
    ],
)
def test_community_detection_raises_on_constraint_violation(graph, edges, flaw):
    with pytest.raises(CommunityConstraintError, match=flaw):
        split(graph, edges, max_sweeps=2)


def test_one_large_payment_outweighs_many_small_ones(spark):
    cliques = [
        (*pair, 1_000)
        for first in (1, 7)
        for pair in itertools.combinations(range(first, first + 6), 2)
    ]
    edges = [*cliques, (13, 1, 1), (13, 2, 1), (13, 3, 1), (7, 13, 900), (14, 8, -5)]
    weighted_edges = create_local_df(
        spark, edges, "src_user bigint, dst_user bigint, value_sat bigint"
    )
    (result,) = detect_user_communities(
        weighted_edges, None, FluidSettings(k=2), by="coins"
    )
    assert_rows(
        result.members.where("user_id < 14"),
        [(user, 1, int(user > 6), True) for user in range(1, 14)],
    )
    # User 14's only edge has an effective weight of 0, so the user is reachable and settled in either community.
    assert (
        result.members.where("user_id = 14 AND community IN (0, 1) AND settled").count()
        == 1
    )


def test_lineage_tracks_split_merge_birth_and_end_events(spark):
    by_year = {
        2010: [range(0, 10), range(10, 20), range(20, 26), range(30, 33)],
        2011: [range(0, 6), range(6, 10), range(10, 26), range(40, 43)],
        2012: [range(0, 6)],
    }
    members = [
        (year, user, 0, idx)
        for year in by_year
        for idx, users in enumerate(by_year[year])
        for user in users
    ]
    membership = create_local_df(
        spark, members, "year int, user_id bigint, component_id bigint, community int"
    )
    assert_rows(
        community_lineage(membership).drop("component_id"),
        [
            (2010, 0, 10, 1, "birth", "split", None, 0),
            (2010, 1, 10, 2, "birth", "continuation", None, 0),
            (2010, 2, 6, 3, "birth", "merge", None, 0),
            (2010, 3, 3, 4, "birth", "end", None, 0),
            (2011, 0, 6, 1, "continuation", "continuation", 1, 6),
            (2011, 1, 4, 6, "split", "end", 1, 4),
            (2011, 2, 16, 2, "merge", "end", 2, 10),
            (2011, 3, 3, 8, "birth", "end", None, 0),
            (2012, 0, 6, 1, "continuation", None, 1, 6),
        ],
    )
