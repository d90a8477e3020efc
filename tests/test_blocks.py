"""Check that block-wise vote aggregation matches a per-edge reference computation."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from coinshoal.functions.literals import create_local_df
from coinshoal.operators.graph import block_kernels, blocks
from tests.comparing import assert_rows, physical_plan


def test_rehash_matches_spark_xxhash64(spark):
    ids = [0, 1, -1, 2**63 - 1, -(2**63)]
    hashed = zip(ids, block_kernels.rehash(np.array(ids), 2).tolist())
    assert_rows(
        create_local_df(spark, zip(ids), "id bigint").selectExpr(
            "id", "xxhash64(xxhash64(id))"
        ),
        list(hashed),
    )


@pytest.mark.parametrize("hubs", [[], [0, 1, 7]])
def test_sweep_counts_each_edge_once_without_shuffling_edges(spark, monkeypatch, hubs):
    monkeypatch.setattr(blocks, "hot_keys", lambda *_: hubs)
    monkeypatch.setattr(blocks, "bounded_task_count", lambda *_: 5)
    rng, n, k = random.Random(3), 40, 4
    edges = [
        (rng.randrange(n), rng.randrange(n), rng.choice([-2, 0, 1, 5, 2**53 + 1]))
        for _ in range(90)
    ]
    edges += [(hub, vertex, 1) for hub in (0, 1) for vertex in range(n)]
    community_by_vertex = {
        vertex: vertex % 3 for vertex in range(n) if vertex % 7 != 5
    } | {7: 3}
    weights = defaultdict(Counter)
    sizes = Counter(community_by_vertex.values())
    for src, dst, weight in edges:
        weights[src][dst] += weight
        weights[dst][src] += weight

    components_df = spark.range(n).selectExpr("id", "0L AS component", f"{n}L AS size")
    edges_df = create_local_df(spark, edges, "src bigint, dst bigint, n_tx bigint")
    with blocks.BlockedGraph(components_df, edges_df, [], "n_tx", [0]) as graph:
        empty_assignment = blocks.CommunityAssignment(None, k, 0)
        moves_df = graph.places(empty_assignment).join(
            create_local_df(
                spark, community_by_vertex.items(), "id long, next_community int"
            ),
            "id",
        )
        votes_df = graph.of_note(
            graph.moved(empty_assignment, moves_df), capacity="0", mean_own_weight=True
        )
        shuffles = [
            node
            for node in physical_plan(votes_df).split("\n\n")
            if ") Exchange\n" in node
        ]
        result = sorted(votes_df.collect(), key=lambda row: row.id)
    assert shuffles and not [
        node for node in shuffles if "listeners" in node or "state#" in node
    ]
    assert [row.id for row in result] == list(range(n))
    for row in result:
        neighbour_votes = [
            (community_by_vertex.get(neighbour), max(weight, 0))
            for neighbour, weight in weights[row.id].items()
        ]
        assert row.votes == [
            sum(weight for label, weight in neighbour_votes if label == community_id)
            for community_id in range(k)
        ]
        assert row.own_weight == float(
            sum(weight for _, weight in neighbour_votes)
        ) / len(neighbour_votes)
        assert (row.community, row.sizes) == (
            community_by_vertex.get(row.id),
            [sizes[community_id] for community_id in range(k)],
        )
        if row.community is not None:
            assert row.anchor == min(
                other.draw for other in result if other.community == row.community
            )
