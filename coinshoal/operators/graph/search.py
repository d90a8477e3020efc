"""Multi-source breadth-first search."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.operators.graph.adjacency import Adjacency, symmetrize_edges
from coinshoal.operators.skew import lookup
from coinshoal.sources.scratch import Snapshot, materialize, snapshot

MAX_UNCONTRACTED_HOPS = 10

# Bypassing a vertex of at most this degree adds no more adjacent pairs than it removes.
_MAX_BYPASSED_DEGREE = 3


def nearest_sources(
    edges: DataFrame,
    sources: DataFrame,
    max_hops: int | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return every vertex reachable from ``sources`` along directed edges, within ``max_hops`` if given.

    ``hops`` is the distance to the nearest source and ``origin`` is the smallest source id at that distance.

    Each hop costs one join. A few hops cover the dense core of a ledger's graph, but the remainder
    includes payment chains that are thousands of hops long. These are contracted: at each level,
    low-degree vertices are replaced by shortcut edges, which shrinks every chain and tree by a
    constant factor (Miller and Reif, "Parallel tree contraction", 1985). The contracted graph is
    searched, then the levels are expanded in reverse. A chain thus takes a logarithmic number of jobs.
    """
    start = snapshot(
        sources.selectExpr(*scope, "id", "0 AS hops", "id AS origin").distinct()
    )
    n_bfs_hops = (
        MAX_UNCONTRACTED_HOPS
        if max_hops is None
        else min(max_hops, MAX_UNCONTRACTED_HOPS)
    )
    with Adjacency(
        edges.selectExpr(*scope, "src", "dst", "1 AS length"), scope
    ) as adjacency:
        frontiers = _propagate_distances(adjacency, start, range(n_bfs_hops))
        visited = _union_snapshots(frontiers)
        if not frontiers[-1].n_rows or max_hops == n_bfs_hops:
            return visited
        remaining_edges = lookup(
            adjacency.edges,
            visited.selectExpr(*scope, "id AS dst"),
            ["dst", *scope],
            "left_anti",
        )
        remaining_edges = snapshot(_keep_shortest_edges(remaining_edges, scope))
    distances = visited.union(
        _search_contracted(remaining_edges, frontiers[-1], scope).filter(
            col("hops") > n_bfs_hops
        )
    )
    return distances if max_hops is None else distances.filter(col("hops") <= max_hops)


def _union_snapshots(steps: Iterable[Snapshot]) -> DataFrame:
    return reduce(DataFrame.union, (step.frame for step in steps))


def _keep_shortest_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return (
        edges.filter("src != dst")
        .groupBy(*scope, "src", "dst")
        .agg(*aliased_exprs(length="min(length)"))
    )


def _select_nearest_source(
    candidates: DataFrame, scope: Sequence[str], hops_sql: str
) -> DataFrame:
    nearest = candidates.groupBy(*scope, "id").agg(
        *aliased_exprs(best=f"min(struct({hops_sql} AS hops, origin))")
    )
    return nearest.select(*scope, "id", "best.*")


def _propagate_distances(
    adjacency: Adjacency, start: Snapshot, steps: Iterable[int]
) -> list[Snapshot]:
    """Return ``start`` and one frontier per step, holding the vertices whose ``(hops, origin)`` improved."""
    scope, frontiers = adjacency.scope, [start]
    visited = start.frame
    for _ in steps:
        if not frontiers[-1].n_rows:
            break
        candidates = _select_nearest_source(
            adjacency.send(frontiers[-1].frame), scope, "hops + length"
        ).alias("offer")
        not_improved = " AND ".join(
            f"offer.{name} = known.{name}" for name in (*scope, "id")
        )
        not_improved += " AND (offer.hops, offer.origin) >= (known.hops, known.origin)"
        frontiers.append(
            snapshot(
                candidates.join(visited.alias("known"), expr(not_improved), "left_anti")
            )
        )
        visited = visited.union(frontiers[-1].frame)
        if len(frontiers) % (2 * MAX_UNCONTRACTED_HOPS) == 0:
            visited = materialize(visited)
    return frontiers


def _search_contracted(
    edges: Snapshot, frontier: Snapshot, scope: Sequence[str]
) -> DataFrame:
    """Return distances for the frontier and all vertices reachable from it. No edge may point into the frontier."""
    in_edges_by_level = []
    while (
        bypassed := snapshot(
            _to_bypass(edges.frame, frontier.frame, scope, len(in_edges_by_level))
        )
    ).n_rows:
        flagged_edges = edges.frame
        for endpoint in ("src", "dst"):
            bypass_flags = bypassed.frame.selectExpr(
                *scope, f"id AS {endpoint}", f"true AS {endpoint}_gone"
            )
            flagged_edges = lookup(
                flagged_edges, bypass_flags, [endpoint, *scope], "left"
            )
        in_edges_by_level.append(
            materialize(
                flagged_edges.filter("dst_gone").selectExpr(
                    *scope, "src", "dst AS id", "length"
                )
            )
        )
        out_edges = flagged_edges.filter("src_gone").selectExpr(
            *scope, "src AS id", "dst", "length AS onward"
        )
        shortcuts = (
            in_edges_by_level[-1]
            .join(out_edges, [*scope, "id"])
            .selectExpr(*scope, "src", "dst", "length + onward")
        )
        unchanged_edges = flagged_edges.filter(
            "src_gone IS NULL AND dst_gone IS NULL"
        ).select(edges.frame.columns)
        contracted = snapshot(
            _keep_shortest_edges(unchanged_edges.union(shortcuts), scope)
        )
        edges.discard()
        bypassed.discard()
        edges = contracted

    with Adjacency(edges.frame, scope) as core:
        distances = materialize(
            _select_nearest_source(
                _union_snapshots(_propagate_distances(core, frontier, count())),
                scope,
                "hops",
            )
        )
    for in_edges in reversed(in_edges_by_level):
        candidates = lookup(
            in_edges, distances.withColumnRenamed("id", "src"), ["src", *scope]
        )
        distances = distances.union(
            materialize(_select_nearest_source(candidates, scope, "hops + length"))
        )
    return distances


def _to_bypass(
    edges: DataFrame, frontier: DataFrame, scope: Sequence[str], level: int
) -> DataFrame:
    """Select an independent set of low-degree vertices: those with a lower hash than every adjacent candidate."""
    pairs = symmetrize_edges(edges.drop("length")).distinct()
    candidates = (
        pairs.groupBy(*scope, col("src").alias("id"))
        .count()
        .filter(col("count") <= _MAX_BYPASSED_DEGREE)
    )
    candidates = candidates.join(frontier, [*scope, "id"], "left_anti").select(
        *scope, "id"
    )
    edges_to_lower_hash = pairs.filter(
        f"array(xxhash64({level}, src), src) > array(xxhash64({level}, dst), dst)"
    )
    conflicts = lookup(
        edges_to_lower_hash,
        candidates.withColumnRenamed("id", "dst"),
        ["dst", *scope],
        "left_semi",
    )
    return candidates.join(
        conflicts.selectExpr(*scope, "src AS id").distinct(),
        [*scope, "id"],
        "left_anti",
    )
