"""Connected components by repeated contraction."""

import random
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if

from coinshoal.operators.kernels import contract_edges
from coinshoal.operators.skew import (
    bounded_task_count,
    hint_hash_join_if_small,
    lookup,
    with_group_totals,
)
from coinshoal.sources.scratch import Snapshot, materialize, snapshot

# Maximum number of edges a task holds in memory at a time, regardless of partition size.
CHUNK_EDGES = 1_000_000
MAX_LEVELS = 100
# Roughly the number of links that yields one chunk of next-level edges. Smaller chunks would need more levels.
_LINKS_PER_TASK = 2 * CHUNK_EDGES


class ComponentsNotConvergedError(RuntimeError):
    """Raised when the level limit is reached before all components are fully merged."""


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    scope: Sequence[str] = (),
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Return every vertex with its ``component``, labelled by its smallest id, and that component's ``size``.

    Edge direction and duplicate edges are ignored. ``vertices`` adds ids that may have no edges.

    Each task contracts its chunks of edges into partial components, each identified by a root. A vertex
    that occurs in several chunks connects their roots, which gives the edges of the next, smaller level.
    Roots are chosen at random, so the expected number of levels is logarithmic even for long chains
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2018). A level costs one
    shuffle, in which a vertex has at most one row per chunk, regardless of its degree.
    """
    vertex_key = [*scope, "id"]
    link_schema = edges.selectExpr(
        *scope, "src AS id", "dst AS root", "true AS opens_chunk"
    ).schema
    levels = []
    for level in range(max_levels):
        contract = partial(
            contract_edges,
            scope=scope,
            salt=random.Random(level).getrandbits(63),
            chunk_edges=CHUNK_EDGES,
        )
        contracted = edges.select(*scope, "src", "dst").mapInPandas(
            contract, link_schema
        )
        links = snapshot(contracted, packed=True, n_chunks=count_if("opens_chunk"))
        levels.append(links)
        if links.measures["n_chunks"] <= 1:
            break
        links_df = links.frame
        if links.n_rows > _LINKS_PER_TASK:
            links_df = links_df.repartition(
                bounded_task_count(edges.sparkSession, links.n_rows, _LINKS_PER_TASK),
                *vertex_key,
            )
        root_edges = links_df.withColumn(
            "dst", F.min("root").over(Window.partitionBy(vertex_key))
        )
        edges = root_edges.withColumnRenamed("root", "src").where("src != dst")
    else:
        raise ComponentsNotConvergedError(
            f"components are still in pieces after {max_levels} levels"
        )

    all_vertices = levels[0].frame
    if vertices is not None:
        all_vertices = all_vertices.unionByName(
            vertices.select(vertex_key), allowMissingColumns=True
        )
    initial_roots = materialize(
        all_vertices.groupBy(vertex_key).agg(F.min("root").alias("root")), packed=True
    )
    linked = initial_roots.where("root IS NOT NULL")
    isolated = initial_roots.where("root IS NULL")
    # Resolve components per first-level root, so the vertices are joined only once.
    root_components = snapshot(_pieces(linked, levels, scope), packed=True)
    labelled = lookup(
        linked,
        hint_hash_join_if_small(root_components.frame, root_components.n_rows),
        [*scope, "root"],
        "left",
    )
    labelled = labelled.unionByName(isolated, allowMissingColumns=True)
    return labelled.selectExpr(
        *vertex_key, "coalesce(component, id) AS component", "coalesce(size, 1) AS size"
    )


def _pieces(
    linked: DataFrame, levels: Sequence[Snapshot], scope: Sequence[str]
) -> DataFrame:
    """Return the ``component`` and ``size`` for each ``root`` of the linked vertices."""
    root_key = [*scope, "root"]
    root_aggs = [F.min("id").alias("lowest"), count("id").alias("n")]
    if len(levels) == 1:
        return (
            linked.groupBy(root_key)
            .agg(*root_aggs)
            .toDF(*root_key, "component", "size")
        )
    final_roots = _resolve_roots(levels[1:], scope).toDF(*root_key, "last_root")
    partials = linked.unionByName(final_roots, allowMissingColumns=True).groupBy(
        root_key
    )
    partials = materialize(
        partials.agg(*root_aggs, F.min("last_root").alias("last_root")).where("n > 0"),
        packed=True,
    )
    # A partial component with no edges to other roots is already complete.
    complete = partials.where("last_root IS NULL")
    to_merge = partials.where("last_root IS NOT NULL")
    to_merge = with_group_totals(
        to_merge,
        [*scope, "last_root"],
        levels[1].n_rows,
        component=F.min("lowest"),
        size=F.sum("n"),
    )
    return to_merge.select(*root_key, "component", "size").union(
        complete.select(*root_key, "lowest", "n")
    )


def _resolve_roots(levels: Sequence[Snapshot], scope: Sequence[str]) -> DataFrame:
    """Return the final root of each vertex in the first level, resolving backwards from the last, smallest level."""
    roots, n_roots = None, 0
    for links in reversed(levels):
        level_roots = links.frame.groupBy(*scope, "id").agg(
            coalesce(F.min("root"), "id").alias("root")
        )
        if roots is not None:
            final_roots = hint_hash_join_if_small(
                roots.toDF(*scope, "root", "last_root"), n_roots
            )
            level_roots = lookup(level_roots, final_roots, [*scope, "root"], "left")
            level_roots = level_roots.select(
                *scope, "id", coalesce("last_root", "root").alias("root")
            )
        roots, n_roots = level_roots, links.n_rows
    return roots
