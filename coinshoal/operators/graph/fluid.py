"""Fluid Communities (Parés et al., arXiv:1703.09307), with all vertices updated in parallel.

Each component is split independently. Communities grow from random seed vertices. A community's score at
a vertex is the weight of its members among the vertex and its neighbours, divided by its size, so a large
community has low density and loses vertices to a small, dense one. A vertex is *settled* when no community
scores higher there than its own. Iterations (*sweeps*) run until no vertex would move, or up to a limit.

The published algorithm updates one vertex at a time. Synchronous updates need additional rules:

* A vertex moves only if the target community, with the vertex included, still outscores its current one.
* A vertex that has just moved moves again only with probability 1/2, to stop neighbours from oscillating.
* One random member of each community is pinned in each sweep, so that no community becomes empty.
* Communities grow by one hop per sweep. Vertices that are still unreached after ``GROWTH_SWEEPS``, far
  out on long chains, are assigned to the nearest community.
* A community may be capped at two thirds of a large component. At capacity it accepts no new members, and
  if too many joined at once, the excess members are evicted, most weakly attached first.

All randomness is a hash of the seed and the vertex, so the result does not depend on row order,
partitioning or task retries.

A sweep aggregates every vertex's *votes*, the weight of its neighbours in each community, within the blocks
of a ``BlockedGraph``. Only move candidates are emitted as rows and evaluated in this module.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from coinshoal.operators.graph.blocks import BlockedGraph, CommunityAssignment
from coinshoal.operators.graph.search import nearest_sources
from coinshoal.operators.ranking import top_per_group, with_rank
from coinshoal.operators.skew import broadcast_if_small, hint_hash_join_if_small, lookup
from coinshoal.sources.scratch import BucketedTable, Snapshot, materialize, snapshot

LARGE_COMPONENT_SIZE = 500
GROWTH_SWEEPS = 12

# Each sweep's draw is a hash of the previous one. Draws do not compress, so up to this many hashes are
# recomputed instead of stored.
_MAX_REDRAWS = 64
_CHANGED = "NOT next_community <=> community"


class CommunityConstraintError(RuntimeError):
    """Raised when no sweep produces an assignment that satisfies the configured constraints."""


@dataclass(frozen=True)
class FluidSettings:
    """Settings for ``k`` communities per component, with at least the fraction ``min_settled`` of vertices settled.

    ``limit_size`` caps each community at two thirds of a component with ``LARGE_COMPONENT_SIZE`` or more vertices.
    """

    k: int = 10
    seed: int = 0
    max_sweeps: int = 60
    min_settled: float = 0.95
    limit_size: bool = True

    def __post_init__(self):
        if self.k < 1 or self.max_sweeps < 2:
            raise ValueError("at least one community and two sweeps are needed")


@dataclass(frozen=True)
class CommunityResult:
    """Each vertex's ``component``, ``community`` and ``settled`` flag, with convergence statistics."""

    members: DataFrame
    n_sweeps: int
    n_unsettled: int
    n_restless: int
    """Number of unsettled vertices that would still move. The rest are singletons or would not improve their score."""

    @property
    def stopped_changing(self) -> bool:
        return self.n_restless == 0


@dataclass(frozen=True)
class _SweepState:
    """One sweep's assignment (``placing``) and the ``moves`` of vertices that are unsettled or may change community."""

    placing: CommunityAssignment
    moves: Snapshot
    n_unreached: int

    def flaws(self) -> tuple:
        return (
            self.n_unreached,
            self.moves.measures["overfull"],
            self.moves.measures["unsettled"],
        )

    def members(self, graph: BlockedGraph) -> DataFrame:
        vertices = graph.places(
            self.placing, marked=self.moves.frame.filter("NOT settled")
        )
        return vertices.selectExpr(
            *graph.scope,
            "id",
            "component",
            "size",
            "community",
            "NOT marked AS settled",
        )


def fluid_communities(
    graph: BlockedGraph, settings: FluidSettings, mean_own_weight: bool = False
) -> CommunityResult:
    """Split each component of s vertices into min(k, s) communities, numbered by their smallest id.

    ``graph`` must have draws for ``settings.seed``. A vertex's self-weight is 1, or its mean neighbour
    weight with ``mean_own_weight``. In that case a vertex forced to be a singleton can rarely be
    settled, so components of up to k vertices do not count towards ``min_settled``.

    At the sweep limit, return the best assignment seen, or raise ``CommunityConstraintError`` if it
    violates a constraint.
    """
    scope, k = graph.scope, settings.k
    n_vertices, n_active_vertices, n_active_components = graph.components.selectExpr(
        "count(*)", f"count_if(size > {k})", f"count_if(id = component AND size > {k})"
    ).first()
    empty_assignment = CommunityAssignment(None, k, settings.seed)
    seeds = _seeds(
        graph.places(empty_assignment).withColumn(
            "draw", graph.first_draw(settings.seed)
        ),
        scope,
        k,
    )
    assignment = graph.moved(empty_assignment, seeds)
    intermediates: list[BucketedTable | Snapshot] = []
    sweeps: list[_SweepState] = []
    n_unreached = n_active_vertices - k * n_active_components
    while True:
        moves = snapshot(
            _compute_moves(
                graph.of_note(assignment, _capacity_sql(settings), mean_own_weight),
                scope,
                settings,
            ),
            packed=True,
            reached=expr("count_if(community IS NULL)"),
            overfull=expr("count_if(excess > 0) > 0"),
            restless=expr("count_if(restless)"),
            unsettled=expr(f"count_if(NOT settled AND size > {k})"),
            unsettled_alone=expr(f"count_if(NOT settled AND size <= {k})"),
        )
        sweeps.append(_SweepState(assignment, moves, n_unreached))
        intermediates += assignment.table, moves
        converged = not (
            n_unreached or moves.measures["overfull"] or moves.measures["restless"]
        )
        if converged or len(sweeps) == settings.max_sweeps:
            break
        n_unreached -= moves.measures["reached"]
        final_moves = (
            _evict_excess_members(moves.frame, scope)
            if moves.measures["overfull"]
            else moves.frame
        )
        changes = final_moves.filter(_CHANGED).select(
            *scope, "id", "slot", "next_community"
        )
        if n_unreached and len(sweeps) >= min(GROWTH_SWEEPS, settings.max_sweeps - 1):
            partial_assignment = graph.moved(assignment, changes, k + 1)
            intermediates.append(partial_assignment.table)
            changes = changes.unionByName(
                _assign_unreached_vertices(graph.places(partial_assignment), graph)
            )
            n_unreached = 0
        # In a component of up to k vertices, every vertex remains a singleton community.
        assignment = graph.moved(
            assignment, changes, k + 1, keep_draws=len(sweeps) >= _MAX_REDRAWS
        )

    first_sweep = sweeps[0]
    best_sweep = (
        sweeps[-1] if converged else min(reversed(sweeps), key=_SweepState.flaws)
    )
    singletons = _renumber_communities(
        first_sweep.members(graph).filter(f"size <= {k}"),
        scope,
        n_vertices - n_active_vertices,
    )
    active_members = _renumber_communities(
        best_sweep.members(graph).filter(f"size > {k}"), scope, k * n_active_components
    )
    members = materialize(singletons.union(active_members), packed=True)
    for intermediate in intermediates:
        intermediate.discard()
    n_unsettled = (
        best_sweep.moves.measures["unsettled"]
        + first_sweep.moves.measures["unsettled_alone"]
    )
    counts = (
        (best_sweep.moves.measures["unsettled"], n_active_vertices)
        if mean_own_weight
        else (n_unsettled, n_vertices)
    )
    _check_constraints(best_sweep.moves, *counts, settings)
    return CommunityResult(
        members, len(sweeps), n_unsettled, best_sweep.moves.measures["restless"]
    )


def _check_constraints(
    moves: Snapshot, n_unsettled: int, n_vertices: int, settings: FluidSettings
) -> None:
    hint = "allow more sweeps or try another seed"
    if moves.measures["overfull"]:
        raise CommunityConstraintError(
            f"a community holds over two thirds of its component; {hint}"
        )
    if n_vertices - n_unsettled < settings.min_settled * n_vertices:
        raise CommunityConstraintError(
            f"{n_unsettled} of {n_vertices} vertices are not settled; {hint}"
        )


def _community_array_sql(template: str, k: int) -> str:
    return (
        f"array({', '.join(template.format(no=community) for community in range(k))})"
    )


def _argmax_sql(scores: str) -> str:
    return f"int(array_position({scores}, array_max({scores})) - 1)"


def _capacity_sql(settings: FluidSettings) -> str:
    return f"if({settings.limit_size and settings.k > 1} AND size >= {LARGE_COMPONENT_SIZE}, 2 * size div 3, size)"


def _seeds(vertices: DataFrame, scope: Sequence[str], k: int) -> DataFrame:
    sampled = top_per_group(vertices, [*scope, "component"], ["draw", "id"], k, "place")
    return sampled.selectExpr(*scope, "id", "slot", "place - 1 AS next_community")


def _compute_moves(
    candidates: DataFrame, scope: Sequence[str], settings: FluidSettings
) -> DataFrame:
    """Score the current assignment and choose each vertex's ``next_community``."""
    k, capacity = settings.k, _capacity_sql(settings)
    score = (
        "try_divide(votes[{no}] + if(community = {no}, own_weight, 0D), sizes[{no}])"
    )
    # A community's score if the vertex were to join it; negative if it cannot.
    move_score = "if(community = {no} OR sizes[{no}] >= capacity, -1D, (votes[{no}] + own_weight) / (sizes[{no}] + 1))"
    move_scores = f"transform(sizes, (_, no) -> {move_score.format(no='no')})"
    # Vertices rejected by a full community sample a target weighted by move score, so they spread out.
    uniform = f"(pmod(xxhash64(draw, no), {1 << 30}) + 0.5D) / {1 << 30}"
    sampling_keys = f"transform(prospects, (prospect, no) -> prospect / -ln({uniform}))"

    scored = (
        candidates.selectExpr(
            "*",
            f"{capacity} AS capacity",
            f"{_community_array_sql(score, k)} AS scores",
        )
        .selectExpr(
            "*",
            f"{_argmax_sql('scores')} AS favourite",
            "get(scores, community) AS score",
            "get(scores, community) = array_max(scores) AS settled",
            "get(sizes, community) - capacity AS excess",
        )
        .selectExpr(
            "*",
            f"if(excess > 0 OR sizes[favourite] >= capacity, {move_scores}, NULL) AS prospects",
        )
        .selectExpr(
            "*",
            f"coalesce({_argmax_sql(sampling_keys)}, favourite) AS target",
            f"coalesce(array_max(prospects), {move_score.format(no='favourite')}) AS best_prospect",
        )
        .selectExpr(
            "*",
            "NOT settled AND get(sizes, community) > 1 AND best_prospect > score AS restless",
        )
    )
    next_community = f"""
        CASE
            WHEN community IS NULL THEN if(votes[favourite] > 0, favourite, arriving)
            WHEN NOT restless OR array_max(sizes) > capacity OR draw = anchor THEN community
            WHEN just_moved AND pmod(draw, 2) = 0 THEN community
            ELSE if({move_score.format(no="target")} > score, target, community)
        END"""
    return scored.selectExpr(
        *(
            *scope,
            "id",
            "slot",
            "component",
            "size",
            "community",
            "settled",
            "restless",
        ),
        *(
            f"if(excess > 0, {name}, NULL) AS {name}"
            for name in ("excess", "target", "draw")
        ),
        "if(excess > 0, try_divide(score, best_prospect), NULL) AS tie",
        f"{next_community} AS next_community",
    )


def _evict_excess_members(moves: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Shrink each oversized community to capacity by evicting the members with the smallest relative score loss."""
    eviction_order = [col("tie").asc_nulls_last(), "draw", "id"]
    ranked = with_rank(
        moves.filter("excess > 0"), [*scope, "component"], eviction_order, "place"
    )
    reassigned = ranked.withColumn(
        "next_community", expr("if(place <= excess, target, community)")
    ).drop("place")
    return moves.filter("excess IS NULL").unionByName(reassigned)


def _assign_unreached_vertices(vertices: DataFrame, graph: BlockedGraph) -> DataFrame:
    """Return moves that assign each unreached vertex to the community of the nearest assigned vertex."""
    scope = graph.scope
    unreached = snapshot(
        vertices.filter("community IS NULL").select(*scope, "id", "slot")
    )
    dst_ids = hint_hash_join_if_small(
        unreached.frame.selectExpr(*scope, "id AS dst"), unreached.n_rows
    )
    in_edges = snapshot(
        lookup(
            graph.edges.select(*scope, "src", "dst"),
            dst_ids,
            ["dst", *scope],
            "left_semi",
        )
    )
    # Only a vertex adjacent to an unreached one can be the nearest source.
    src_ids = hint_hash_join_if_small(
        in_edges.frame.selectExpr(*scope, "src AS id").distinct(), in_edges.n_rows
    )
    frontier = materialize(
        lookup(
            vertices.filter("community IS NOT NULL"),
            src_ids,
            ["id", *scope],
            "left_semi",
        )
    )
    nearest = unreached.frame.join(
        nearest_sources(in_edges.frame, frontier, scope=scope).drop("hops"),
        [*scope, "id"],
    )
    origins = frontier.selectExpr(*scope, "id AS origin", "community AS next_community")
    return lookup(nearest, origins, ["origin", *scope]).drop("origin")


def _renumber_communities(
    members: DataFrame, scope: Sequence[str], n_communities: int
) -> DataFrame:
    community_key = [*scope, "component", "community"]
    min_id_window = Window.partitionBy(*scope, "component").orderBy("leader")
    labels = members.groupBy(community_key).agg(F.min("id").alias("leader"))
    labels = labels.select(
        *community_key, (row_number().over(min_id_window) - 1).alias("number")
    )
    relabelled = lookup(
        members, broadcast_if_small(labels, n_communities), community_key, "left"
    )
    return relabelled.selectExpr(
        *scope, "id", "component", "number AS community", "settled"
    )
