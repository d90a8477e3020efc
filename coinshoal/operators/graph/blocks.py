"""An undirected graph partitioned into blocks, for repeatedly aggregating each vertex's neighbours by community.

Vertices and their edges are hash-partitioned into blocks of bounded size. A block is one row of arrays
in a bucketed table and is never reshuffled. An iteration shuffles only community labels, one byte per edge
before compression, and a community assignment takes one byte per vertex.

A *hub* is a vertex with more edges than half the target block size. Hubs are replicated to every block.
Their edges are co-located with their neighbours, whose votes are aggregated locally.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coinshoal.operators.graph import block_kernels
from coinshoal.operators.graph.adjacency import symmetrize_edges
from coinshoal.operators.skew import bounded_task_count, hot_keys
from coinshoal.sources.scratch import BucketedTable, materialize_bucketed

# In a task, a vertex takes about as much memory as this many edges.
_EDGES_PER_VERTEX = 4


@dataclass(frozen=True)
class CommunityAssignment:
    """An assignment of vertices to at most ``k`` communities per component.

    Only components with at least ``min_size`` vertices are active. A vertex's current random draw is
    its stored draw rehashed ``n_redraws`` times.
    """

    table: BucketedTable | None
    k: int
    seed: int
    min_size: int = 1
    n_redraws: int = 0
    has_draws: bool = False


class BlockedGraph:
    """A block-partitioned graph. Use it as a context manager to release the block table on exit.

    ``components`` is a materialized result of ``connected_components`` for the stored ``edges``, which are treated
    as undirected. Each pair of neighbours has weight 1, or the sum of the integer column ``weight`` floored at 0.
    Each vertex gets a random *draw* (a seeded hash) for each of the ``seeds``.
    """

    def __init__(
        self,
        components: DataFrame,
        edges: DataFrame,
        scope: Sequence[str],
        weight: str | None,
        seeds: Sequence[int],
    ):
        spark = edges.sparkSession
        self.components = components
        self.scope = list(scope)
        self._seeds = sorted(set(seeds))
        weight_exprs = [f"coalesce(bigint({weight}), 0) AS weight"] if weight else []
        self.edges = symmetrize_edges(
            edges.selectExpr(*scope, "src", "dst", *weight_exprs)
        )
        self._n_buckets = bounded_task_count(
            spark, max(components.count(), 2 * edges.count() // _EDGES_PER_VERTEX)
        )
        self.hubs = hot_keys(self.edges, "src", self._n_buckets)
        # Choose block ids that hash to distinct buckets, so that each block gets its own task.
        ids_by_bucket = spark.range(64 * self._n_buckets, numPartitions=1).groupBy(
            pmod(F.hash("id"), self._n_buckets)
        )
        self._names = sorted(
            block_id for _, block_id in ids_by_bucket.min("id").collect()
        )
        dtypes = dict(components.dtypes)
        self._component = ", ".join(
            f"{name} {dtypes[name]}" for name in (*scope, "component", "size")
        )
        self._place = f"{self._component}, id {dtypes['id']}, slot int, community int"
        self._blocks = self._stored(self._laid_out())

    def __enter__(self) -> "BlockedGraph":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.discard()

    def first_draw(self, seed: int) -> Column:
        """Return the expression for a vertex's random draw in the initial assignment."""
        return xxhash64(lit(seed), *self.scope, "id")

    def moved(
        self,
        assignment: CommunityAssignment,
        moves: DataFrame,
        min_size: int = 1,
        keep_draws: bool = False,
    ) -> CommunityAssignment:
        """Return the next assignment, moving the vertices in ``moves`` to ``next_community`` and rehashing all draws."""
        n_redraws = assignment.n_redraws + (assignment.table is not None)
        blocks = self._with_rows(
            self._with(assignment),
            self._dealt(moves),
            "moves",
            "slot",
            "next_community",
        )
        stats_schema = (
            f"{self._component}, community int, cell bigint, n bigint, anchor bigint"
        )
        state = _map_blocks(
            blocks.select(
                "block",
                "component_nos",
                "components",
                "hub_homes",
                "draws",
                "state",
                "moves",
            ),
            partial(
                block_kernels.advance,
                k=assignment.k,
                min_size=min_size,
                n_redraws=n_redraws,
                keep_draws=keep_draws,
            ),
            f"block bigint, state binary, kept_draws binary, census array<struct<{stats_schema}>>",
        )
        n_redraws = 0 if keep_draws else n_redraws
        return CommunityAssignment(
            self._stored(state),
            assignment.k,
            assignment.seed,
            min_size,
            n_redraws,
            keep_draws,
        )

    def of_note(
        self, assignment: CommunityAssignment, capacity: str, mean_own_weight: bool
    ) -> DataFrame:
        """Return the move candidates: vertices about to be reached, outscored, or in a community over ``capacity``.

        Each row has ``votes`` (neighbour weight per community), ``arriving`` (the lowest community label
        arriving from a neighbour), the community ``sizes`` and ``anchor`` (the lowest draw in its own community).
        """
        blocks = self._with(assignment)
        messages = _map_blocks(
            blocks.select(
                "block", "state", "speakers", "spokes", "bounds", "hub_homes"
            ),
            partial(block_kernels.speak, k=assignment.k, blocks=self._names),
            "block bigint, sender int, said binary, for_hubs binary",
        )
        # Window partitions stay small: a community has at most one row per block.
        community_window = Window.partitionBy(*self.scope, "component", "community")
        stats = assignment.table.frame.select("block", inline("census"))
        stats = stats.withColumns(
            {
                "n": F.sum("n").over(community_window),
                "anchor": F.min("anchor").over(community_window),
            }
        )
        blocks = self._with_rows(
            blocks, messages, "inbox", "sender", "said", "for_hubs"
        )
        blocks = self._with_rows(
            blocks,
            stats,
            "census",
            "cell",
            "n",
            "anchor",
            f"n > {capacity} AS overfull",
        )
        options = {
            "min_size": assignment.min_size,
            "n_redraws": assignment.n_redraws,
            "mean_own_weight": mean_own_weight,
        }
        return _map_blocks(
            blocks.drop("speakers"),
            partial(block_kernels.of_note, k=assignment.k, **options),
            f"{self._place}, own_weight double, just_moved boolean, arriving int, draw bigint, anchor bigint, "
            "votes array<bigint>, sizes array<bigint>",
        )

    def places(
        self, assignment: CommunityAssignment, marked: DataFrame | None = None
    ) -> DataFrame:
        """Return every vertex with its ``slot``, its ``community`` if assigned, and whether it appears in ``marked``."""
        blocks = self._with(assignment).select(
            "block", "ids", "component_nos", "components", "hub_homes", "state"
        )
        if marked is None:
            blocks = blocks.withColumn(
                "marked", lit(None).cast("array<struct<slot int>>")
            )
        else:
            blocks = self._with_rows(blocks, self._dealt(marked), "marked", "slot")
        return _map_blocks(
            blocks,
            partial(block_kernels.places, k=assignment.k),
            f"{self._place}, marked boolean",
        )

    def _laid_out(self) -> DataFrame:
        src_is_hub, dst_is_hub, is_hub = (
            col(name).isin(self.hubs) for name in ("src", "dst", "id")
        )
        draw_cols = {
            f"draws_{i}": self.first_draw(seed) for i, seed in enumerate(self._seeds)
        }
        vertices = self._dealt(self.components).repartition(self._n_buckets, "block")
        vertices = vertices.withColumns(
            {"is_hub": is_hub, "home": self._home("id"), **draw_cols}
        )
        edges = self.edges.where(~src_is_hub | dst_is_hub).withColumn(
            "block", self._home("src")
        )
        edges = edges.repartition(self._n_buckets, "block").withColumn(
            "peer", self._home("dst")
        )

        binary_cols = [
            "ids",
            "component_nos",
            "components",
            "speakers",
            "listeners",
            "spokes",
            *draw_cols,
        ]
        base_ddl = "block bigint, bounds array<bigint>, hub_homes array<bigint>"
        schema = StructType.fromDDL(
            base_ddl + "".join(f", {name} binary" for name in binary_cols)
        )
        build_block = partial(
            block_kernels.lay_out, scope=self.scope, blocks=self._names
        )
        arrow_schema = to_arrow_schema(schema)
        cogrouped = vertices.groupBy("block").cogroup(edges.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda left, right: pa.table(build_block(left, right), schema=arrow_schema),
            schema,
        )

    def _all_blocks(self) -> Column:
        return expr(f"array({', '.join(f'{block_id}L' for block_id in self._names)})")

    def _home(self, vertex_col: str) -> Column:
        return get(
            self._all_blocks(),
            pmod(xxhash64(*self.scope, vertex_col), len(self._names)).cast("int"),
        )

    def _dealt(self, vertices: DataFrame) -> DataFrame:
        """Add each vertex's ``block``, replicating the rows of hubs to every block."""
        block_ids = when(col("id").isin(self.hubs), self._all_blocks()).otherwise(
            array(self._home("id"))
        )
        return vertices.withColumn("block", explode(block_ids))

    def _stored(self, blocks: DataFrame) -> BucketedTable:
        return materialize_bucketed(blocks, ["block"], self._n_buckets)

    def _with(self, assignment: CommunityAssignment) -> DataFrame:
        """Return the blocks with the assignment's ``state`` and ``draws`` columns."""
        blocks = self._blocks.frame.withColumnRenamed(
            f"draws_{self._seeds.index(assignment.seed)}", "draws"
        )
        blocks = blocks.drop(*(f"draws_{i}" for i in range(len(self._seeds))))
        if assignment.table is None:
            return blocks.withColumn("state", lit(None).cast("binary"))
        blocks = blocks.join(
            assignment.table.frame.drop("census").hint("shuffle_hash"), "block"
        )
        return (
            blocks.withColumn("draws", col("kept_draws"))
            if assignment.has_draws
            else blocks
        ).drop("kept_draws")

    def _with_rows(
        self, blocks: DataFrame, df: DataFrame, output_col: str, *fields: str
    ) -> DataFrame:
        """Collect the rows of ``df`` into an array per block and join it to ``blocks``. Only ``df`` is shuffled."""
        collect_expr = expr(
            f"collect_list(struct({', '.join(fields)})) AS {output_col}"
        )
        rows_by_block = (
            df.repartition(self._n_buckets, "block").groupBy("block").agg(collect_expr)
        )
        return blocks.join(rows_by_block.hint("shuffle_hash"), "block", "left")


def _map_blocks(blocks: DataFrame, routine: Callable, columns: str) -> DataFrame:
    schema = StructType.fromDDL(columns)
    return blocks.mapInArrow(
        partial(
            block_kernels.each_block, routine=routine, schema=to_arrow_schema(schema)
        ),
        schema,
    )
