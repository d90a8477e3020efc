"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coinshoal.operators.graph.adjacency import Adjacency
from coinshoal.sources.scratch import snapshot


def pagerank(
    vertices: DataFrame, edges: DataFrame, n_iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return each vertex's ``score`` after a fixed number of synchronous iterations from uniform scores.

    Each edge's ``share`` is the fraction of the source's score that it carries; a source's shares sum to 1.
    Dangling vertices distribute their score uniformly. Scores always sum to 1, so the uniform base score
    is derived from the total inflow along edges, which is measured as each iteration is written.
    """
    current = snapshot(
        vertices.select("id", lit(0.0).alias("inflow")), arrived=F.sum("inflow")
    )
    if not current.n_rows:
        return current.frame.withColumnRenamed("inflow", "score")

    def compute_scores() -> DataFrame:
        base_score = (1 - damping * current.measures["arrived"]) / current.n_rows
        return current.frame.select(
            "id", (base_score + damping * col("inflow")).alias("score")
        )

    with Adjacency(edges.select("src", "dst", "share")) as adjacency:
        for _ in range(n_iterations):
            contributions = adjacency.send(compute_scores()).selectExpr(
                "id", "score * share AS inflow"
            )
            inflows = (
                contributions.union(current.frame.selectExpr("id", "0D"))
                .groupBy("id")
                .agg(F.sum("inflow").alias("inflow"))
            )
            previous, current = current, snapshot(inflows, arrived=F.sum("inflow"))
            previous.discard()
    return compute_scores()
