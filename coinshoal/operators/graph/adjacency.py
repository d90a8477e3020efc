"""Pre-partitioned edges for iterative message-passing algorithms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from coinshoal.operators.skew import hot_keys, task_count
from coinshoal.sources.scratch import snapshot


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, in a single pass."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(
        *edges.drop("src", "dst").columns, inline(array(forward, backward))
    )


class Adjacency:
    """Directed edges, partitioned and sorted by source and cached to avoid a shuffle on each iteration.

    A *hub* is a source whose edge count exceeds half the target partition size. Its edges are salted across
    partitions, and its messages are replicated for each salt. Use this class as a context manager.
    """

    def __init__(
        self,
        edges: DataFrame,
        scope: Sequence[str] = (),
        n_partitions: int | None = None,
    ):
        self.scope = list(scope)
        self._copy = snapshot(edges)
        edges_df = self._copy.frame
        self.n_edges = self._copy.n_rows
        n_partitions = n_partitions or task_count(edges.sparkSession, self.n_edges)
        # Use several salts per partition, since salted keys are also hash-partitioned and can collide.
        self._n_salts = 4 * n_partitions
        self.hubs = hot_keys(edges_df, "src", n_partitions)

        self._key = [*scope, "src"]
        if self.hubs:
            salt = when(
                col("src").isin(self.hubs), pmod(xxhash64("dst"), self._n_salts)
            ).otherwise(0)
            edges_df = edges_df.withColumn("salt", salt.cast("int"))
            self._key = [*self._key, "salt"]
        self.edges = (
            edges_df.repartition(n_partitions, *self._key)
            .sortWithinPartitions(self._key)
            .persist()
        )

    def __enter__(self) -> "Adjacency":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.edges.unpersist()
        self._copy.discard()

    def send(self, messages: DataFrame) -> DataFrame:
        """Send each message along the outgoing edges of its ``id``, replacing ``id`` with the destination's."""
        messages = messages.withColumnRenamed("id", "src")
        if self.hubs:
            max_salt = when(col("src").isin(self.hubs), self._n_salts - 1).otherwise(0)
            messages = messages.withColumn("salt", explode(sequence(lit(0), max_salt)))
        return (
            self.edges.join(messages, self._key)
            .drop("src", "salt")
            .withColumnRenamed("dst", "id")
        )
