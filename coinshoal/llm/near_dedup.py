"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Assign representatives to LSH buckets using banded one-permutation MinHash signatures.
3. Build a star graph per bucket, with one edge from its centre to each other member instead of all pairs.
4. Verify the edges against the full shingle sets and compute connected components.
5. Run an exact similarity join on the members of stars that span several components, to find missed
   cross-component edges. A member that does not match its centre may still match another member.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    struct,
)

from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.llm.arrays import as_lists, map_chunks
from coinshoal.llm.documents import (
    DOC_KEY_COLUMNS,
    join_on_key,
    select_keyed_texts,
    materialize_and_maybe_broadcast,
    join_decisions,
)
from coinshoal.llm.minhash import ShingleSets
from coinshoal.operators.graph.components import CHUNK_EDGES, connected_components
from coinshoal.operators.skew import lookup, with_group_totals
from coinshoal.sources.scratch import materialize, snapshot

_DIGEST_COLUMNS = ("digest", "digest_rest")
_PARITY_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` per cent. The number of bands, each of ``band_size`` bins, is chosen so that a pair
    exactly at the threshold shares no bucket with probability at most ``miss_rate``.
    """

    percent: int = 80
    shingle_words: int = 5
    band_size: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_size) > 0
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_size
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def reached(self, intersection_size: str, size: str, other_size: str) -> str:
        """Return a SQL predicate that checks whether two sets meet the Jaccard threshold."""
        return f"{100 + self.percent}L * ({intersection_size}) >= {self.percent}L * ({size} + {other_size})"


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept``, ``text_crc`` and
    ``n_rows``. ``component_id`` is the smallest id in the connected component, and that document is kept.

    Texts are ASCII-lowercased and split on ASCII whitespace, without truncation. A text shorter than one
    shingle produces a single shingle. A null or blank text has no shingles and matches nothing. Shingles
    are compared as 64-bit hashes.

    The ``n_rows`` rows that share an id are represented by the one with the lowest ``text_crc``. Rows with
    a null id are dropped, other columns are ignored, and empty input produces an empty result.
    """
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    signatures = materialize(_compute_signatures(texts, similarity))
    doc_digests = signatures.drop("buckets")
    digest_groups = (
        doc_digests.filter("n_shingles > 0")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(*aliased_exprs(id="min(doc_id)", n="count(*)"))
    )
    duplicates = lookup(
        doc_digests, digest_groups.filter("n > 1").hint("merge"), _DIGEST_COLUMNS
    ).filter("doc_id != id")
    duplicates = materialize_and_maybe_broadcast(duplicates.select("doc_id", "id"))
    representatives = signatures.filter("n_shingles > 0").join(
        duplicates, "doc_id", "left_anti"
    )

    star_edges = materialize_and_maybe_broadcast(_build_star_edges(representatives))
    candidate_keys = materialize_and_maybe_broadcast(
        signatures.join(_get_edge_endpoints(star_edges), "doc_id", "left_semi").select(
            *DOC_KEY_COLUMNS
        )
    )
    candidate_texts = (
        join_on_key(texts, candidate_keys, "left_semi")
        .select("doc_id", "text")
        .distinct()
    )
    compute_features = partial(_compute_shingle_set_features, similarity=similarity)
    sets = snapshot(
        map_chunks(
            candidate_texts,
            compute_features,
            "doc_id long, size long, shingles array<long>, parity array<long>",
        )
    )

    verified_edges = snapshot(_confirm(star_edges, sets.frame, similarity))
    components = _find_connected_components(verified_edges.frame, verified_edges.n_rows)
    split_star_members = _find_split_star_members(star_edges, components)
    missed_edges = snapshot(
        _confirm(
            _find_cross_component_candidates(
                sets.frame, split_star_members, similarity
            ),
            sets.frame,
            similarity,
        )
    )
    if missed_edges.n_rows:
        components = _find_connected_components(
            verified_edges.frame.union(missed_edges.frame),
            verified_edges.n_rows + missed_edges.n_rows,
        )
    sets.discard()

    with_representative = doc_digests.join(duplicates, "doc_id", "left").withColumn(
        "id", coalesce("id", "doc_id")
    )
    with_component = lookup(with_representative, components, "id", "left").withColumn(
        "component_id", coalesce("component", "id")
    )
    return with_component.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id = component_id AS kept",
        "text_crc",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` group, with all its columns. Rows with a null id are all kept."""
    duplicates = find_near_duplicates(docs, similarity).filter("NOT kept OR n_rows > 1")
    decisions = materialize_and_maybe_broadcast(
        duplicates.selectExpr("doc_id", "kept", "text_crc AS chosen_crc")
    )
    with_decisions = join_decisions(docs, decisions, key=["doc_id"])
    deduplicated = with_decisions.filter("kept IS NULL")
    if not decisions.filter("kept").isEmpty():
        deduplicated = deduplicated.union(
            with_decisions.filter("kept AND text_crc = chosen_crc").dropDuplicates(
                ["doc_id"]
            )
        )
    return deduplicated.select("row.*")


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = "doc_id long, text_crc long, n_shingles long, digest long, digest_rest long, buckets array<long>"
    signatures = map_chunks(
        texts, partial(_minhash_chunks, similarity=similarity), schema
    )
    min_crc_row = F.min(struct(*signatures.columns[1:])).alias("chosen")
    return (
        signatures.groupBy("doc_id")
        .agg(min_crc_row, count("*").alias("n_rows"))
        .select("doc_id", "chosen.*", "n_rows")
    )


def _minhash_chunks(
    chunks: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple]:
    for chunk in chunks:
        sets = ShingleSets.of(chunk["text"], similarity.shingle_words)
        buckets = sets.buckets(similarity.n_bands, similarity.band_size).view(np.int64)
        buckets_per_text = np.full(len(chunk), similarity.n_bands)
        yield chunk["doc_id"], chunk["text_crc"], sets.sizes, *sets.digests(), as_lists(
            buckets, buckets_per_text
        )


def _compute_shingle_set_features(
    chunks: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple]:
    for chunk in chunks:
        sets = ShingleSets.of(chunk["text"], similarity.shingle_words)
        parity = as_lists(
            sets.parities(_PARITY_WORDS).view(np.int64),
            np.full(len(chunk), _PARITY_WORDS),
        )
        yield chunk["doc_id"], sets.sizes, as_lists(
            sets.hashes.view(np.int64), sets.sizes
        ), parity


def _build_star_edges(representatives: DataFrame) -> DataFrame:
    """Build edges from each bucket's centre (``src``) to its other members (``dst``).

    The centre is the member whose shared buckets have the largest total size. Among edited copies this is
    the least edited one, which matches most of the others, so different bands produce the same edges.
    """
    doc_buckets = representatives.select("doc_id", explode("buckets").alias("bucket"))
    collisions = lookup(
        doc_buckets,
        doc_buckets.groupBy("bucket").count().filter("count > 1").hint("merge"),
        "bucket",
    )
    weighted = materialize(
        collisions.withColumn(
            "company", F.sum("count").over(Window.partitionBy("doc_id"))
        )
    )
    with_centre = with_group_totals(
        weighted, ["bucket"], src=expr("min_by(doc_id, (-company, doc_id))")
    )
    return (
        with_centre.filter("src != doc_id")
        .selectExpr("src", "doc_id AS dst")
        .distinct()
    )


def _get_edge_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS doc_id").distinct()


def _confirm(
    edges: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the edges whose full shingle sets meet the Jaccard threshold."""
    dst_sets = lookup(sets.selectExpr("doc_id AS dst", "shingles"), edges, "dst")
    src_sets = sets.selectExpr("doc_id AS src", "shingles AS others").join(
        edges.select("src").distinct(), "src"
    )
    meets_threshold = similarity.reached(
        "size(array_intersect(shingles, others))", "size(shingles)", "size(others)"
    )
    return (
        lookup(dst_sets, src_sets.hint("merge"), "src")
        .filter(meets_threshold)
        .select("src", "dst")
    )


def _find_connected_components(edges: DataFrame, n_edges: int) -> DataFrame:
    """Return the ``id``, ``component`` and component size (``members``) of each edge endpoint."""
    components = connected_components(edges.coalesce(n_edges // CHUNK_EDGES + 1))
    return materialize_and_maybe_broadcast(
        components.withColumnRenamed("size", "members")
    )


def _find_split_star_members(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``component`` and ``members`` for documents in stars that span several components."""
    endpoints = star_edges.selectExpr("src", "explode(array(src, dst)) AS id")
    with_component = lookup(endpoints, components, "id", "left").selectExpr(
        "src",
        "id AS doc_id",
        "coalesce(component, id) AS component",
        "coalesce(members, 1) AS members",
    )
    flagged = with_group_totals(
        materialize(with_component),
        ["src"],
        broken=expr("min(component) != max(component)"),
    )
    return materialize_and_maybe_broadcast(
        flagged.filter("broken").select("doc_id", "component", "members").distinct()
    )


def _find_cross_component_candidates(
    sets: DataFrame, unsettled: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs that include every cross-component match among the ``unsettled`` documents.

    Uses prefix filtering, with shingles sorted by ascending frequency. Starting at their first shared
    shingle, two matching sets must both have enough shingles left to reach the required overlap, so that
    shingle must lie in a short prefix of each set (Xiao et al., "Efficient similarity joins for near
    duplicate detection", 2008). Members of the largest component containing a shingle are never paired
    with each other.
    """
    candidate_sets = sets.join(unsettled, "doc_id")
    postings = candidate_sets.select(
        "doc_id", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle").count().filter("count > 1").hint("merge")
    )
    frequency_desc_window = Window.partitionBy("doc_id").orderBy(
        desc("count"), desc("shingle")
    )
    ranked = lookup(postings, shared_shingles, "shingle").withColumn(
        "n_left", row_number().over(frequency_desc_window)
    )
    prefixes = materialize(
        ranked.filter(f"100L * n_left >= {similarity.percent} * size").join(
            unsettled, "doc_id"
        )
    )

    shingle_stats = prefixes.groupBy("shingle").agg(
        *aliased_exprs(
            mixed="min(component) != max(component)",
            largest="max_by(component, (members, component))",
            least_size="min(size)",
        )
    )
    candidates = lookup(
        prefixes, shingle_stats.filter("mixed").hint("merge"), "shingle"
    ).filter(similarity.reached("n_left", "size", "least_size"))
    candidates = candidates.join(
        materialize_and_maybe_broadcast(candidate_sets.select("doc_id", "parity")),
        "doc_id",
    ).selectExpr(
        "shingle",
        "doc_id",
        "size",
        "component",
        "n_left",
        "parity",
        "component != largest AS outsider",
    )
    other_candidates = candidates.select(
        "shingle",
        *(col(name).alias(f"other_{name}") for name in candidates.columns[1:]),
    )
    hamming_distance = " + ".join(
        f"bit_count(parity[{word}] ^ other_parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    pairs = (
        lookup(candidates.filter("outsider"), other_candidates.hint("merge"), "shingle")
        .filter(
            "component != other_component AND (NOT other_outsider OR other_doc_id < doc_id)"
        )
        .filter(similarity.reached("least(n_left, other_n_left)", "size", "other_size"))
        .filter(
            similarity.reached(
                f"(size + other_size - ({hamming_distance})) div 2",
                "size",
                "other_size",
            )
        )
    )
    return materialize_and_maybe_broadcast(
        pairs.selectExpr("other_doc_id AS src", "doc_id AS dst").distinct()
    )
