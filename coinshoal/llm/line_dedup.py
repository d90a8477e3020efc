"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines are within k word edits only if deleting at most k words from each can make them equal. Each line
emits these deletion variants as hashed join keys, and the edit distance of each matching pair is verified.
Two lossless steps run first to avoid generating most variants: exact duplicates are reduced to their first
occurrence, and lines that share no long segment with any other line are excluded.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, struct
from xxhash import xxh3_128_digest

from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.llm.arrays import as_bytes, as_lists, lengths, map_chunks, members
from coinshoal.llm.documents import (
    DOC_KEY_COLUMNS,
    join_on_key,
    select_keyed_texts,
    materialize_and_maybe_broadcast,
    join_decisions,
)
from coinshoal.llm.line_variants import HashedLines, is_within_edit_distance
from coinshoal.operators.skew import lookup
from coinshoal.sources.scratch import materialize, snapshot

MAX_EDITS = 1
# Shorter lines that differ by one word are usually similar only by chance.
MIN_WORDS = 5

# A line's position in the corpus; earlier lines sort first.
_POSITION_FIELD = "place struct<doc_id: long, text_crc: long, line_no: int>"
_DIGEST_COLUMNS = ("digest", "digest_rest")


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_crc``, ``line_no`` (zero-based) and ``exact`` for each duplicate of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. Two lines are duplicates if
    they are equal, or if both have at least ``min_words`` words and are within ``max_edits`` word insertions,
    deletions or substitutions. The earlier line may itself be a duplicate. Blank lines are never duplicates.
    A line of n words has about ``n ** max_edits`` variants, so keep ``max_edits`` small.

    A null text has no lines, and rows with a null id are skipped. Rows with the same id and text count as one
    document; different texts with the same id are ordered by ``text_crc``. Other columns are ignored.
    """
    if not 0 <= 2 * max_edits < min_words:
        raise ValueError(
            "min_words must exceed twice max_edits, which cannot be negative"
        )
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    compute_signatures = partial(
        _compute_line_signatures, max_edits=max_edits, min_words=min_words
    )
    lines = snapshot(
        map_chunks(
            texts,
            compute_signatures,
            f"{_POSITION_FIELD}, digest long, digest_rest long, segments array<long>",
        )
    )
    agg_exprs = aliased_exprs(
        earliest="min(place)", segments="first(segments)", n="count(*)"
    )
    distinct_lines = snapshot(lines.frame.groupBy(*_DIGEST_COLUMNS).agg(*agg_exprs))

    duplicate_digests = (
        distinct_lines.frame.filter("n > 1")
        .select(*_DIGEST_COLUMNS, "earliest")
        .hint("merge")
    )
    exact_duplicates = (
        lookup(lines.frame, duplicate_digests, _DIGEST_COLUMNS)
        .filter("earliest < place")
        .selectExpr("place.*", "true AS exact")
    )

    segments = distinct_lines.frame.select(
        col("earliest").alias("place"), explode("segments").alias("segment")
    )
    candidates = snapshot(
        _fetch_lines(texts, _filter_duplicate_keys(segments, "segment"))
    )
    near_duplicates = _find_near_duplicate_lines(
        candidates.frame, max_edits
    ).selectExpr("place.*", "false AS exact")

    duplicates = materialize(exact_duplicates.distinct().union(near_duplicates))
    for intermediate in (lines, distinct_lines, candidates):
        intermediate.discard()
    return duplicates


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with the lines found by ``find_duplicate_lines`` removed.

    ``n_lines`` is the original line count; ``n_exact`` and ``n_near`` count the removed lines. A text without
    duplicates, including a null text, is unchanged; one with all lines removed becomes an empty string.
    Empty input returns an empty result.
    """
    return _rewrite_texts(docs, max_edits, min_words).select(
        "doc_id", "text", "n_lines", "n_exact", "n_near"
    )


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, preserving all columns and dropping rows that become blank."""
    rewritten = _rewrite_texts(docs, max_edits, min_words).filter("NOT emptied")
    return rewritten.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _rewrite_texts(docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    duplicates = find_duplicate_lines(docs, max_edits, min_words)
    removals = duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
        *aliased_exprs(removed="collect_list(line_no)", n_exact="count_if(exact)")
    )
    # Exploding a single-element array keeps the optimizer from recomputing the expression at every reference.
    split_docs = join_decisions(
        docs, materialize_and_maybe_broadcast(removals)
    ).selectExpr("*", r"explode(array(split(row.text, '\n'))) AS lines")
    deduped_text_sql = r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n]), '\n')"
    return split_docs.selectExpr(
        "*",
        f"explode(array(IF(removed IS NULL, row.text, {deduped_text_sql}))) AS text",
    ).select(
        "row",
        "doc_id",
        "text",
        *aliased_exprs(
            n_lines="CAST(coalesce(array_size(lines), 0) AS long)",
            n_exact="coalesce(n_exact, 0)",
            n_near="coalesce(array_size(removed) - n_exact, 0)",
            emptied=r"removed IS NOT NULL AND NOT rlike(text, r'[^\x20\x09-\x0D]')",
        ),
    )


def _compute_line_signatures(
    chunks: Iterator[pa.RecordBatch], max_edits: int, min_words: int
) -> Iterator[list]:
    for chunk in chunks:
        split_texts = pc.split_pattern(chunk["text"], "\n")
        lines, (text_idx, line_no) = split_texts.flatten(), members(
            lengths(split_texts)
        )
        fields = [
            *(chunk[name].take(text_idx) for name in DOC_KEY_COLUMNS),
            pa.array(line_no, pa.int32()),
        ]
        positions = pa.StructArray.from_arrays(fields, [*DOC_KEY_COLUMNS, "line_no"])
        digests = (
            np.frombuffer(b"".join(map(xxh3_128_digest, as_bytes(lines))), np.int64)
            .reshape(-1, 2)
            .T
        )
        hashed_lines = HashedLines(lines)
        has_min_words = hashed_lines.n_words >= min_words
        keys = hashed_lines.segment_keys(np.flatnonzero(has_min_words), max_edits)
        segments = as_lists(keys.ravel().view(np.int64), has_min_words * keys.shape[1])
        yield [
            column.filter(hashed_lines.n_words > 0)
            for column in (positions, *map(pa.array, digests), segments)
        ]


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs more than once."""
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    return lookup(df, duplicate_keys.hint("merge"), key, "left_semi")


def _fetch_lines(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return ``place`` and ``line`` for each distinct position in ``positions``."""
    line_numbers = materialize_and_maybe_broadcast(
        positions.select("place.*")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set("line_no").alias("wanted"))
    )
    split_texts = join_on_key(texts, line_numbers).selectExpr(
        *DOC_KEY_COLUMNS, "wanted", r"split(text, '\n') AS lines"
    )
    exploded = split_texts.select("*", explode("wanted").alias("line_no"))
    return exploded.select(
        struct(*DOC_KEY_COLUMNS, "line_no").alias("place"),
        expr("lines[line_no] AS line"),
    ).distinct()


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of distinct lines that are within ``max_edits`` of an earlier line.

    Lines that produce a variant by deleting the same word positions are interchangeable: an alignment with
    one holds for all. Each line is therefore compared only with the earliest line of each such group,
    regardless of the group's size.
    """
    emit_variants = partial(_emit_variants, max_edits=max_edits)
    variants = materialize(
        _filter_duplicate_keys(
            map_chunks(
                lines,
                emit_variants,
                f"{_POSITION_FIELD}, variant long, gaps long",
                "line",
            ),
            "variant",
        )
    )
    representatives = (
        variants.groupBy("variant", "gaps")
        .agg(F.min("place").alias("earlier"))
        .drop("gaps")
    )
    pairs = (
        lookup(variants, representatives.hint("merge"), "variant")
        .filter("earlier < place")
        .select("place", "earlier")
    )
    line_pairs = (
        pairs.distinct()
        .hint("merge")
        .join(lines, "place")
        .join(lines.toDF("earlier", "other"), "earlier")
    )
    verify_pairs = partial(_verify_edit_distance, max_edits=max_edits)
    return map_chunks(
        line_pairs.select("place", "line", "other"),
        verify_pairs,
        _POSITION_FIELD,
        "line",
    ).distinct()


def _emit_variants(chunks: Iterator[pa.RecordBatch], max_edits: int) -> Iterator[tuple]:
    for chunk in chunks:
        for line_idx, variant_hash, deletion_hash in HashedLines(
            chunk["line"]
        ).variants(max_edits):
            yield chunk["place"].take(line_idx), variant_hash.view(
                np.int64
            ), deletion_hash.view(np.int64)


def _verify_edit_distance(
    chunks: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[tuple]:
    for chunk in chunks:
        pairs = zip(as_bytes(chunk["line"]), as_bytes(chunk["other"]))
        yield (
            chunk["place"].filter(
                [
                    is_within_edit_distance(line.split(), other.split(), max_edits)
                    for line, other in pairs
                ]
            ),
        )
