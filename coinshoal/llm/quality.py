"""Quality filtering: fixed length and repetition thresholds, an isolation forest, then learned per-rule thresholds.

The forest detects texts that are very different from prose. Its features are quantized because, with
exact rates, it would isolate a text with one stray symbol as quickly as a low-quality one. Documents
that pass the forest are then checked against a threshold on each rule's ratio.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas import Index
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, xxhash64

from coinshoal.llm.arrays import (
    Words,
    sum_by_group,
    hash_windows,
    lengths,
    map_chunks,
    members,
    splitmix64,
    sizes_to_offsets,
    split_words,
)
from coinshoal.llm.documents import DOC_KEY_COLUMNS, select_keyed_texts, drop_rejected
from coinshoal.llm.isolation_forest import IsolationForest
from coinshoal.operators.skew import lookup
from coinshoal.sources.scratch import Snapshot, materialize, snapshot

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_symbol_words",
    "n_letterless_words",
    "n_shouted_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
# Round scores and ratios to this many digits to keep their histograms small regardless of the number of labels.
_SCORE_DIGITS = 4
_COUNT_COLUMNS = (*STATISTIC_COLUMNS, "n_lines")
# Maps each rule's count column to the denominator of its ratio.
_RATIO_DENOMINATORS = {
    "n_symbols": "word_chars",
    "n_dup_lines": "n_lines",
    "n_repeat_words": "n_words",
    "n_symbol_words": "n_words",
    "n_letterless_words": "n_words",
    "n_shouted_words": "n_words",
}


@dataclass(frozen=True)
class QualityModel:
    """A fitted isolation forest, with the maximum anomaly score and per-rule ratios allowed for a document."""

    forest: IsolationForest
    max_score: float
    max_shares: dict[str, float]


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's key, ``STATISTIC_COLUMNS`` and whether it fails a fixed threshold (``base_failed``).

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Symbols are
    ``#*$%&|<>``. A duplicate line is non-blank and equals an earlier line of the same text. A repeated
    word belongs to a trigram that occurs at least twice in the text. ``n_shouted_words`` counts words with
    at least two uppercase letters and no lowercase ones. The fixed thresholds are ``MIN_WORDS`` and
    ``MAX_REPEAT_PERCENT``. An additional column, ``n_lines``, counts non-blank lines.
    """
    schema = ", ".join(f"{name} long" for name in (*DOC_KEY_COLUMNS, *_COUNT_COLUMNS))
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return map_chunks(
        select_keyed_texts(docs), _compute_chunk_statistics, schema
    ).withColumn("base_failed", expr(failure_condition))


def _compute_chunk_statistics(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for chunk in chunks:
        words = split_words(chunk["text"])
        symbol_counts = pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        word_stats = {
            "word_chars": pc.utf8_length(words.vocabulary),
            "n_symbols": symbol_counts,
            "n_symbol_words": pc.greater(symbol_counts, 0),
            "n_letterless_words": pc.invert(
                pc.match_substring_regex(words.vocabulary, r"[\pL\pN]")
            ),
            "n_shouted_words": pc.match_substring_regex(
                words.vocabulary, r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$"
            ),
        }
        doc_stats = {
            name: sum_by_group(np.asarray(value)[words.codes], words.per_text)
            for name, value in word_stats.items()
        }
        doc_stats["n_words"] = words.per_text
        doc_stats["n_lines"], doc_stats["n_dup_lines"] = _count_lines(chunk["text"])
        doc_stats["n_repeat_words"] = _count_repeated_words(words)
        yield [
            *(chunk[name] for name in DOC_KEY_COLUMNS),
            *(doc_stats[name] for name in _COUNT_COLUMNS),
        ]


def _count_lines(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text and the duplicates among them."""
    lines = pc.split_pattern(texts, "\n")
    encoded_lines = lines.flatten().dictionary_encode()
    lines_per_text = lengths(lines)
    codes = encoded_lines.indices.to_numpy()
    has_word = pc.match_substring_regex(
        encoded_lines.dictionary, r"[^\x20\x09-\x0D]"
    ).to_numpy(False)
    is_duplicate = Index(members(lines_per_text)[0] << 32 | codes).duplicated()
    return sum_by_group(has_word[codes], lines_per_text), sum_by_group(
        is_duplicate & has_word[codes], lines_per_text
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_idx, window_idx = members(np.maximum(words.per_text - _WINDOW_WORDS + 1, 0))
    starts = sizes_to_offsets(words.per_text)[text_idx] + window_idx
    window_hashes = hash_windows(
        splitmix64(words.codes + 1), starts, _WINDOW_WORDS
    ) + text_idx.astype(np.uint64)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[Index(window_hashes).duplicated(keep=False), None]
        + np.arange(_WINDOW_WORDS)
    ] = True
    return sum_by_group(is_repeated, words.per_text)


def _build_features() -> Column:
    """Quantize statistics to integer rates per ten words, so neither length nor a stray symbol looks anomalous."""
    return expr(
        f"array({', '.join(f'10 * {name} div greatest(n_words, 1)' for name in STATISTIC_COLUMNS[1:])})"
    )


def _rule_ratio(name: str) -> Column:
    return expr(
        f"round({name} / greatest({_RATIO_DENOMINATORS[name]}, 1), {_SCORE_DIGITS})"
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        feature_matrix = (
            features.flatten()
            .to_numpy()
            .reshape(len(features), len(STATISTIC_COLUMNS) - 1)
        )
        return pa.array(forest.score(feature_matrix).round(_SCORE_DIGITS))

    return score(_build_features())


def fit_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_trees: int = 200,
    tree_size: int = 64,
    seed: int = 0,
) -> QualityModel:
    """Fit the isolation forest and the score and rule thresholds on labelled documents that pass the fixed checks.

    ``labels`` has ``doc_id`` and ``quality``, where 0 means bad. Null labels are ignored, and a document
    with several labels takes the lowest. The forest is trained unsupervised on a hash-based sample of at
    most ``n_trees * tree_size`` documents. Low-quality documents form clusters, which large trees would
    treat as normal.

    The score threshold minimizes misclassifications over all of these labelled documents, and each rule's
    threshold minimizes them over those that pass the forest. If no document is labelled bad, the model
    rejects nothing.
    """
    binary_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")).dropna()
    )
    labelled = snapshot(
        lookup(statistics.where("NOT base_failed"), binary_labels, "doc_id")
    )
    sample = _sample_by_hash(labelled, n_trees * tree_size, seed).select(
        _build_features()
    )
    feature_matrix = np.array([row[0] for row in sample.collect()], float).reshape(
        -1, len(STATISTIC_COLUMNS) - 1
    )
    forest = IsolationForest.fit(feature_matrix, n_trees, tree_size, seed)
    gain = expr("IF(bad, 1, -1)")
    scored = materialize(
        labelled.frame.withColumns({"score": _anomaly_score(forest), "gain": gain})
    )
    max_score = _find_best_threshold(
        dict(scored.groupBy("score").sum("gain").collect())
    )
    return QualityModel(
        forest, max_score, _fit_rule_thresholds(scored.where(col("score") <= max_score))
    )


def _fit_rule_thresholds(labelled: DataFrame) -> dict[str, float]:
    """Fit a threshold for each rule's ratio using ``_find_best_threshold``."""
    ratios = labelled.withColumns(
        {name: _rule_ratio(name) for name in _RATIO_DENOMINATORS}
    )
    gains = (
        ratios.unpivot("gain", list(_RATIO_DENOMINATORS), "rule", "share")
        .groupBy("rule", "share")
        .sum("gain")
        .collect()
    )
    return {
        name: _find_best_threshold(
            {ratio: gain for rule, ratio, gain in gains if rule == name}
        )
        for name in _RATIO_DENOMINATORS
    }


def _sample_by_hash(rows: Snapshot, sample_size: int, seed: int) -> DataFrame:
    """Sample the rows with the lowest hashes, prefiltering to about twice ``sample_size`` across all tasks."""
    row_hash = xxhash64(lit(seed), *DOC_KEY_COLUMNS)
    candidates = rows.frame.where(
        (row_hash / 2.0**64 + 0.5) * rows.n_rows <= 2 * sample_size
    )
    return candidates.orderBy(row_hash).limit(sample_size)


def _find_best_threshold(gain_by_score: dict[float, int]) -> float:
    """Return the threshold that maximizes the count of bad minus good documents above it.

    The threshold is the midpoint between adjacent scores. Ties resolve to the highest threshold.
    """
    scores = sorted(gain_by_score, reverse=True)
    n_rejected = int(np.argmax(np.cumsum([0, *map(gain_by_score.get, scores)])))
    return (
        (scores[n_rejected - 1] + [*scores, 0.0][n_rejected]) / 2 if n_rejected else 1.0
    )


def apply_model(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``anomaly_score`` and ``kept`` to rule statistics."""
    scored = statistics.withColumn("anomaly_score", _anomaly_score(model.forest))
    passes_checks = ~col("base_failed") & (col("anomaly_score") <= model.max_score)
    for name, max_ratio in model.max_shares.items():
        passes_checks &= _rule_ratio(name) <= max_ratio
    return scored.withColumn("kept", passes_checks)


def score_quality(
    docs: DataFrame, labels: DataFrame, **forest_params: int
) -> DataFrame:
    """Fit a model to the labels and return the rule statistics, ``anomaly_score`` and ``kept`` for every row.

    Texts are not truncated. A null or empty text has no words and is rejected. The result depends only on
    the text, so rows with null ids and duplicate rows are scored like any other. Other columns are
    ignored, and either table may be empty.
    """
    statistics = materialize(compute_rule_statistics(docs))
    return apply_model(statistics, fit_model(statistics, labels, **forest_params))


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, **forest_params: int
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all their columns."""
    return drop_rejected(
        docs, score_quality(docs, labels, **forest_params).where("NOT kept")
    )
