"""Score texts with an n-gram model of the corpus, represented as a weighted automaton with failure arcs.

Each context seen in training is a state. Each observed n-gram is an arc weighted by its smoothed log
probability, and a failure arc carrying the backoff weight leads to the next shorter context
(Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language models", 2003).
Smoothing uses a Dirichlet prior (MacKay and Peto, 1995), where c denotes counts in the training texts::

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | h) = (c(h w) + prior * P(w | h without its first token)) / (c(h) + prior)

The model is not pruned, so the automaton grows with the corpus and is never built in full. Texts are
hash-partitioned into blocks. Each block sends its distinct n-grams and local counts to the shards that own
them, and receives their global counts. It then builds and traverses only the part of the automaton that
its texts can reach. N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from coinshoal.llm.arrays import (
    BATCH_BYTES,
    HASH_MULTIPLIER,
    map_chunks,
    splitmix64,
    sizes_to_offsets,
    split_words,
)
from coinshoal.llm.documents import select_keyed_texts

BLOCK_TOKENS = 1_000_000

# End-of-text token, which is also the context for the next text's first word.
_END_TOKEN = np.uint64(1)
_TOKENS_PER_LANE = 64
_SCORES_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"


class _Smoothing(NamedTuple):
    order: int
    prior: float
    unigram_mass: int


def score_texts(
    docs: DataFrame,
    training: Column,
    order: int = 2,
    prior: float = 1000.0,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Score every row with a model of n-grams up to ``order``, trained on the rows where ``training`` is true.

    Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token. The
    result has ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), the log10
    probabilities ``base_score`` (unigrams only) and ``score``, and ``train_tokens`` (N).

    Texts are not truncated, and a null or empty text is just the end token. Duplicate rows and rows with
    null ids are trained on and scored like any other. Without training rows all scores are 0. Other columns
    are ignored, and empty input returns an empty result. ``block_tokens`` only bounds per-task memory.
    """
    if order < 1 or prior <= 0:
        raise ValueError("order and prior must be positive")
    texts = select_keyed_texts(docs, coalesce(training, lit(False)).alias("training"))
    n_tokens, train_tokens, vocab_size = _compute_corpus_totals(texts)
    n_blocks = max(
        math.ceil(n_tokens / block_tokens),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    block_id = pmod(xxhash64("doc_id", "text_crc"), lit(n_blocks)).alias("block")
    blocks = texts.select(block_id, "doc_id", "training", "text").repartition("block")

    requests = blocks.groupBy("block").applyInArrow(
        lambda block: _build_count_requests(block, order, n_shards=n_blocks),
        "shard long, asker long, size long, keys binary, counts binary",
    )
    responses = requests.groupBy("shard").applyInArrow(
        _aggregate_shard_counts, "asker long, shard long, size long, counts binary"
    )
    smoothing = _Smoothing(order, prior, train_tokens + vocab_size + 1)
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("asker"))
    scores = cogrouped.applyInArrow(
        lambda block, block_responses: _score_block(block, block_responses, smoothing),
        _SCORES_SCHEMA,
    )
    return scores.withColumn("train_tokens", lit(train_tokens).cast("long"))


def _compute_corpus_totals(texts: DataFrame) -> tuple[int, int, int]:
    """Return the total token count, training token count and training vocabulary size."""
    schema = "token long, n_all long, n_train long"
    counts = map_chunks(
        texts.select("training", "text"), _count_tokens, schema, chunk_bytes=BATCH_BYTES
    )
    token_totals = counts.groupBy("token").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")
    )
    return (
        token_totals.selectExpr("sum(n_all)", "sum(n_train)", "count_if(n_train > 0)")
        .fillna(0)
        .first()
    )


def _count_tokens(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for chunk in chunks:
        stream = _Stream.of(chunk["text"], chunk["training"])
        codes, tokens = pd.factorize(stream.tokens[1:])
        yield tokens.view(np.int64), np.bincount(codes), np.bincount(
            codes[stream.trains[1:]], minlength=len(tokens)
        )


class _Stream(NamedTuple):
    """Concatenated tokens of several texts, prefixed with an end token used only as context."""

    tokens: np.ndarray
    trains: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, training: pa.BooleanArray) -> "_Stream":
        words = split_words(pc.ascii_lower(texts))
        tokens_per_text = words.per_text + 1
        training_mask = np.append(
            False, np.repeat(training.to_numpy(zero_copy_only=False), tokens_per_text)
        )
        return cls(
            np.insert(words.hashes(), sizes_to_offsets(words.per_text), _END_TOKEN),
            training_mask,
            tokens_per_text,
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys and a matrix of n-gram ids that index into them.

        For each n-gram length, the matrix holds the id of the n-gram ending at each token, or -1 if none does.
        """
        keys = np.tile(self.tokens, (order, 1))
        within_text = np.ones(keys.shape, bool)
        for level in range(1, order):
            keys[level, 1:] = splitmix64(
                keys[level - 1, :-1] * HASH_MULTIPLIER + self.tokens[1:]
            )
            within_text[level, 0] = False
            within_text[level, 1:] = within_text[level - 1, :-1] & (
                (level == 1) | (self.tokens[:-1] != _END_TOKEN)
            )
        ngram_ids = np.full(keys.shape, -1, np.int32)
        distinct_keys, ngram_ids[within_text] = np.unique(
            keys[within_text], return_inverse=True
        )
        return distinct_keys, ngram_ids


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers. Shuffling helps because the high bytes rarely vary."""
    return pa.compress(
        numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_ints(messages: pa.Table, column: str) -> np.ndarray:
    """Decompress ``column`` in every message and concatenate the integers."""
    byte_planes = [
        np.frombuffer(pa.decompress(compressed, 8 * size, "zstd"), np.uint8).reshape(
            8, size
        )
        for compressed, size in zip(
            messages[column].to_pylist(), messages["size"].to_pylist()
        )
    ]
    return np.frombuffer(np.hstack(byte_planes).T.tobytes(), np.int64)


def _build_count_requests(block: pa.Table, order: int, n_shards: int) -> pa.Table:
    """Build one request per shard with the block's n-gram keys in that shard's range and their training counts."""
    stream = _Stream.of(block["text"].combine_chunks(), block["training"])
    keys, ngram_ids = stream.ngrams(order)
    counts = np.bincount(
        ngram_ids[(ngram_ids >= 0) & stream.trains], minlength=len(keys)
    )
    shard_ids = ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)
    shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return pa.table(
        {
            "shard": shard_ids[shard_starts],
            "asker": pa.repeat(block["block"][0], len(shard_starts)),
            "size": np.diff(shard_starts, append=len(keys)),
            "keys": list(map(_compress_ints, np.split(keys, shard_starts[1:]))),
            "counts": list(map(_compress_ints, np.split(counts, shard_starts[1:]))),
        }
    )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum counts across blocks and return the totals for each request, preserving its key order."""
    codes, keys = pd.factorize(_decompress_ints(requests, "keys"))
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, codes, _decompress_ints(requests, "counts"))
    responses = np.split(
        totals[codes], sizes_to_offsets(requests["size"].to_numpy())[1:-1]
    )
    return requests.select(["asker", "shard", "size"]).append_column(
        "counts", pa.array(map(_compress_ints, responses))
    )


class _Automaton:
    """The states and arcs reachable from one block. States and labels are the n-gram ids in ``numbers``."""

    def __init__(
        self,
        stream: _Stream,
        numbers: np.ndarray,
        counts: np.ndarray,
        smoothing: _Smoothing,
    ):
        self.root = len(counts)
        source = np.full(self.root, self.root, np.int64)
        label = np.arange(self.root, dtype=np.int32)
        self._failure_target = np.full(self.root, self.root, np.int32)
        self._failure_weight = np.log10(smoothing.prior / (counts + smoothing.prior))
        target = np.full(self.root + 1, self.root, np.int32)
        probability = (counts + 1) / smoothing.unigram_mass
        for level, level_ids in enumerate(numbers):
            positions = np.flatnonzero(level_ids >= 0)
            ngram = level_ids[positions]
            if level:
                context = numbers[level - 1, positions - 1]
                suffix = numbers[level - 1, positions]
                source[ngram], label[ngram], self._failure_target[ngram] = (
                    context,
                    numbers[0, positions],
                    suffix,
                )
                pseudocounts = smoothing.prior * probability[suffix]
                probability[ngram] = (counts[ngram] + pseudocounts) / (
                    counts[context] + smoothing.prior
                )
            is_extendable = (level == 0) | (stream.tokens[positions] != _END_TOKEN)
            is_state = (
                (level + 1 < smoothing.order) & (counts[ngram] > 0) & is_extendable
            )
            target[ngram] = np.where(
                is_state, ngram, target[self._failure_target[ngram]]
            )
        # The root has an arc for every token, including unseen ones, so backoff always terminates.
        is_arc = (counts > 0) | (source == self.root)
        self._arcs = pd.Index(source[is_arc] * self.root + label[is_arc])
        self._arc_weight = np.log10(probability[is_arc])
        self._arc_target = target[:-1][is_arc]

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state and return the next states and the summed weights of the arcs taken."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arc = self._arcs.get_indexer(states[pending] * self.root + labels[pending])
            matched = pending[arc >= 0]
            pending = pending[arc < 0]
            arc = arc[arc >= 0]
            weights[matched] += self._arc_weight[arc]
            states[matched] = self._arc_target[arc]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure_target[states[pending]]
        return states, weights


def _traverse(automaton: _Automaton, labels: np.ndarray, order: int) -> np.ndarray:
    """Return the log probability of each label given the preceding ones.

    Labels are split into lanes that are processed in lockstep. A state depends only on the last ``order - 1``
    labels, so starting each lane that many labels early gives the same result as a sequential traversal.
    """
    lane_starts = np.arange(0, len(labels), _TOKENS_PER_LANE)
    states = np.full(len(lane_starts), automaton.root)
    weights = np.empty((len(lane_starts), _TOKENS_PER_LANE))
    for offset in range(1 - order, _TOKENS_PER_LANE):
        states, weights[:, max(offset, 0)] = automaton.step(
            states, labels.take(lane_starts + offset, mode="clip")
        )
    return weights.ravel()[: len(labels)]


def _score_block(
    block: pa.Table, responses: pa.Table, smoothing: _Smoothing
) -> pa.Table:
    stream = _Stream.of(block["text"].combine_chunks(), block["training"])
    ngram_ids = stream.ngrams(smoothing.order)[1]
    counts = _decompress_ints(responses.sort_by("shard"), "counts")
    log_probs = _traverse(
        _Automaton(stream, ngram_ids, counts, smoothing), ngram_ids[0], smoothing.order
    )
    token_counts = counts[ngram_ids[0]]
    sum_by_text = partial(
        np.add.reduceat, indices=sizes_to_offsets(stream.per_text)[:-1] + 1
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "training": block["training"],
            "n_tokens": stream.per_text,
            "n_known": sum_by_text(token_counts > 0, dtype=np.int64),
            "base_score": sum_by_text(
                np.log10((token_counts + 1) / smoothing.unigram_mass)
            ),
            "score": sum_by_text(log_probs),
        }
    )
