"""Piecewise text tokenization, cached so that a repeated piece is encoded only once per task."""

import os
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from coinshoal.llm.arrays import (
    BATCH_BYTES,
    Words,
    as_lists,
    sum_by_group,
    lengths,
    map_chunks,
    split_words,
)
from coinshoal.llm.documents import select_keyed_texts

TOKENS_SCHEMA = "doc_id long, ids array<int>"

_MAX_CACHE_BYTES = 32 << 20
_TEXTS_PER_CALL = 32
_LATIN_LETTERS = [char for char in map(chr, range(0x250)) if char.isalpha()]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PieceCache:
    """Size-bounded, per-task cache that maps text pieces to token IDs."""

    def __init__(self, encode_new: Callable[[pa.StringArray], pa.ListArray]):
        self._encode_new = encode_new
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, pieces: Words) -> pa.ListArray:
        """Return each text's token IDs by concatenating the IDs of its pieces."""
        while self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Frequent pieces tend to be cached early, so evict the newer half.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        # Build the hash table on the chunk's vocabulary, which is the smaller side.
        chunk_indices = pc.index_in(self._pieces, pieces.vocabulary)
        cache_indices = np.full(len(pieces.vocabulary), -1, np.int32)
        cache_indices[chunk_indices.drop_null()] = np.flatnonzero(
            chunk_indices.is_valid()
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            uncached_pieces = pieces.vocabulary.take(misses)
            self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
            self._ids = pa.concat_arrays([self._ids, self._encode_new(uncached_pieces)])
        ids = self._ids.take(cache_indices[pieces.codes])
        return as_lists(ids.flatten(), sum_by_group(lengths(ids), pieces.per_text))


def tokenize(
    docs: DataFrame, tokenizer_path: str, word_by_word: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row using a ``tokenizers`` JSON file, adding no special tokens.

    ``word_by_word`` is several times faster. It produces the same IDs if the tokenizer drops whitespace,
    no token spans whitespace, and Latin letters are normalised independently. A null or empty text has
    no tokens; null and duplicate document IDs pass through.
    """
    chunk_tokenizer = make_chunk_tokenizer(
        docs.sparkSession, tokenizer_path, word_by_word
    )
    return map_chunks(
        select_keyed_texts(docs).drop("text_crc"),
        chunk_tokenizer,
        TOKENS_SCHEMA,
        chunk_bytes=BATCH_BYTES,
    )


def make_chunk_tokenizer(
    spark: SparkSession, tokenizer_path: str, word_by_word: bool
) -> Callable:
    """Build the ``map_chunks`` function used by ``tokenize``."""
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return partial(_tokenize_chunks, definition=definition, word_by_word=word_by_word)


def compose_chunk_functions(encode: Callable, process_tokens: Callable) -> Callable:
    """Compose two chunk functions to avoid passing token IDs through the JVM and a second worker."""
    return lambda chunks: process_tokens(
        pa.record_batch(list(columns), ["doc_id", "ids"]) for columns in encode(chunks)
    )


def _tokenize_chunks(
    chunks: Iterator[pa.RecordBatch], definition: Broadcast, word_by_word: bool
) -> Iterator[tuple]:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_cache = PieceCache(_WordEncoder(tokenizer))
    for chunk in chunks:
        texts = chunk["text"]
        yield chunk["doc_id"], (
            word_cache.encode(split_words(texts))
            if word_by_word
            else _encode_texts(tokenizer, texts)
        )


def _encode_texts(tokenizer: Tokenizer, texts: pa.StringArray) -> list[np.ndarray]:
    return [
        np.array(encoding.ids, np.int32)
        for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


def _encode_each(
    encode: Callable[[str], list[int]], pieces: pa.StringArray
) -> pa.ListArray:
    ids, offsets = [], [0]
    for piece in pieces.to_numpy(zero_copy_only=False):
        ids += encode(piece)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))


class _WordEncoder:
    """Word encoder with a fast path that skips the normaliser and pre-tokenizer, which cost more than the model.

    The fast path handles simple words: a stem of Latin letters and a punctuation suffix. Each letter's
    normalised form within a piece is precomputed, so stems can be passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        def pre_tokenize(text: str) -> list[str]:
            normalised = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                piece
                for piece, _ in (
                    tokenizer.pre_tokenizer or WhitespaceSplit()
                ).pre_tokenize_str(normalised)
            ]

        letter_map = {
            letter: letter_pieces[0]
            for letter in _LATIN_LETTERS
            if len(letter_pieces := pre_tokenize(letter)) == 1
            and pre_tokenize(f"a{letter}a") == [f"a{letter_pieces[0]}a"]
        }
        self._letters = "".join(letter_map)
        self._spelling = str.maketrans(letter_map)
        self._marks = "".join(
            char
            for char in string.punctuation
            if pre_tokenize(f"a{char}") == ["a", *pre_tokenize(char)]
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            not token.rstrip(self._marks).lstrip(self._letters)
            for token in added_tokens
        ):
            # Disable the fast path: the model does not handle added tokens, and one could occur in a simple word.
            self._letters = ""
        model_tokenize = tokenizer.model.tokenize
        full_encode = partial(tokenizer.encode, add_special_tokens=False)
        self._stems = PieceCache(
            partial(
                _encode_each, lambda stem: [token.id for token in model_tokenize(stem)]
            )
        )
        self._tails = PieceCache(
            partial(_encode_each, lambda suffix: full_encode(suffix).ids)
        )

    def __call__(self, words: pa.StringArray) -> pa.ListArray:
        stems = pc.utf8_rtrim(words, self._marks)
        is_simple = pc.equal(pc.utf8_ltrim(stems, self._letters), "")
        normalised = " ".join(
            pc.if_else(is_simple, stems, "").to_numpy(zero_copy_only=False)
        ).translate(self._spelling)
        stems = pc.split_pattern([normalised], " ").flatten()
        suffixes = pc.if_else(is_simple, pc.utf8_ltrim(words, self._letters), words)
        unit_counts = np.ones(len(words), np.int64)
        encoded_parts = [
            self._stems.encode(Words.of(stems, unit_counts)),
            self._tails.encode(Words.of(suffixes, unit_counts)),
        ]
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        return as_lists(
            pa.concat_arrays(encoded_parts).take(interleaved_indices).flatten(),
            sum(map(lengths, encoded_parts)),
        )
