"""Byte-level BPE from a file of ranked tokens, backed by SentencePiece.

Byte-level BPE and SentencePiece both merge the best-ranked adjacent pair, leftmost first, until no merges
remain. A vocabulary can therefore be converted to a SentencePiece model without training: each byte maps
to a unique character, each token becomes a piece scored by its negative rank, and normalisation is disabled.
"""

import base64
import struct
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from coinshoal.llm.arrays import Words, as_bytes, as_lists, lengths, map_chunks
from coinshoal.llm.documents import select_keyed_texts
from coinshoal.llm.tokens import TOKENS_SCHEMA, PieceCache, compose_chunk_functions

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to the letter U+0100 + b, which has no special meaning in SentencePiece.
_BYTE_TO_LETTER = {byte: 0x100 + byte for byte in range(256)}
_LETTER_TO_BYTE = {letter: byte for byte, letter in _BYTE_TO_LETTER.items()}
_RECENT_OR_UNASSIGNED_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"
_DECODED_SCHEMA = f"{TOKENS_SCHEMA}, decoded binary"


def to_piece(token: bytes) -> str:
    """Convert a token's bytes to its SentencePiece representation."""
    return token.decode("latin-1").translate(_BYTE_TO_LETTER)


def from_piece(piece: str) -> bytes:
    """Convert a piece back to token bytes; the inverse of ``to_piece``."""
    return piece.translate(_LETTER_TO_BYTE).encode("latin-1")


class Vocabulary(NamedTuple):
    """A serialised SentencePiece model, the token id of each piece, and the pre-tokenization pattern."""

    model: bytes
    ids: tuple[int, ...]
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary using ranks as token ids. Ranks may have gaps but must cover all 256 single bytes."""
        if missing_bytes := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"the vocabulary has no token for {len(missing_bytes)} single bytes, such as {missing_bytes[0]}"
            )
        tokens = sorted(filter(None, ranks), key=ranks.get)
        model = _serialise_model({to_piece(token): -ranks[token] for token in tokens})
        return cls(model, tuple(ranks[token] for token in tokens), pattern)

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has a Base64-encoded token and its rank on each line."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _serialise_model(scores: dict[str, int]) -> bytes:
    """Serialise a ``ModelProto`` using the field numbers from SentencePiece's published schema."""
    pieces = [
        _encode_protobuf_field(1, piece.encode())
        + _encode_protobuf_field(2, float(score))
        for piece, score in scores.items()
    ]
    # Every model must have a piece of type UNKNOWN (2), although this one never emits it.
    pieces.append(_encode_protobuf_field(1, b"<unk>") + _encode_protobuf_field(3, 2))
    # model_type is BPE (2).
    trainer_spec = _encode_protobuf_field(3, 2)
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    return (
        b"".join(_encode_protobuf_field(1, piece) for piece in pieces)
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, normalizer_spec)
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id`` and the token ``ids``.

    Each match of the vocabulary's pattern is encoded independently, regardless of length. Special
    tokens are treated as ordinary text. Null or empty text produces no tokens. Null document ids and
    duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    return map_chunks(
        select_keyed_texts(docs).drop("text_crc"),
        encoding(docs.sparkSession, vocabulary),
        TOKENS_SCHEMA,
    )


def encoding(spark: SparkSession, vocabulary: Vocabulary) -> Callable:
    """Broadcast the vocabulary and return the ``map_chunks`` function used by ``encode``."""
    return partial(
        _encode_chunks, shared=spark.sparkContext.broadcast(tuple(vocabulary))
    )


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    A token sequence may end mid-character, so ``decoded`` is binary. It is null if ``ids`` is
    null, or contains a null or an out-of-vocabulary id.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    typed_tokens = tokens.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    return map_chunks(
        typed_tokens, partial(_decode_chunks, shared=shared), _DECODED_SCHEMA, "ids"
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode documents, using one Python worker per task instead of two."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    round_trip = compose_chunk_functions(
        partial(_encode_chunks, shared=shared), partial(_decode_chunks, shared=shared)
    )
    return map_chunks(
        select_keyed_texts(docs).drop("text_crc"), round_trip, _DECODED_SCHEMA
    )


def _pre_tokenize(texts: pa.StringArray, pattern: str) -> Words:
    """Split texts into pre-tokens matching ``pattern``.

    The ``regex`` module is fast, but recognises newer Unicode letters than tokenizer libraries do. The
    rare texts that may contain one fall back to ``tokenizers``, so their ids match the standard output.
    """
    fast_regex = regex.compile(pattern)
    fallback_splitter = Split(Regex(pattern), "removed", invert=True)
    recent_unicode_flags = pc.match_substring_regex(
        texts, _RECENT_OR_UNASSIGNED_PATTERN
    ).to_pylist()

    def split_text(text: str, has_recent_unicode: bool) -> list[str]:
        # If the pattern has capture groups, findall would return those instead of the full matches.
        if has_recent_unicode or fast_regex.groups:
            return [
                pre_token for pre_token, _ in fallback_splitter.pre_tokenize_str(text)
            ]
        return fast_regex.findall(text)

    pre_tokens = [
        pa.array(matches, pa.string())
        for matches in map(split_text, texts.to_pylist(), recent_unicode_flags)
    ]
    return Words.of(pa.concat_arrays(pre_tokens), list(map(len, pre_tokens)))


def _encode_chunks(
    chunks: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[tuple]:
    model_proto, ids, pattern = shared.value
    model = SentencePieceProcessor(model_proto=model_proto)
    token_ids = pa.array(ids, pa.int32())
    single_piece_ids = {
        piece: [piece_id]
        for piece_id, piece in enumerate(model.id_to_piece(list(range(len(token_ids)))))
    }

    def encode_uncached(pre_tokens: pa.StringArray) -> pa.ListArray:
        pieces = list(map(to_piece, as_bytes(pre_tokens)))
        # A pre-token found in the vocabulary encodes as one token, even if no sequence of merges produces it.
        piece_ids = pa.array(
            map(single_piece_ids.get, pieces, model.encode(pieces, num_threads=1)),
            pa.list_(pa.int32()),
        )
        return as_lists(token_ids.take(piece_ids.flatten()), lengths(piece_ids))

    cache = PieceCache(encode_uncached)
    for chunk in chunks:
        yield chunk["doc_id"], cache.encode(_pre_tokenize(chunk["text"], pattern))


def _decode_chunks(
    chunks: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[tuple]:
    model_proto, ids, _ = shared.value
    model = SentencePieceProcessor(model_proto=model_proto)
    token_ids = pa.array(ids, pa.int32())
    tokens = pa.array(
        map(from_piece, model.id_to_piece(list(range(len(token_ids))))), pa.binary()
    )
    for chunk in chunks:
        ids = chunk["ids"]
        token_bytes = as_lists(
            tokens.take(pc.index_in(ids.flatten(), token_ids)), lengths(ids)
        )
        yield chunk["doc_id"], ids, pc.if_else(
            ids.is_valid(), pc.binary_join(token_bytes, b""), None
        )
