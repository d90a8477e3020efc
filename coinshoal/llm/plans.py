"""Plans that run each operator on a directory of corpus tables, using production settings.

The directory contains ``<name>.parquet`` for each table that a plan reads: ``documents`` (doc_id, text),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr, xxhash64

from coinshoal.functions.literals import create_local_df
from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.llm import byte_bpe
from coinshoal.llm.arrays import as_bytes, map_chunks
from coinshoal.llm.chat import (
    format_conversations,
    find_skewed_conversations,
    parse_conversations,
)
from coinshoal.llm.decontamination import flag_contaminated
from coinshoal.llm.documents import join_on_key
from coinshoal.llm.language_model import score_texts
from coinshoal.llm.line_dedup import dedup_lines
from coinshoal.llm.near_dedup import SimilarityConfig, find_near_duplicates
from coinshoal.llm.quality import STATISTIC_COLUMNS, score_quality
from coinshoal.llm.token_archive import archive_texts, read_archive
from coinshoal.llm.tokens import get_tokenizer_path
from coinshoal.llm.url_filter import RULES_SCHEMA, apply_url_rules
from coinshoal.sources.scratch import materialize, scratch_path

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_TOKENIZER = "word_bpe_49k.json"
ARCHIVE_END_ID = 1
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Independent DuckDB reference implementation of compute_url_verdicts.
URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, url,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict, url
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id, url ORDER BY length(r.host || r.path) DESC, r.verdict DESC) = 1
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def flag_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination and report the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def compute_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page under ``URL_RULES``."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        create_local_df(spark, URL_RULES, RULES_SCHEMA),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load(
        get_tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir)
    )
    return byte_bpe.encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        *aliased_exprs(
            n_tokens="CAST(size(ids) AS long)",
            ids_sha256="sha2(array_join(CAST(ids AS array<string>), ','), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def find_near_duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    groups = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(percent)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def compute_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six sevenths of the corpus."""
    is_training = expr("crc32(CAST(doc_id AS string)) % 7 != 2")
    return score_texts(
        read_corpus_table(spark, data_dir, "documents"), is_training
    ).selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def deduplicate_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are within one word edit of an earlier line."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def compute_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the thresholds and the isolation forest."""
    scored = score_quality(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return scored.select(
        "doc_id",
        *STATISTIC_COLUMNS[:5],
        "base_failed",
        "kept",
        "anomaly_score",
        *STATISTIC_COLUMNS[5:],
    )


def token_archive_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token archive and read back each document's offset, length and checksum."""
    tokenizer_path = get_tokenizer_path(WORD_BPE_TOKENIZER, tokenizer_dir)
    archive_path = scratch_path(spark, "archive")
    archive_texts(
        read_corpus_table(spark, data_dir, "documents"),
        archive_path,
        tokenizer_path,
        ARCHIVE_END_ID,
        word_by_word=True,
    )
    return read_archive(spark, archive_path, with_ids=False)


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, returning digests of its turns and the text its loss mask selects.

    Spark's ``sha2`` needs its input as a single value, and skewed conversations are too large for that.
    Only their parts are streamed, in order, through a Python worker that hashes them incrementally.
    """
    skewed_hashes = find_skewed_conversations(turns)
    if not skewed_hashes:
        return _compute_collected_digests(_format_and_parse(turns))
    is_skewed = xxhash64("conv_id").isin(skewed_hashes)
    streamed_digests = _compute_streamed_digests(
        materialize(_format_and_parse(turns.filter(is_skewed)))
    )
    return _compute_collected_digests(
        _format_and_parse(turns.filter(~is_skewed))
    ).unionByName(streamed_digests)


def _format_and_parse(turns: DataFrame) -> DataFrame:
    """Return each formatted part's turn and character counts, with its parsed ``spoken`` and ``loss_text``."""
    transcript_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    part_columns = aliased_exprs(
        n_turns="size(turns)", n_chars="length(text)", spoken=transcript_sql
    )
    return parse_conversations(format_conversations(turns)).select(
        "conv_id", "part", "loss_text", *part_columns
    )


def _count_aggregates() -> list[Column]:
    return aliased_exprs(
        n_turns="sum(n_turns)",
        loss_chars="sum(length(loss_text))",
        formatted_chars="sum(n_chars)",
    )


def _compute_collected_digests(parts: DataFrame) -> DataFrame:
    sorted_parts = expr(
        "sort_array(collect_list(struct(part IS NULL, part, spoken, loss_text))) AS parts"
    )
    conversations = parts.groupBy("conv_id").agg(sorted_parts, *_count_aggregates())
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.spoken, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(parts.loss_text, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def _compute_streamed_digests(parts: DataFrame) -> DataFrame:
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    schema = f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, turns_sha256 string, loss_sha256 string"
    digests = map_chunks(
        sorted_parts.select("conv_id", "spoken", "loss_text"),
        _hash_parts,
        schema,
        "spoken",
    )
    return join_on_key(
        digests, parts.groupBy("conv_id").agg(*_count_aggregates()), key=["conv_id"]
    )


def _hash_parts(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    parts = (
        part
        for chunk in chunks
        for part in zip(
            chunk["conv_id"].to_pylist(),
            as_bytes(chunk["spoken"]),
            as_bytes(chunk["loss_text"]),
        )
    )
    for conv_id, conv_parts in groupby(parts, key=lambda part: part[0]):
        turns_digest, loss_digest = sha256(), sha256()
        for _, transcript, loss_text in conv_parts:
            turns_digest.update(transcript)
            loss_digest.update(loss_text)
        yield [conv_id], [turns_digest.hexdigest()], [loss_digest.hexdigest()]
