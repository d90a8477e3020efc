"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

The first stage drops null and empty texts. Rows with a null id are filtered and encoded, but are excluded
from deduplication. Near-dedup keeps one row per duplicated id. Long texts are not truncated, extra
columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from coinshoal.llm import byte_bpe
from coinshoal.llm.decontamination import drop_contaminated, with_long_lines
from coinshoal.llm.line_dedup import drop_duplicate_lines
from coinshoal.llm.near_dedup import drop_near_duplicates
from coinshoal.llm.plans import BYTE_BPE_RANKS, read_corpus_table
from coinshoal.llm.quality import filter_by_quality
from coinshoal.llm.tokens import get_tokenizer_path
from coinshoal.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or anomalous by a threshold learnt from the labels."""
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left with no words, and recompute ``n_chars`` if present."""
    deduped = drop_duplicate_lines(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or one of its long lines that survived line dedup."""
    return drop_contaminated(
        docs, with_long_lines(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def byte_bpe_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``n_tokens``, ``ids`` and the SHA-256 of the decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load(get_tokenizer_path(BYTE_BPE_RANKS))
    return byte_bpe.encode_and_decode(docs, vocabulary).selectExpr(
        "doc_id",
        "CAST(size(ids) AS long) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("byte_bpe_tokens", byte_bpe_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
