"""Helpers for keying document tables and applying per-document decisions without shuffling the text.

A document table has an integer ``doc_id``, a ``text`` and any other columns. Operators use only the
first two, so other columns cannot collide with their own. Decisions are keyed by the id and a checksum
of the text, which distinguishes rows even when ids are null or duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, crc32, expr, lit, struct
from pyspark.sql.types import ArrayType, StructField, StructType

from coinshoal.sources.scratch import snapshot

DOC_KEY_COLUMNS = ("doc_id", "text_crc")

# Tables with up to this many numeric values are broadcast; larger ones use a shuffle join.
_MAX_BROADCAST_VALUES = 4_000_000


def broadcast_if_small(df: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint if the measured value count is within the broadcast threshold."""
    return broadcast(df) if n_values <= _MAX_BROADCAST_VALUES else df


def _value_count_sql(field: StructField) -> str:
    """Return SQL that counts a column's numeric values per row."""
    if not isinstance(field.dataType, ArrayType):
        return "1"
    element_type = field.dataType.elementType
    return f"size({field.name}) * {len(element_type) if isinstance(element_type, StructType) else 1}"


def materialize_and_maybe_broadcast(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of numeric scalars and arrays, adding a broadcast hint if it is small enough."""
    materialized = snapshot(
        df,
        n_values=expr(
            f"coalesce(sum({' + '.join(map(_value_count_sql, df.schema))}), 0)"
        ),
    )
    return broadcast_if_small(materialized.frame, materialized.measures["n_values"])


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        crc32(_text_or_empty()).alias("text_crc"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text_crc``, ``text`` and any extra columns, replacing null text with an empty string."""
    return docs.select(*_key(), _text_or_empty().alias("text"), *extra_columns)


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    key: Sequence[str] = DOC_KEY_COLUMNS,
) -> DataFrame:
    """Join on ``key`` (the document key by default) using null-safe equality."""
    key_aliases = {name: f"_table_{name}" for name in key}
    join_condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    how: str = "left",
    key: Sequence[str] = DOC_KEY_COLUMNS,
) -> DataFrame:
    """Join documents to decisions, returning each document as a ``row`` struct with its key and decision columns."""
    return join_on_key(
        docs.select(struct("*").alias("row"), *_key()), decisions, how, key
    )


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose key appears in ``rejected``, preserving all columns."""
    return join_decisions(
        docs,
        materialize_and_maybe_broadcast(rejected.select(*DOC_KEY_COLUMNS).distinct()),
        "left_anti",
    ).select("row.*")
