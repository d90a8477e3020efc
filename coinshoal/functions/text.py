"""Expressions for parsing and validating raw text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    left,
    length,
    lit,
    lower,
    nullif,
    split,
    trim,
    when,
)


def split_fields(line_col: str, separator: str) -> Column:
    """Split a line into fields after stripping one trailing carriage return. A null line yields null.

    Exploding a one-element array stops the optimizer from inlining the split into every filter and
    projection that reads a field, so each line is split once.
    """
    text = col(line_col)
    stripped = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return explode(array(split(stripped, separator)))


def full_match_sql(text: str, pattern: str) -> str:
    """Return SQL for a full regex match. Unlike ``$``, the end anchor does not allow a trailing newline."""
    return rf"rlike({text}, r'\A(?:{pattern})\z')"


def normalize_label(label: Column) -> Column:
    """Trim and lowercase a label, returning null if the result is empty."""
    return nullif(lower(trim(label)), lit(""))
