"""Validation and parsing of DataFrames of raw lines from dump deliveries and price files."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, max_by

from coinshoal.functions.dates import to_local_date, date_parts
from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.functions.text import full_match_sql, split_fields
from coinshoal.sources.schemas import DUMP_KEYS, OPTIONAL_FIELD, TABLES, column_types

# Validation regex for each data type. The digit limits prevent integer overflow.
_TYPE_PATTERNS = {
    "bigint": "[0-9]{1,18}",
    "int": "[0-9]{1,9}",
    "double": r"[0-9]+(?:\.[0-9]+)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "string": "(?s).+",
}
_FIELD_PATTERNS = {"block_ts": "[0-9]{1,10}", OPTIONAL_FIELD: "[0-9]{0,18}"}


def _field_checks_sql(table_name: str) -> list[str]:
    return [
        full_match_sql(
            f"get(fields, {position})",
            _FIELD_PATTERNS.get(name, _TYPE_PATTERNS[data_type]),
        )
        for position, (name, data_type) in enumerate(
            column_types(TABLES[table_name]).items()
        )
    ]


def _field_casts_sql(table_name: str) -> dict[str, str]:
    return {
        name: f"try_cast(get(fields, {position}) AS {data_type})"
        for position, (name, data_type) in enumerate(
            column_types(TABLES[table_name]).items()
        )
    }


def _error_struct_sql(reason: str, field_no: int | None = None) -> str:
    return f"named_struct('reason', '{reason}', 'field_no', int({field_no or 'NULL'}))"


def _first_error_sql(dump_name: str) -> str:
    checks = _field_checks_sql(dump_name)
    field_cases = " ".join(
        f"WHEN NOT {check} THEN {_error_struct_sql('bad_field', i)}"
        for i, check in enumerate(checks, 1)
    )
    return rf"""CASE
        WHEN raw_line IS NULL OR raw_line IN ('', '\r') THEN {_error_struct_sql("empty")}
        WHEN size(fields) < {len(checks)} THEN {_error_struct_sql("short")}
        {field_cases}
    END"""


def validate_lines(
    dump_lines: DataFrame, known_dumps: Iterable[str] = tuple(DUMP_KEYS)
) -> DataFrame:
    """Split each line into ``fields`` and flag invalid lines with a ``reason`` and a 1-based ``field_no``.

    The reason is the first failed check, in order: ``unknown_dump``, ``empty``, ``short``, ``bad_field``.
    Extra trailing fields are ignored, and values are not trimmed or unquoted.
    """
    dump_cases = " ".join(
        f"WHEN '{name}' THEN {_first_error_sql(name)}" for name in known_dumps
    )
    split_df = dump_lines.select("*", split_fields("raw_line", "\t").alias("fields"))
    return split_df.selectExpr(
        "*",
        f"inline(array(CASE dump_name {dump_cases} ELSE {_error_struct_sql('unknown_dump')} END))",
    )


def accepted_rows(validated: DataFrame, dump_name: str, *extra_cols: str) -> DataFrame:
    """Return one dump's valid lines as typed rows with their ``line_id``. Blocks also get UTC date columns."""
    valid_df = validated.filter(f"dump_name = '{dump_name}' AND reason IS NULL")
    typed_df = valid_df.select(
        "line_id", *aliased_exprs(**_field_casts_sql(dump_name)), *extra_cols
    )
    if dump_name != "blocks":
        return typed_df
    return typed_df.withColumn("date", to_local_date("block_ts")).select(
        *typed_df.columns, *date_parts("date")
    )


def rejected_lines(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the invalid raw lines with their validation errors."""
    invalid_df = validated.filter(col("reason").isNotNull())
    return invalid_df.select(
        "line_id", "dump_name", "reason", "field_no", "raw_line", *extra_cols
    )


def line_counts(validated: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count valid and rejected lines, grouped by dump and any additional ``group_cols``."""
    return validated.groupBy("dump_name", *group_cols).agg(
        count_if(col("reason").isNull()).alias("n_valid"),
        count("reason").alias("n_rejected"),
    )


def parse_prices(price_lines: DataFrame) -> DataFrame:
    """Parse raw comma-separated lines into daily quotes, keeping the last valid line for each date.

    Lines without a valid date and adjusted close are dropped. Other fields are set to null if
    they are missing or malformed.
    """
    casts = _field_casts_sql("price_book")
    field_exprs = {
        name: f"if({check}, {casts[name]}, NULL)"
        for name, check in zip(casts, _field_checks_sql("price_book"))
    }
    split_df = price_lines.select(
        "line_no", split_fields("raw_line", ",").alias("fields")
    )
    quotes = split_df.select("line_no", *aliased_exprs(**field_exprs))
    agg_exprs = [
        max_by(name, "line_no").alias(name) for name in casts if name != "price_date"
    ]
    return (
        quotes.dropna(subset=["price_date", "adj_close"])
        .groupBy("price_date")
        .agg(*agg_exprs)
    )
