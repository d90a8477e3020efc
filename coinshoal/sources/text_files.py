"""Text file I/O for tab-separated ledger dumps, the daily price file and transaction CSV exports."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    raise_error,
    size,
    struct,
    when,
)

from coinshoal.functions.text import split_fields
from coinshoal.sources.schemas import (
    OPTIONAL_FIELD,
    TABLES,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    column_types,
)


def read_dump(spark: SparkSession, path: str, dump_name: str) -> DataFrame:
    """Read a headerless tab-separated dump with its declared schema. Extra fields are ignored.

    The job fails if a line has too few fields or a field of the wrong type. Validation is explicit
    because Spark's CSV reader only checks what remains after column pruning and filter pushdown.
    """
    types = column_types(TABLES[dump_name])
    raw = {name: get("fields", position) for position, name in enumerate(types)}
    typed = {name: raw[name].try_cast(data_type) for name, data_type in types.items()}
    field_checks = [
        (
            typed[name].isNotNull() | (raw[name] == "")
            if name == OPTIONAL_FIELD
            else typed[name].isNotNull()
        )
        for name in types
    ]

    def raise_parse_error(reason: str):
        return raise_error(concat(lit(f"{reason} in a line of {dump_name}: "), "value"))

    line_check = (
        when(size("fields") < len(types), raise_parse_error("too few fields"))
        .when(reduce(and_, field_checks), True)
        .otherwise(raise_parse_error("unreadable field"))
    )
    lines = spark.read.text(path).select(
        "value", split_fields("value", "\t").alias("fields")
    )
    # The inline generator stops downstream filters from being pushed below the check and hiding malformed lines.
    row_struct = struct(*(column.alias(name) for name, column in typed.items()))
    return lines.filter(line_check).select(inline(array(row_struct)))


def write_dump(df: DataFrame, path: str, dump_name: str) -> None:
    """Write a ledger table in the format expected by ``read_dump``. Fails if the path exists."""
    fields = [
        coalesce(col(name).cast("string"), lit(""))
        for name in column_types(TABLES[dump_name])
    ]
    df.select(concat_ws("\t", *fields)).write.text(path)


def read_price_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV price file, dropping lines without a valid date, such as a header.

    Non-numeric values, such as the string ``null``, are parsed as null.
    """
    quotes = spark.read.csv(
        path, schema=TABLES["price_book"], dateFormat="yyyy-MM-dd", mode="PERMISSIVE"
    )
    return quotes.filter(col("price_date").isNotNull())


def write_transactions_csv(transactions: DataFrame, path: str) -> None:
    """Write condensed transactions as headerless CSV, quoting recipient lists. Fails if the path exists."""
    transactions.select(*TRANSACTION_COLUMNS).write.csv(
        path, header=False, emptyValue=""
    )


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_transactions_csv``. An empty recipient list is read as an empty string, not null."""
    return spark.read.csv(path, schema=TRANSACTION_SCHEMA, mode="FAILFAST").fillna(
        {"out_addrs": ""}
    )
