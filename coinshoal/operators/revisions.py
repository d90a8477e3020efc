"""Ledger upserts and change detection for condensed transactions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from coinshoal.functions.amounts import to_wide_decimal
from coinshoal.operators.skew import lookup
from coinshoal.sources.schemas import (
    DUMP_KEYS,
    TABLES,
    TRANSACTION_COLUMNS,
    column_types,
)
from coinshoal.sources.tables import Ledger


def upsert_ledger(ledger: Ledger, updates: Ledger) -> Ledger:
    """Return the ledger with ``updates`` upserted into each table by key.

    If several updates share a key, the one with the highest ``line_id`` is used.
    """

    def upsert_table(table_name: str) -> DataFrame:
        key_cols = DUMP_KEYS[table_name]
        columns = list(column_types(TABLES[table_name]))
        latest_values = [
            max_by(column, "line_id").alias(column)
            for column in columns
            if column not in key_cols
        ]
        latest_updates = (
            getattr(updates, table_name).groupBy(*key_cols).agg(*latest_values)
        )
        unchanged = lookup(
            getattr(ledger, table_name),
            latest_updates.select(*key_cols),
            key_cols,
            "left_anti",
        )
        return unchanged.select(columns).unionByName(latest_updates)

    return Ledger(**{table_name: upsert_table(table_name) for table_name in DUMP_KEYS})


def get_affected_tx_ids(ledger: Ledger, updates: Ledger) -> DataFrame:
    """Return the IDs of transactions referenced by ``updates``, directly or through their block."""
    block_txs = lookup(
        ledger.tx_overview,
        updates.blocks.select("block_id").distinct(),
        "block_id",
        "left_semi",
    )
    tables = (block_txs, updates.tx_overview, updates.tx_inputs, updates.tx_outputs)
    return reduce(
        DataFrame.union, (table.select("tx_id") for table in tables)
    ).distinct()


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return condensed transactions that differ between two versions, with their ``old`` and ``new`` rows.

    ``merge_status`` is ``inserted``, ``deleted`` or ``updated``, or ``unchanged`` if only the amounts
    used to derive the USD value differ. Comparisons are null-safe.
    """
    old, new = col("old"), col("new")
    old_projection, new_projection = (
        struct(*(row[name] for name in TRANSACTION_COLUMNS)) for row in (old, new)
    )
    status = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old_projection == new_projection, "unchanged")
        .otherwise("updated")
    )
    old_rows = before.select("tx_id", struct(*after.columns).alias("old"))
    new_rows = after.select("tx_id", struct(*after.columns).alias("new"))
    return (
        old_rows.join(new_rows, "tx_id", "full")
        .filter(~old.eqNullSafe(new))
        .withColumn("merge_status", status)
    )


def find_changed_years(before: DataFrame, after: DataFrame) -> list[int]:
    """Return the years in which two versions of condensed transactions differ in any row or column.

    Years are compared by row count and the sums of two 64-bit row hashes, which avoids shuffling the rows.
    """
    row_json = to_json(struct(*TRANSACTION_COLUMNS))
    checksums = [
        count("*"),
        *(F.sum(to_wide_decimal(xxhash64(lit(salt), row_json))) for salt in (1, 2)),
    ]
    old_checksums, new_checksums = (
        set(version.groupBy("year").agg(*checksums).collect())
        for version in (before, after)
    )
    return sorted({year for year, *_ in old_checksums ^ new_checksums})
