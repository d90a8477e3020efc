"""Plain Parquet I/O for static ledger tables and write-once results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coinshoal.sources.schemas import DUMP_KEYS, TABLES


@dataclass(frozen=True)
class Ledger:
    """The four tables of a ledger.

    Inputs and outputs (together, *legs*) may contain duplicate rows and null addresses. Referential
    integrity between the tables is not guaranteed.
    """

    blocks: DataFrame
    tx_overview: DataFrame
    tx_inputs: DataFrame
    tx_outputs: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Read the four ledger tables from ``data_dir``."""
    return Ledger(**{name: read_table(spark, data_dir, name) for name in DUMP_KEYS})


def read_legs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the transaction inputs and outputs from ``data_dir``."""
    return read_table(spark, data_dir, "tx_inputs"), read_table(
        spark, data_dir, "tx_outputs"
    )


def write_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a new Parquet table, Snappy-compressed by default, and read it back. Fails if the path exists."""
    df.write.options(**{"compression": "snappy", **options}).parquet(
        path, mode="errorifexists"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
