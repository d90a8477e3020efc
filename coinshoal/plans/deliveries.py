"""Plans for parsing raw dump and price deliveries and applying them as incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coinshoal.jobs import classify, deliveries
from coinshoal.jobs.network import build_user_graph, build_users
from coinshoal.operators.pricing import price_calendar
from coinshoal.plans.steps import store_transactions
from coinshoal.sources.raw_lines import parse_prices
from coinshoal.sources.schemas import TRANSACTION_COLUMNS
from coinshoal.sources.scratch import scratch_path
from coinshoal.sources.store import Store
from coinshoal.sources.tables import read_ledger, read_legs, read_table, read_tables


def _parse_dump(
    spark: SparkSession, data_dir: str, dump_name: str, strict: bool
) -> DataFrame:
    lines = read_table(spark, data_dir, "dump_lines")
    return deliveries.parse_dump(
        lines, dump_name, scratch_path(spark, "rejects"), strict
    )


def _merge_delivery(
    spark: SparkSession, data_dir: str, transactions_path: str
) -> DataFrame:
    price_book, lines = read_tables(spark, data_dir, "price_book", "dump_lines")
    inbox_path = scratch_path(spark, "inbox")
    return deliveries.merge_delivery(
        read_ledger(spark, data_dir),
        price_book,
        lines,
        1,
        inbox_path,
        transactions_path,
    )


def _reprice(spark: SparkSession, data_dir: str, transactions_path: str) -> DataFrame:
    prices_path = scratch_path(spark, "prices")
    deliveries.store_prices(read_table(spark, data_dir, "price_book"), prices_path)
    return deliveries.reprice_years(
        read_table(spark, data_dir, "price_lines"), prices_path, transactions_path
    )


def parse_block_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the delivery's valid block lines into typed rows with a UTC date."""
    return _parse_dump(spark, data_dir, "blocks", strict)


def parse_overview_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the delivery's valid transaction overview lines into typed rows."""
    return _parse_dump(spark, data_dir, "tx_overview", strict)


def parse_input_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the delivery's valid transaction input lines into typed rows."""
    return _parse_dump(spark, data_dir, "tx_inputs", strict)


def parse_output_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the delivery's valid transaction output lines into typed rows."""
    return _parse_dump(spark, data_dir, "tx_outputs", strict)


def parse_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw price file into one typed quote per day, with date columns."""
    return price_calendar(parse_prices(read_table(spark, data_dir, "price_lines")))


def quarantine_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the delivery's invalid lines and return them with their rejection reasons."""
    return deliveries.quarantine(
        read_table(spark, data_dir, "dump_lines"), scratch_path(spark, "quarantine")
    )


def merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery and return all stored transactions, marked as inserted, updated or unchanged."""
    transactions_path = store_transactions(spark, data_dir)
    changes = _merge_delivery(spark, data_dir, transactions_path)
    stored = Store(spark, transactions_path).read().select(*TRANSACTION_COLUMNS)
    return stored.join(changes, "tx_id", "left").fillna({"merge_status": "unchanged"})


def reprice_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newer price file into the price book and return the stored transactions whose price changed."""
    return _reprice(spark, data_dir, store_transactions(spark, data_dir))


def refit_revised_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivery and price updates, refit only the changed years, and return the stored classifications."""
    transactions_path = store_transactions(spark, data_dir)
    classes_path = scratch_path(spark, "classes")
    before = classify.classify_years(spark, transactions_path, classes_path).selectExpr(
        "tx_id", "cluster_id AS old_cluster_id"
    )
    _merge_delivery(spark, data_dir, transactions_path)
    _reprice(spark, data_dir, transactions_path)
    revised_years = classify.refit_revised_years(spark, transactions_path, classes_path)
    after = classify.get_classified_store(spark, classes_path).read()
    return after.join(before, "tx_id", "left").withColumn(
        "refitted", col("year").isin(revised_years)
    )


def merge_users_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery and return every address with its current and previous user ID."""
    (inputs, outputs), graph_path = read_legs(spark, data_dir), scratch_path(
        spark, "graph"
    )
    before = build_users(inputs, outputs, graph_path).selectExpr(
        "addr_id", "user_id AS old_user_id"
    )
    lines = read_table(spark, data_dir, "dump_lines")
    after = deliveries.merge_users(
        inputs,
        lines,
        delivery_no=1,
        inbox=scratch_path(spark, "inbox"),
        graph=graph_path,
    )
    return after.select("addr_id", "user_id").join(before, "addr_id", "left")


def merge_graph_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the stored user graph and return each edge with its current and previous weight."""
    legs = read_legs(spark, data_dir)
    graph_path = scratch_path(spark, "graph")
    before = build_user_graph(*legs, graph_path).withColumnRenamed("n_tx", "old_n_tx")
    lines = read_table(spark, data_dir, "dump_lines")
    after = deliveries.merge_graph(
        *legs,
        lines,
        delivery_no=1,
        inbox=scratch_path(spark, "inbox"),
        graph=graph_path
    )
    return after.join(before, ["src_user", "dst_user"], "left")
