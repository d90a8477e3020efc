"""Plans for aggregating, pricing and validating transactions and their legs (inputs and outputs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size

from coinshoal.functions.amounts import SAT_PER_COIN, to_wide_decimal
from coinshoal.functions.dates import DATE_PARTS
from coinshoal.jobs.build import store_inputs, store_outputs
from coinshoal.jobs.condense import aggregate_ledger, aggregate_years
from coinshoal.operators import audits, condense, dating, excerpts, legs, pricing
from coinshoal.plans.steps import dated_transactions, transactions
from coinshoal.session import run_concurrently
from coinshoal.sources.schemas import TRANSACTION_COLUMNS
from coinshoal.sources.scratch import scratch_path
from coinshoal.sources.tables import read_ledger, read_legs, read_table


def condense_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dated legs, aggregate each transaction's sender, recipients and USD value, and store them by year."""
    ledger = read_ledger(spark, data_dir)
    base_path = scratch_path(spark, "ledger")
    inputs_path = f"{base_path}/inputs"
    outputs_path = f"{base_path}/outputs"
    run_concurrently(
        spark,
        lambda: store_inputs(
            ledger.tx_inputs, ledger.tx_overview, ledger.blocks, inputs_path
        ),
        lambda: store_outputs(
            ledger.tx_outputs, ledger.tx_overview, ledger.blocks, outputs_path
        ),
    )
    stored = aggregate_years(
        inputs_path,
        outputs_path,
        read_table(spark, data_dir, "price_book"),
        f"{base_path}/condensed",
    )
    return stored.select(*TRANSACTION_COLUMNS)


def condense_one_year(
    spark: SparkSession, data_dir: str, year: int = 2011
) -> DataFrame:
    """Aggregate one year's transactions. Legs from other years are filtered out before grouping."""
    return transactions(spark, data_dir, years=[year]).select(*TRANSACTION_COLUMNS)


def condense_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return transactions with change netted once, fractional coins preserved and as-of prices."""
    price_book = read_table(spark, data_dir, "price_book")
    output_path = scratch_path(spark, "corrected")
    return aggregate_ledger(
        read_ledger(spark, data_dir),
        price_book,
        output_path,
        valuation=condense.CORRECTED,
    ).drop("coins")


def valuation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly difference between the published and corrected valuations by cause."""
    return condense.valuation_gap(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "price_book")
    )


def preview_transactions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` aggregated transactions of each year."""
    preview_ledger = excerpts.take_first_per_year(read_ledger(spark, data_dir), n)
    return condense.condense(
        preview_ledger, read_table(spark, data_dir, "price_book")
    ).select(*TRANSACTION_COLUMNS)


def transaction_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dated row per transaction with arrays of inputs and outputs, excluding coinbase transactions."""
    ledger = read_ledger(spark, data_dir)
    nested = legs.nest_legs(legs.union_legs(ledger.tx_inputs, ledger.tx_outputs))
    with_inputs_and_outputs = nested.filter(
        (size("inputs") > 0) & (size("outputs") > 0)
    )
    return (
        dated_transactions(spark, data_dir)
        .select(*condense.HEADER_COLUMNS)
        .join(with_inputs_and_outputs, "tx_id")
    )


def match_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify change by matching inputs and outputs on transaction and address."""
    return legs.match_change(*read_legs(spark, data_dir))


def non_change_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-change outputs, and inputs whose address receives no change."""
    return legs.with_side_names(
        legs.non_change_legs(legs.union_legs(*read_legs(spark, data_dir)))
    )


def paid_value_and_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each transaction's input value into change, payment and fee."""
    summaries = legs.summarise_legs(legs.union_legs(*read_legs(spark, data_dir)))
    return summaries.select("tx_id", "input_sat", "change_sat", "paid_sat", "fee_sat")


def net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's primary sender, recipients and net satoshis under exact and pairwise netting."""
    summaries = legs.summarise_legs(legs.union_legs(*read_legs(spark, data_dir)))
    pairwise_net_sat = (
        to_wide_decimal("pairwise_coins") * SAT_PER_COIN + col("pairwise_sat")
    ).cast("decimal(38,0)")
    return summaries.select(
        "tx_id",
        "in_addr",
        "out_addrs",
        "net_sat",
        pairwise_net_sat.alias("pairwise_net_sat"),
    )


def ledger_prefix(
    spark: SparkSession, data_dir: str, n_transactions: int | None = None
) -> DataFrame:
    """Return the legs of the ledger's first transactions (a third by default) as a smaller input for graph jobs."""
    all_legs = legs.union_legs(*read_legs(spark, data_dir))
    prefix_legs = legs.ledger_prefix(
        read_table(spark, data_dir, "tx_overview"), all_legs, n_transactions
    )
    return legs.with_side_names(prefix_legs.distinct())


def block_calendar(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Return each block's calendar date in the given time zone."""
    return dating.build_block_calendar(read_table(spark, data_dir, "blocks"), zone)


def price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the price book to one row per day and add date part columns."""
    return pricing.price_calendar(read_table(spark, data_dir, "price_book").distinct())


def daily_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, applied price, pricing rule and as-of price for each ledger date."""
    calendar = block_calendar(spark, data_dir)
    block_tx_counts = (
        read_table(spark, data_dir, "tx_overview").groupBy("block_id").count()
    )
    daily_counts = calendar.join(block_tx_counts, "block_id", "left").groupBy(
        "tx_date", *DATE_PARTS
    )
    daily_counts = daily_counts.agg(coalesce(F.sum("count"), lit(0)).alias("n_tx"))
    priced = daily_counts.join(
        pricing.daily_prices(calendar, read_table(spark, data_dir, "price_book")),
        list(DATE_PARTS),
    )
    return priced.select(
        "tx_date", "n_tx", col("gated_price").alias("price"), "price_rule", "asof_price"
    )


def audit_ledger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check dump completeness: report declared count mismatches and references to missing blocks or transactions."""
    return audits.audit_counts(read_ledger(spark, data_dir))


def audit_spend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inputs that reference a missing, mismatched or already spent output."""
    return audits.audit_spends(*read_legs(spark, data_dir))
