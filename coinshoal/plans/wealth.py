"""Plans for wealth distribution, coin holding periods and address activity."""

from pyspark.sql import DataFrame, SparkSession

from coinshoal.jobs import accounts
from coinshoal.jobs.models import write_address_sketches
from coinshoal.operators import sketches, wealth
from coinshoal.operators.labels import get_primary_labels
from coinshoal.operators.legs import union_legs
from coinshoal.plans.steps import address_owners, dated_transactions, owner_labels
from coinshoal.sources.scratch import materialize, scratch_path
from coinshoal.sources.store import get_distinct_years
from coinshoal.sources.tables import read_ledger, read_legs, read_table


def _address_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return wealth.address_flows(
        union_legs(*read_legs(spark, data_dir)), dated_transactions(spark, data_dir)
    )


def rich_list(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` addresses by balance at the end of each year."""
    balances = wealth.with_balance(_address_flows(spark, data_dir), "addr_id")
    return wealth.rich_list(
        balances, get_distinct_years(dated_transactions(spark, data_dir)), n
    )


def rich_list_users(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the owners of each year's top ``n`` addresses by balance, with their primary label if any."""
    owners = address_owners(spark, data_dir)
    top_owners = wealth.rich_list_owners(rich_list(spark, data_dir, n), owners)
    labelled = top_owners.join(
        get_primary_labels(owner_labels(spark, data_dir, owners)), "user_id", "left"
    )
    return labelled.select(*top_owners.columns, "addr_label")


def user_yearly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's yearly inflows, outflows and running balance."""
    flows = wealth.user_flows(
        _address_flows(spark, data_dir), address_owners(spark, data_dir)
    )
    return wealth.with_balance(flows, "user_id")


def user_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-user account statements with each transaction's counterparty, USD value and running balance."""
    owners = address_owners(spark, data_dir)
    price_book = read_table(spark, data_dir, "price_book")
    return accounts.write_statements(
        read_ledger(spark, data_dir),
        owners,
        price_book,
        scratch_path(spark, "statements"),
    )


def unspent_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every unspent output (UTXO) with its age, value at creation and current value."""
    price_book = read_table(spark, data_dir, "price_book")
    output_path = scratch_path(spark, "unspent")
    return accounts.write_unspent_outputs(
        read_ledger(spark, data_dir), price_book, output_path
    )


def wealth_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of user balances at the end of each year."""
    balances = materialize(
        user_yearly_balances(spark, data_dir).select("user_id", "year", "balance_sat")
    )
    return wealth.concentration(balances, get_distinct_years(balances))


def coin_holding_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the holding periods of spent coins by month."""
    return wealth.holding_times(
        read_table(spark, data_dir, "tx_inputs"), dated_transactions(spark, data_dir)
    )


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active addresses per month, per year and overall from stored monthly sketches."""
    return sketches.active_addresses(
        write_address_sketches(
            read_ledger(spark, data_dir), scratch_path(spark, "sketches")
        )
    )


def approx_busiest_addresses(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find yearly heavy hitters: addresses receiving a large share of outputs, e.g. betting sites, pools and spammers."""
    outputs = read_table(spark, data_dir, "tx_outputs")
    return sketches.busiest_addresses(
        outputs, dated_transactions(spark, data_dir), min_share, tolerance
    )
