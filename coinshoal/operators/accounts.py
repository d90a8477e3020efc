"""User account statements and unspent transaction outputs (UTXOs)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from coinshoal.functions.amounts import SAT_PER_COIN
from coinshoal.functions.dates import date_from_parts
from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.operators.dating import build_block_calendar, join_block_dates
from coinshoal.operators.legs import union_legs
from coinshoal.operators.pricing import daily_prices
from coinshoal.operators.ranking import with_running_total
from coinshoal.operators.skew import lookup, apply_per_key
from coinshoal.sources.scratch import materialize
from coinshoal.sources.tables import Ledger


def _get_prices_by_date(blocks: DataFrame, price_book: DataFrame) -> DataFrame:
    """Return the as-of price for each date that has a block. The result is small enough to broadcast."""
    return daily_prices(build_block_calendar(blocks), price_book).select(
        date_from_parts().alias("tx_date"), "asof_price"
    )


def user_statements(
    ledger: Ledger, users: DataFrame, price_book: DataFrame
) -> DataFrame:
    """Return one row per transaction and participating user, with a running balance ordered by ``tx_id``.

    For the sender, ``partner_user`` is the other user who received the most, with ties broken by lowest ID;
    for everyone else it is the sender. ``net_usd`` is received minus spent at the day's as-of price. It and
    ``tx_date`` are null for undated transactions. A high-volume user's rows are distributed across many tasks.
    """
    legs = union_legs(ledger.tx_inputs, ledger.tx_outputs)
    entry_aggs = aliased_exprs(
        spent_sat="sum(if(is_input, value_sat, 0))",
        received_sat="sum(if(is_input, 0, value_sat))",
        sends="max(is_input)",
    )
    role_aggs = aliased_exprs(
        sender="max(if(sends, user_id, NULL))",
        main_receiver="min(if(sends, NULL, struct(-received_sat, user_id))).user_id",
    )
    tx_dates = join_block_dates(ledger.tx_overview, ledger.blocks).select(
        "tx_id", "tx_date"
    )

    def aggregate_entries(df: DataFrame) -> DataFrame:
        return df.distinct().groupBy("tx_id", "user_id").agg(*entry_aggs)

    user_legs = lookup(legs, users.select("addr_id", "user_id"), "addr_id")
    entries = materialize(
        apply_per_key(user_legs, "tx_id", aggregate_entries, sample_from=legs)
    )
    enriched = lookup(
        entries,
        entries.groupBy("tx_id").agg(*role_aggs).join(tx_dates, "tx_id", "left"),
        "tx_id",
        "left",
    )
    with_balances = with_running_total(
        enriched,
        ["user_id"],
        ["tx_id"],
        expr("received_sat - spent_sat"),
        "balance_sat",
    )
    return with_balances.join(
        broadcast(_get_prices_by_date(ledger.blocks, price_book)), "tx_date", "left"
    ).selectExpr(
        *("user_id", "tx_id", "tx_date", "spent_sat", "received_sat", "balance_sat"),
        "if(sends, main_receiver, sender) AS partner_user",
        f"(received_sat - spent_sat) / {SAT_PER_COIN} * asof_price AS net_usd",
    )


def unspent_outputs(ledger: Ledger, price_book: DataFrame) -> DataFrame:
    """Return the distinct outputs that no input references, with their age and their original and current USD value.

    The current date is that of the latest block. Columns that depend on a missing overview row or block are null.
    """
    spent = ledger.tx_inputs.selectExpr(
        "prev_tx_id AS tx_id", "prev_output_seq AS seq", "true AS spent"
    )
    # A single aggregation deduplicates outputs and matches spends, even if many inputs reference one output.
    grouped = ledger.tx_outputs.unionByName(spent, allowMissingColumns=True).groupBy(
        "tx_id", "seq"
    )
    outputs = grouped.agg(
        *aliased_exprs(
            addr_id="max(addr_id)", value_sat="max(value_sat)", spent="max(spent)"
        )
    )

    prices = materialize(_get_prices_by_date(ledger.blocks, price_book))
    last_day = prices.selectExpr("max(struct(tx_date, asof_price))").scalar()
    transactions = lookup(
        ledger.tx_overview, build_block_calendar(ledger.blocks), "block_id", "left"
    )
    with_dates = lookup(
        outputs.filter("spent IS NULL"),
        transactions.select("tx_id", "n_inputs", "tx_date"),
        "tx_id",
        "left",
    )
    with_prices = with_dates.join(broadcast(prices), "tx_date", "left").withColumn(
        "last_day", last_day
    )
    return with_prices.selectExpr(
        *("tx_id", "seq", "addr_id", "value_sat"),
        "n_inputs = 0 AS minted",
        "tx_date",
        "datediff(last_day.tx_date, tx_date) AS idle_days",
        f"value_sat / {SAT_PER_COIN} * asof_price AS usd_then",
        f"value_sat / {SAT_PER_COIN} * last_day.asof_price AS usd_now",
    )
