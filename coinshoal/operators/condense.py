"""Aggregate legs into one row per transaction with its main sender, recipients and USD value."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    try_add,
    try_multiply,
)

from coinshoal.functions.amounts import SAT_PER_COIN
from coinshoal.functions.dates import DATE_PARTS
from coinshoal.operators.dating import (
    build_block_calendar,
    join_block_dates,
    build_date_dimension,
)
from coinshoal.operators.legs import union_legs, summarise_legs
from coinshoal.operators.pricing import daily_prices
from coinshoal.sources.tables import Ledger

HEADER_COLUMNS = ("tx_id", "block_id", *DATE_PARTS)


@dataclass(frozen=True)
class Valuation:
    """Settings for computing a transaction's USD value; see ``summarise_legs`` and ``daily_prices``."""

    netting: Literal["pairwise", "exact"]
    pricing: Literal["gated", "asof"]
    whole_coins: bool

    def coins(self) -> Column:
        """Return the net value in coins, truncated toward zero if ``whole_coins`` is set."""
        coins, sat = (
            ("pairwise_coins", "pairwise_sat")
            if self.netting == "pairwise"
            else ("0", "net_sat")
        )
        if not self.whole_coins:
            return expr(f"{coins} + {sat} / {SAT_PER_COIN}")
        # The two parts may differ in sign, so floor the sum, then add 1 if it is negative and has a remainder.
        remainder = f"pmod({sat}, {SAT_PER_COIN})"
        floor = f"{coins} + ({sat} - {remainder}) div {SAT_PER_COIN}"
        return expr(f"double({floor} + if({floor} < 0 AND {remainder} > 0, 1, 0))")

    def price(self) -> Column:
        return col(f"{self.pricing}_price")

    def usd(self) -> Column:
        return self.coins() * self.price()


# The default is approximate, but keeps results comparable with the published yearly figures.
PUBLISHED = Valuation(netting="pairwise", pricing="gated", whole_coins=True)
# Nets change outputs once, keeps fractional coins, and uses the latest known price in every month.
CORRECTED = Valuation(netting="exact", pricing="asof", whole_coins=False)


def condense(
    ledger: Ledger,
    price_book: DataFrame,
    valuation: Valuation = PUBLISHED,
    timezone: str = "UTC",
) -> DataFrame:
    """Return one summary row for each transaction that has a known block, an input and an output.

    In addition to ``usd`` and ``price``, rows retain the exact ``net_sat`` and the ``coins`` used for
    valuation, so they can be repriced later.
    """
    return _apply_valuation(
        _build_priced_summaries(ledger, price_book, timezone), valuation
    )


def aggregate_dated(
    dated_inputs: DataFrame,
    dated_outputs: DataFrame,
    years: Sequence[int],
    price_book: DataFrame,
    valuation: Valuation = PUBLISHED,
) -> DataFrame:
    """Aggregate inputs and outputs as in ``condense``. Both must be deduplicated and dated within ``years``."""
    legs = union_legs(dated_inputs, dated_outputs, HEADER_COLUMNS)
    return aggregate_legs(
        legs,
        daily_prices(build_date_dimension(price_book.sparkSession, years), price_book),
        valuation,
    )


def aggregate_legs(
    dated_legs: DataFrame, prices: DataFrame, valuation: Valuation = PUBLISHED
) -> DataFrame:
    """Aggregate distinct legs that include ``HEADER_COLUMNS`` as in ``condense``, given their ``daily_prices``."""
    return value_summaries(
        summarise_legs(dated_legs, HEADER_COLUMNS, has_repeats=False), prices, valuation
    )


def value_summaries(
    summaries: DataFrame, prices: DataFrame, valuation: Valuation = PUBLISHED
) -> DataFrame:
    """Value ``summarise_legs`` rows that include ``HEADER_COLUMNS`` as in ``condense``, given their ``daily_prices``."""
    return _apply_valuation(_with_prices(summaries, prices), valuation)


def reprice(
    transactions: DataFrame, prices: DataFrame, valuation: Valuation = PUBLISHED
) -> DataFrame:
    """Reprice condensed transactions with new ``daily_prices``, retaining ``old_price`` and ``old_usd``."""
    repriced = _with_prices(
        transactions.withColumnsRenamed({"price": "old_price", "usd": "old_usd"}),
        prices,
    )
    repriced = repriced.withColumns(
        {"price": valuation.price(), "usd": col("coins") * valuation.price()}
    )
    return repriced.select(*transactions.columns, "old_price", "old_usd")


def valuation_gap(ledger: Ledger, price_book: DataFrame) -> DataFrame:
    """Compare published and corrected USD totals by month, counting the transactions each convention affects."""
    net_sat = col("net_sat")
    pairwise_sat = try_add(
        try_multiply("pairwise_coins", lit(SAT_PER_COIN)), "pairwise_sat"
    )
    by_month = _build_priced_summaries(ledger, price_book).groupBy("year", "month")
    return by_month.agg(
        count("*").alias("n_tx"),
        count_if(~pairwise_sat.eqNullSafe(net_sat)).alias("n_netting"),
        count_if((net_sat > 0) & (net_sat < SAT_PER_COIN)).alias("n_under_one_coin"),
        count_if(PUBLISHED.price() != CORRECTED.price()).alias("n_repriced"),
        F.sum(PUBLISHED.usd()).alias("published_usd"),
        F.sum(CORRECTED.usd()).alias("corrected_usd"),
    )


def _build_priced_summaries(
    ledger: Ledger, price_book: DataFrame, timezone: str = "UTC"
) -> DataFrame:
    # Join dates after the aggregation, when tx_id is unique and the rows are already partitioned by it.
    summaries = summarise_legs(union_legs(ledger.tx_inputs, ledger.tx_outputs))
    dated = summaries.join(
        join_block_dates(ledger.tx_overview, ledger.blocks, timezone).select(
            *HEADER_COLUMNS
        ),
        "tx_id",
    )
    return _with_prices(
        dated, daily_prices(build_block_calendar(ledger.blocks, timezone), price_book)
    )


def _with_prices(dated_df: DataFrame, prices: DataFrame) -> DataFrame:
    # The price table has one row per calendar day, so it is small enough to broadcast.
    return dated_df.join(broadcast(prices), list(DATE_PARTS), "left")


def _apply_valuation(summaries: DataFrame, valuation: Valuation) -> DataFrame:
    return summaries.select(
        *HEADER_COLUMNS,
        "in_addr",
        "out_addrs",
        "net_sat",
        valuation.coins().alias("coins"),
        valuation.usd().alias("usd"),
        valuation.price().alias("price"),
    )
