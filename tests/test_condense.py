from datetime import date

import pytest

from coinshoal.functions.literals import create_local_df
from coinshoal.operators import audits, legs
from coinshoal.operators.condense import CORRECTED, Valuation, condense
from coinshoal.operators.dating import build_block_calendar
from coinshoal.operators.pricing import daily_prices
from coinshoal.plans.steps import transactions
from coinshoal.sources.tables import read_ledger
from tests.comparing import assert_rows
from tests.ledgers import (
    SATOSHIS_PER_COIN,
    as_ledger,
    make_ledger_tables,
    make_price_row,
    table,
)

AUGUST_2015 = {1: "2015-08-01 00:00:00"}


def test_published_values(spark, worked_dir):
    assert_rows(
        transactions(spark, worked_dir).drop("net_sat", "coins"),
        [
            (
                2,
                2,
                2010,
                8,
                15,
                10,
                "11",
                1.25,
                0.0625,
            ),  # simple change; same-day price
            (
                3,
                3,
                2011,
                3,
                10,
                11,
                "13,14",
                1.9804,
                0.04951,
            ),  # tied inputs; March is excluded from the price lookup
            (
                4,
                4,
                2011,
                9,
                2,
                14,
                "15",
                2.0,
                0.25,
            ),  # change netted twice; falls back to the year's first price
            (
                5,
                5,
                2011,
                12,
                31,
                15,
                "16,16",
                0.0,
                4.5,
            ),  # under one coin; duplicate recipient
            (
                6,
                6,
                2012,
                10,
                1,
                16,
                "",
                130.0,
                13.0,
            ),  # change outputs only; falls back to the price book's last price
            (
                7,
                5,
                2011,
                12,
                31,
                17,
                "",
                -27.0,
                4.5,
            ),  # negative amount, truncated toward zero
        ],
    )


def test_corrected_values(spark, worked_dir):
    assert_rows(
        transactions(spark, worked_dir, CORRECTED).select(
            "tx_id", "coins", "price", "usd"
        ),
        [
            (2, 20.5, 0.0625, 1.28125),
            (3, 40.0, 0.75, 30.0),
            (4, 10.0, 8.0, 80.0),
            (5, 0.9, 4.5, 4.05),
            (6, 0.0, 4.5, 0.0),
            (7, 0.5, 4.5, 2.25),
        ],
    )


@pytest.mark.parametrize(
    ("valuation", "coins"),
    [
        (
            Valuation("pairwise", "asof", whole_coins=False),
            [20.5, 40.0, 8.0, 0.9, 10.0, -6.5],
        ),
        (
            Valuation("exact", "gated", whole_coins=True),
            [20.0, 40.0, 10.0, 0.0, 0.0, 0.0],
        ),
    ],
)
def test_valuation_options_can_be_combined(spark, worked_dir, valuation, coins):
    assert_rows(
        transactions(spark, worked_dir, valuation).select("tx_id", "coins"),
        enumerate(coins, start=2),
    )


def test_null_addresses_are_not_matched_as_change(spark):
    tables = make_ledger_tables(
        AUGUST_2015, [(1, 1, [(None, 5), (7, 2)], [(None, 4), (8, 3)])]
    )
    condensed = condense(as_ledger(spark, tables), table(spark, "price_book", []))
    assert_rows(
        condensed.select("in_addr", "out_addrs", "coins", "price"),
        [(None, "8", 7.0, 0.04951)],
    )


def test_large_transaction_is_netted_without_int64_overflow(spark):
    n = 12_000
    large_tx = (1, 1, [(7, 1_000.5)] * n, [(7, 0.25)] * n + [(9, 1), (8, 1)])
    tables = make_ledger_tables(AUGUST_2015, [large_tx, (2, 1, [(1, 3)], [(2, 3)])])
    condensed = condense(as_ledger(spark, tables), table(spark, "price_book", []))
    assert n * n * 1_000 * SATOSHIS_PER_COIN > 2**63
    assert_rows(
        condensed.select("tx_id", "out_addrs", "coins"),
        [(1, "9,8", n * n * 1_000.25), (2, "2", 3.0)],
    )


def test_change_pairs_are_matched_across_join_tiles(spark):
    ledger = as_ledger(
        spark,
        make_ledger_tables(
            AUGUST_2015, [(1, 1, [(7, 2)] * 300, [(7, 1)] * 270 + [(8, 1)])]
        ),
    )
    pairs = legs.match_change(
        ledger.tx_inputs.union(ledger.tx_inputs), ledger.tx_outputs
    )
    stats = pairs.selectExpr(
        "count(*)", "count(DISTINCT in_seq, out_seq)", "min(diff_sat)", "max(diff_sat)"
    )
    assert_rows(stats, [(300 * 270, 300 * 270, SATOSHIS_PER_COIN, SATOSHIS_PER_COIN)])


def test_price_rules_and_their_fallbacks(spark):
    prices = [
        make_price_row("2009-09-01", 1.0),
        make_price_row("2010-03-01", None),
        make_price_row("2010-05-05", 2.0),
        make_price_row("2010-08-01", 3.0),
    ]
    prices += [
        make_price_row("2010-08-01", 3.0),
        make_price_row("2014-01-01", 4.0),
        make_price_row("2014-02-01", None),
    ]
    expected = [
        (2009, 8, 31, 0.04951, "constant", 0.04951),
        (2009, 9, 1, 0.04951, "constant", 1.0),
        (2010, 3, 1, 0.04951, "constant", 1.0),
        (2010, 7, 31, 0.04951, "constant", 2.0),
        (2010, 8, 1, 3.0, "day", 3.0),
        (2010, 8, 2, 2.0, "year_first", 3.0),
        (2013, 12, 31, 4.0, "book_last", 3.0),
        (2020, 8, 1, 4.0, "book_last", 4.0),
    ]
    days = create_local_df(
        spark, [row[:3] for row in expected * 2], "year int, month int, day int"
    )
    assert_rows(daily_prices(days, table(spark, "price_book", prices)), expected)


@pytest.mark.parametrize(
    ("zone", "day"), [("UTC", date(2011, 12, 31)), ("Europe/Oslo", date(2012, 1, 1))]
)
def test_block_date_respects_time_zone_at_year_boundary(spark, worked_dir, zone, day):
    assert (
        build_block_calendar(read_ledger(spark, worked_dir).blocks, zone)
        .filter("block_id = 5")
        .first()
        .tx_date
        == day
    )


@pytest.mark.parametrize(("n", "last"), [(None, 3), (0, 0), (5, 5), (99, 8)])
def test_ledger_prefix(spark, worked_dir, n, last):
    ledger = read_ledger(spark, worked_dir)
    all_legs = legs.union_legs(ledger.tx_inputs, ledger.tx_outputs)
    assert_rows(
        legs.ledger_prefix(ledger.tx_overview, all_legs, n),
        all_legs.filter(f"tx_id <= {last}"),
    )


def test_valid_ledger_passes_audits_despite_duplicate_rows(spark):
    tables = make_ledger_tables(
        AUGUST_2015, [(1, 1, [], [(None, 5)]), (2, 1, [(None, 5)], [(8, 5)])]
    )
    ledger = as_ledger(
        spark,
        {
            **tables,
            "tx_inputs": tables["tx_inputs"] * 2,
            "tx_outputs": tables["tx_outputs"] * 2,
        },
    )
    assert audits.audit_counts(ledger).isEmpty()
    assert audits.audit_spends(ledger.tx_inputs, ledger.tx_outputs).isEmpty()
