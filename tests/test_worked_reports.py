"""Test reports on the worked example and published figures against hand-calculated values."""

import math
from datetime import date

import pytest

from coinshoal.functions.centroids import CLASS_NAMES
from coinshoal.functions.literals import create_local_df
from coinshoal.operators import (
    communities,
    fit_reports,
    kmeans,
    market,
    sketches,
    users,
    wealth,
)
from tests.comparing import assert_rows
from tests.ledgers import SATOSHIS_PER_COIN


def sat(coins: float) -> int:
    return round(coins * SATOSHIS_PER_COIN)


def of(rows: list, **filters: object) -> list:
    return [
        row
        for row in rows
        if all(row[column] == value for column, value in filters.items())
    ]


@pytest.mark.plan("paid_value_and_fee", "worked_dir")
def test_paid_value_and_fee(result):
    coins_by_tx = {
        2: (50, 29.5, 20, 0.5),
        3: (40, 0, 40, 0),
        4: (12, 2, 10, 0),
        5: (0.9, 0, 0.9, 0),
        6: (10, 10, 0, 0),
    }
    coins_by_tx |= {7: (7.5, 7, 0, 0.5), 8: (1, 0, 1, 0)}
    assert_rows(
        result, [(tx_id, *map(sat, amounts)) for tx_id, amounts in coins_by_tx.items()]
    )


@pytest.mark.plan("net_value", "worked_dir")
def test_net_value(result):
    assert_rows(
        of(result, tx_id=4) + of(result, tx_id=7),
        [(4, 14, "15", sat(10), sat(8)), (7, 17, "", sat(0.5), sat(-6.5))],
    )
    assert not isinstance(result[0].pairwise_net_sat, float)


@pytest.mark.plan("non_change_legs", "worked_dir")
def test_non_change_legs(result):
    actual = of(result, tx_id=2) + of(result, tx_id=4) + of(result, tx_id=6)
    assert_rows(
        actual,
        [
            (2, "out", 0, 11, sat(20)),
            (4, "in", 2, 14, sat(5)),
            (4, "out", 1, 15, sat(10)),
        ],
    )


@pytest.mark.plan("transaction_legs", "worked_dir")
def test_transaction_legs(result):
    assert sorted(row.tx_id for row in result) == [2, 3, 4, 5, 6, 7]
    assert_rows(
        of(result, tx_id=2),
        [
            (
                2,
                2,
                2010,
                8,
                15,
                [(0, 10, sat(50))],
                [(0, 11, sat(20)), (1, 10, sat(29.5))],
            )
        ],
    )


@pytest.mark.plan("valuation_gap", "worked_dir")
def test_valuation_gap(result):
    expected = [
        (2010, 8, 1, 0, 0, 0, 1.25, 1.28125),
        (2011, 3, 1, 0, 0, 1, 1.9804, 30.0),
        (2011, 9, 1, 1, 0, 1, 2.0, 80.0),
        (2011, 12, 2, 1, 2, 0, -27.0, 6.3),
        (2012, 10, 1, 1, 0, 1, 130.0, 0.0),
    ]
    assert_rows(result, expected)


@pytest.mark.plan("coin_holding_times", "worked_dir")
def test_coin_holding_times(result):
    # Each transaction spends from the previous one. Transaction 7 predates 6, so its coin ages are clamped to 0.
    expected = [
        (2010, 8, 1, 1, 589, 50.0 * 589),
        (2011, 3, 2, 0, 207, 40.0 * 207),
        (2011, 9, 3, 0, 176, 12.0 * 176),
        (2011, 12, 4, 0, 0, 0.9 * 120),
        (2012, 10, 1, 0, 275, 10.0 * 275),
    ]
    assert_rows(result, expected)


@pytest.mark.plan("user_statements", "worked_dir")
def test_user_statements(result):
    expected = [
        (11, 2, date(2010, 8, 15), 0, sat(20), sat(20), 10, 1.25),
        (11, 3, date(2011, 3, 10), sat(40), 0, sat(-20), 13, -30.0),
        (11, 7, date(2011, 12, 31), sat(7.5), sat(7), sat(-20.5), None, -2.25),
        (19, 8, None, 0, sat(1), sat(1), 18, None),
    ]
    assert_rows(of(result, user_id=11) + of(result, user_id=19), expected)


@pytest.mark.plan("unspent_outputs", "worked_dir")
def test_unspent_outputs(result):
    expected = [
        (4, 1, 15, sat(10), False, date(2011, 9, 2), 395, 80.0, 45.0),
        (5, 1, 16, sat(0.5), False, date(2011, 12, 31), 275, 2.25, 2.25),
        (8, 0, 19, sat(1), False, None, None, None, 4.5),
    ]
    assert_rows(result, expected)


def test_high_value_senders_and_outliers(spark):
    # Five classes, of which only the one around $1,000 has a single member.
    payments = [
        (1, 1.0),
        (1, 1.0),
        (2, 10.0),
        (2, 10.0),
        (3, 1e2),
        (3, 1e2),
        (4, 1e3),
        (6, 1e4),
        (5, 1e4),
        (6, 1e4),
        (None, 1e4),
    ]
    transactions_df = create_local_df(
        spark,
        [(tx_id, 2011, *row) for tx_id, row in enumerate(payments)],
        "tx_id long, year int, in_addr long, usd double",
    )
    value_counts_df = kmeans.value_counts(transactions_df)
    fits = kmeans.fit_classes(value_counts_df)
    classified_df = kmeans.ClassModel.of(fits).assign(transactions_df)
    assert_rows(
        market.interesting_addresses(classified_df),
        [(2011, 6, 2, 2e4, 1e4, 1), (2011, 5, 1, 1e4, 1e4, 2)],
    )
    assert_rows(
        market.outlier_transactions(
            classified_df, kmeans.score_fits(value_counts_df, fits)
        ),
        [(6, 2011, 4, 1e3, 3, 1e3, 1)],
    )


def test_centroid_shift_summary_and_early_stopping(spark):
    # The centroids move from (2, 10) to (2, 122 / 3), then converge at (5, 100).
    value_counts_df = kmeans.value_counts(
        create_local_df(
            spark,
            [(1, usd) for usd in (0, 0, 2, 6, 10, 12, 100)],
            "year int, usd double",
        )
    )
    fits = kmeans.fit_classes(value_counts_df, {1: [2, 10]})
    shifts_df = fit_reports.compute_centroid_shifts(kmeans.trace_table(spark, fits))
    assert_rows(
        fit_reports.summarize_centroid_shifts(shifts_df, every=1),
        [(1, 1, 2, (150 + 100 * 178 / 122) / 2), (1, 2, 2, 0.0)],
    )
    assert_rows(
        fit_reports.evaluate_early_stopping(value_counts_df, fits, max_updates=0),
        [(1, 7, 3, 2, 90.0)],
    )


def test_concentration(spark):
    balances = [(1, 2010, 1), (2, 2010, 1), (3, 2010, 6), (4, 2010, -5), (3, 2011, 1)]
    balances_df = create_local_df(
        spark, balances, "user_id long, year int, balance_sat long"
    )
    # In 2010 the pairwise differences are 0, 5 and 5, so the Gini coefficient is 10 / (3 * 8).
    assert_rows(
        wealth.concentration(balances_df, [2010, 2011]),
        [(2010, 3, 8, 10 / 24, 0.75), (2011, 3, 3, 0.0, 1 / 3)],
    )


def test_influence_after_one_pagerank_iteration(spark):
    edges_df = create_local_df(
        spark,
        [(1, 2, 3), (1, 3, 1), (2, 3, 5), (3, 1, 0)],
        "src_user long, dst_user long, value_sat long",
    )
    owners_df = create_local_df(
        spark,
        [(user, user, 1) for user in (1, 2, 3)],
        "addr_id long, user_id long, n_addrs long",
    )
    # User 3 is a dangling node (zero outgoing value), so it contributes 1/9 to every user.
    contributions = {1: 1 / 9, 2: 1 / 9 + 1 / 4, 3: 1 / 9 + 1 / 12 + 1 / 3}
    assert_rows(
        users.compute_influence(edges_df, owners_df, n_passes=1),
        [
            (user, 0.05 + 0.85 * contribution)
            for user, contribution in contributions.items()
        ],
    )


def test_spam_like_and_rare_addresses(spark):
    usage_df = create_local_df(
        spark,
        [(1, 1, 16_001), (2, 1, 16_000), (3, 1, 5), (4, 1, 4)],
        "addr_id long, user_id long, n_tx long",
    )
    activity_df = users.address_activity(usage_df).select("addr_rank", "activity")
    assert_rows(
        activity_df, [(1, "spam_like"), (2, "usual"), (3, "usual"), (4, "rare")]
    )


def test_quantiles_stay_accurate_when_input_exceeds_sketch_size(spark):
    n_values = 30 * sketches.KLL_SIZE
    values_df = spark.range(n_values, numPartitions=3).selectExpr(
        "2017 AS year", f"double(id * 7919 % {n_values}) AS usd"
    )
    estimates = sorted(
        row.usd
        for row in sketches.value_quantiles(values_df, (100, 500, 999)).collect()
    )
    assert estimates == pytest.approx(
        [0.1 * n_values, 0.5 * n_values, 0.999 * n_values], abs=2e-4 * n_values
    )


def test_community_spending(spark):
    payments = [
        (1, "Minnow", 4.0),
        (2, "Minnow", -1.0),
        (3, "Minnow", 0.0),
        (3, "Minnow", 4.0),
        (1, "Tuna", 9.0),
    ]
    payments += [(4, "Tuna", 7.0), (None, "Tuna", 8.0)]
    classified_df = create_local_df(
        spark,
        [(2011, *row) for row in payments],
        "year int, in_addr long, class_name string, usd double",
    )
    owners_df = create_local_df(
        spark, [(1, 1), (2, 1), (3, 3), (4, 4)], "addr_id long, user_id long"
    )
    members_df = create_local_df(
        spark,
        [(1, 1, 0), (3, 1, 0), (4, 1, 1)],
        "user_id long, component_id long, community int",
    )
    expected = [
        (1, 0, 2011, "Minnow", 4, 2, 7.0, 0.0, 4.0, 80.0),
        (1, 0, 2011, "Tuna", 1, 1, 9.0, 9.0, 9.0, 20.0),
        (1, 1, 2011, "Tuna", 1, 1, 7.0, 7.0, 7.0, 100.0),
    ]
    assert_rows(
        communities.summarize_community_spending(classified_df, owners_df, members_df),
        expected,
    )


def test_class_mix_and_price(spark):
    shares = [
        (1, "Minnow", 90.0, 50.0),
        (2, "Minnow", 80.0, 50.0),
        (3, "Minnow", 40.0, 50.0),
        (5, "Minnow", 1.0, 2.0),
    ]
    shares += [(2, "Tuna", 20.0, None), (3, "Tuna", 60.0, 50.0)]
    profile_df = create_local_df(
        spark, shares, "year int, class_name string, tx_pct double, usd_pct double"
    )
    prices_df = create_local_df(
        spark,
        [(1, 1.0), (2, 10.0), (3, 100.0), (5, 0.0)],
        "year int, year_price double",
    )
    correlation = -50 / math.sqrt(1_400 * 2)
    expected = [
        (*shares[0], 1.0, None, None, None, correlation, None),
        (*shares[1], 10.0, 1_000.0, -10.0, 0.0, correlation, None),
        (*shares[2], 100.0, 1_000.0, -40.0, 0.0, correlation, None),
        (*shares[3], 0.0, None, None, None, correlation, None),
        (*shares[4], 10.0, 1_000.0, None, None, None, None),
        (*shares[5], 100.0, 1_000.0, 40.0, None, None, None),
    ]
    assert_rows(market.class_mix_and_price(profile_df, prices_df), expected)


# Published figures for a real ledger: centroids, transaction counts and USD totals of the five classes, by year.
PUBLISHED_CLASSES = {
    2011: (
        (123.38, 23_010.53, 78_130.37, 322_925.69, 1_312_409.91),
        (1_836_659, 4_567, 640, 54, 142),
        (226_638_249.02, 105_123_467.85, 50_003_437.12, 17_437_987.51, 186_362_206.62),
    ),
    2017: (
        (629.1020998, 204_513.17, 770_110.31, 3_129_964.14, 8_718_726.09),
        (32_639_271, 107_315, 15_174, 1_156, 372),
        (198_575.996e6, 223_035.665e6, 118_693.088e6, 36_543.968e6, 31_580.212e6),
    ),
}
# Changes from 2011 to 2017, published alongside the figures above.
PUBLISHED_CHANGES = {
    "centroid_pct_change": (409.8899, 788.7808, 885.6734, 869.2521, 564.3295),
    "n_tx_ratio_pct": (1_777.1002, 2_349.7920, 2_370.9375, 2_140.7407, 261.9718),
    "tx_point_diff": (-0.0852, 0.0796, 0.0116, 0.0006, -0.0066),
    "total_usd_ratio_pct": (
        87_618.0422,
        212_165.4372,
        237_369.8590,
        209_565.2892,
        16_945.6100,
    ),
    "usd_point_diff": (-6.0667, 18.7052, 10.9688, 3.0283, -26.6356),
}


def test_compare_classes_reproduces_published_changes(spark):
    classes = [
        (year, *row)
        for year, columns in PUBLISHED_CLASSES.items()
        for row in zip(range(5), CLASS_NAMES, *columns)
    ]
    scored_df = create_local_df(
        spark,
        classes,
        "year int, cluster_id int, class_name string, centroid double, n_tx long, total_usd double",
    )
    changes = {
        row.class_name: row
        for row in market.compare_classes(
            market.class_profile(scored_df), 2011, 2017
        ).collect()
    }
    for measure, published in PUBLISHED_CHANGES.items():
        assert [changes[name][measure] for name in CLASS_NAMES] == pytest.approx(
            published, rel=1e-6, abs=1e-4
        )


def test_compare_totals_reproduces_published_ratios(spark):
    def create_equal_value_transactions(year: int, year_end_price: float):
        _, tx_counts, usd_totals = PUBLISHED_CLASSES[year]
        return spark.range(sum(tx_counts)).selectExpr(
            f"{year} AS year",
            "12 AS month",
            "if(id = 0, 31, 30) AS day",
            f"{sum(usd_totals) / sum(tx_counts)}D AS usd",
            f"if(id = 0, {year_end_price}D, 1D) AS price",
        )

    transactions_df = create_equal_value_transactions(2011, 4.72).union(
        create_equal_value_transactions(2017, 13_850.40)
    )
    ratios = {
        row.measure_name: row.ratio_pct
        for row in market.compare_totals(transactions_df, 2011, 2017).collect()
    }
    assert ratios == pytest.approx(
        {"transactions": 1_778.6203, "total_usd": 103_904.5315, "price": 293_440.6780},
        rel=1e-7,
    )
