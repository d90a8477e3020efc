import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coinshoal.functions.literals import create_local_df
from coinshoal.operators import fit_reports, kmeans, market
from coinshoal.operators.kernels import optimal_kmeans_1d
from coinshoal.operators.quick_fit import fit_from_histogram
from tests import brute_force
from tests.comparing import assert_rows, rows


@pytest.fixture
def values(spark):
    def make_value_counts(usd_by_year: dict[int, list[float]]) -> kmeans.ValueCounts:
        amounts = [
            (year, float(usd))
            for year, year_amounts in usd_by_year.items()
            for usd in year_amounts
        ]
        return kmeans.value_counts(
            create_local_df(spark, amounts, "year int, usd double")
        )

    return make_value_counts


def test_fit_assigns_ties_to_lower_centroid_and_includes_zeros(values):
    (fit,) = kmeans.fit_classes(
        values({2011: [0, 0, 2, 6, 10, 12, 100]}), {2011: [10, 2]}
    )
    assert fit.steps == ((2, 10), (2, pytest.approx(122 / 3)), (5, 100), (5, 100))
    assert fit.sizes == ((4, 3), (6, 1), (6, 1)) and fit.converged


def test_empty_cluster_keeps_its_centroid_and_is_reported(values):
    counts = values({2011: [1, 2, 10, 12, 12, 12, 12, 20]})
    fits = kmeans.fit_classes(counts, {2011: [1, 2, 20]})
    assert fits[0].steps[1:] == ((1, 6, 13.6), (1.5, 6, 13))
    scored = kmeans.score_fits(counts, fits)
    assert_rows(
        market.period_summary(scored), [(2011, 81.0, [3.0, 0.0, 78.0], [2, 0, 6])]
    )
    assert_rows(
        market.class_profile(scored).select("class_name", "tx_pct"),
        [("Minnow", 25.0), ("Tuna", 75.0)],
    )


def test_fit_works_with_ansi_mode_and_aqe_disabled(values, settings):
    with settings(
        {"spark.sql.ansi.enabled": "false", "spark.sql.adaptive.enabled": "false"}
    ):
        counts = values({2011: [0, 1, 9], 2012: [4]})
        classified_df = kmeans.ClassModel.of(kmeans.fit_classes(counts)).assign(
            counts.frame
        )
        assert_rows(
            classified_df.select("usd", "centroid"),
            [(0.0, 0.5), (1.0, 0.5), (9.0, 9.0), (4.0, 4.0)],
        )


def test_initial_centroids_ignore_zeros_and_duplicates(values):
    initial_fits = kmeans.init_quantile_centroids(
        values({1: [0, 0], 2: [0, -4, 7, 7], 3: [0, *range(1, 21), 20, 20]})
    )
    assert {fit.year: fit.centroids for fit in initial_fits} == {
        1: (0,),
        2: (-4, 7),
        3: (2, 6, 10, 14, 18),
    }


def test_yearly_fits_match_reference_lloyd_and_stop_independently(values):
    rng = random.Random(3)
    usd_by_year = {
        2016: [rng.lognormvariate(3, 1) for _ in range(300)],
        2017: [rng.expovariate(1e-6) for _ in range(3_000)],
    }
    fit_2016, fit_2017 = kmeans.fit_classes(
        values(usd_by_year), {2017: [1, 2, 3, 4, 5]}
    )
    for fit in (fit_2016, fit_2017):
        assert np.allclose(
            fit.steps,
            brute_force.lloyd(usd_by_year[fit.year], fit.steps[0]),
            rtol=1e-12,
        )
    assert (
        fit_2016.converged
        and fit_2016.n_updates < fit_2017.n_updates == 34
        and not fit_2017.converged
    )


def test_fit_with_ties_is_deterministic_across_partition_counts(values, monkeypatch):
    counts = values({2013: [coins * 13.51 for coins in range(1, 401)]})
    fits = []
    for n_partitions in (1, 3, 16):
        monkeypatch.setattr(kmeans, "task_count", lambda *_, count=n_partitions: count)
        fits.append(
            kmeans.run_fits(counts, kmeans.init_quantile_centroids(counts, [5, 8]))
        )
    assert fits[0] == fits[1] == fits[2]


def test_handles_years_with_zero_variance_or_zero_total(values):
    counts = values({1: [0.1] * 3, 2: [-0.3, 0.1, 0.2]})
    assert_rows(
        fit_reports.sweep_class_counts(counts, [3]),
        [(1, 3, 1, 1, None), (2, 3, 3, 1, 0.0)],
    )
    profile_df = market.class_profile(
        kmeans.score_fits(counts, kmeans.fit_classes(counts))
    )
    assert_rows(
        profile_df.select("year", "usd_pct"),
        [(1, 100.0), (2, None), (2, None), (2, None)],
    )


def test_seed_sampling_is_uniform_and_deterministic(values):
    amounts = [0, -5, *range(1, 9), *[1e9] * 20]
    sample = rows(
        kmeans.sample_seeds(values(dict.fromkeys(range(300), amounts)), seed=1)
    )
    reordered = values(dict.fromkeys(reversed(range(300)), amounts[::-1]))
    assert (
        rows(kmeans.sample_seeds(reordered, seed=1))
        == sample
        != rows(kmeans.sample_seeds(reordered, seed=2))
    )
    sample_counts = Counter(usd for _, _, usd, _ in sample)
    assert sample_counts.keys() == set(amounts) - {0} and all(
        115 < count < 185 for count in sample_counts.values()
    )


def test_histogram_fit_stays_within_error_bound_on_edge_cases(values):
    usd_by_year = {
        1: [0, 0],
        2: [0, 0, 0, 5, -3],
        3: [1e9 + step for step in range(0, 2_000, 7)],
        4: [*range(200), 1e12],
        5: [
            centre * (1 + step / 1e4)
            for centre in (1, 1e2, 1e4, 1e6, 1e8)
            for step in range(30)
        ],
        6: [1e6 + step / 1e3 for step in range(50)] + [1.001e6],
        7: [1e9, 1e9 + 1, 1e9 + 3],
    }
    counts = values(usd_by_year)
    histogram_fits = fit_from_histogram(counts)
    assert not any(fit.n_updates for fit in histogram_fits)
    approx_centroids, full_centroids = (
        kmeans.ClassModel.of(fits).centroids
        for fits in (histogram_fits, kmeans.fit_classes(counts))
    )
    for year, amounts in usd_by_year.items():
        assert len(approx_centroids[year]) == len(full_centroids[year])
        assert brute_force.squared_error(
            amounts, approx_centroids[year]
        ) <= 1.1 * brute_force.squared_error(amounts, full_centroids[year])


@given(
    st.dictionaries(st.integers(-50, 50), st.integers(1, 5), min_size=3, max_size=8),
    st.integers(1, 3),
)
def test_optimal_kmeans_1d_minimizes_squared_error(counts, k):
    sorted_values = sorted(counts)
    points = list(Counter(counts).elements())
    means, error = optimal_kmeans_1d(
        np.array(sorted_values, float),
        np.array([counts[value] for value in sorted_values], float),
        k,
    )

    def compute_split_error(split_points: tuple[int, ...]) -> float:
        bounds = itertools.pairwise([-99, *split_points, 99])
        clusters = [
            [point for point in points if low <= point < high] for low, high in bounds
        ]
        return sum(np.var(cluster) * len(cluster) for cluster in clusters)

    assert error == pytest.approx(
        min(map(compute_split_error, itertools.combinations(sorted_values[1:], k - 1))),
        abs=1e-6,
    )
    assert error == pytest.approx(brute_force.squared_error(points, means), abs=1e-6)


def test_compare_classes_reports_percent_change_ratio_and_point_difference(spark):
    profile_df = create_local_df(
        spark,
        [
            (2011, "Minnow", 120.0, 2_000, 99.5, 240_000.0, 38.5),
            (2017, "Minnow", 630.0, 36_000, 99.0, 22_680_000.0, 32.5),
            (2011, "Salmon", 1e-9, 1, 0.5, 1e-9, None),
            (2017, "Salmon", 5.0, 2, 0.75, 10.0, 1.0),
            (2017, "Tuna", 9.0, 1, 0.25, 9.0, 1.0),
        ],
        "year int, class_name string, centroid double, n_tx bigint, tx_pct double, total_usd double, usd_pct double",
    )
    expected = [
        ("Minnow", 425.0, 1_800.0, -0.5, 9_450.0, -6.0),
        ("Salmon", None, 200.0, 0.25, None, None),
    ]
    assert_rows(market.compare_classes(profile_df, 2011, 2017), expected)
    assert market.compare_classes(profile_df, 2011, 2012).isEmpty()
