"""Approximate spending classes from a histogram, usually in a single pass over the values."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql.functions import broadcast, expr

from coinshoal.functions.literals import create_local_df
from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.operators.kernels import optimal_kmeans_1d
from coinshoal.operators.kmeans import N_CLASSES, Fit, ValueCounts

# Log-scale bins each widen by about 1.6%, so a year has a few thousand bins regardless of data volume.
BINS_PER_LOG_UNIT = 64
MAX_ERROR_RATIO = 1.1

# Each refinement pass splits this many of a year's highest-error bins into _PARTS_PER_BIN sub-bins each.
_N_BINS_TO_REFINE = 32
_PARTS_PER_BIN = 16


def fit_from_histogram(values: ValueCounts) -> list[Fit]:
    """Fit centroids with squared error within a factor of ``MAX_ERROR_RATIO`` of the optimum, and so of the full fit.

    Each year's ``value_counts`` are reduced to a histogram, which is clustered optimally. Given the
    between-bin error B of that clustering and the within-bin error W, the centroids have an error of at
    most B + W, and (sqrt(B) - sqrt(W))^2 is a lower bound for any set of centroids. If these bounds do
    not guarantee the ratio, the bins with the largest within-bin error are split until they do.
    """
    fits = []
    split_points = defaultdict(set)
    pending_years = list(values.years)
    while pending_years:
        histogram = _build_histogram(values.only(pending_years), split_points)
        pending_years = []
        for year, bins in histogram.sort_values("low").groupby("year"):
            if centroids := _centroids_within_error_bound(bins):
                fits.append(Fit.starting_at(int(year), centroids))
                continue
            pending_years.append(int(year))
            for bin_row in (
                bins[bins["low"] < bins["high"]]
                .nlargest(_N_BINS_TO_REFINE, "hidden")
                .itertuples()
            ):
                split_points[year, bin_row.bin_no].update(
                    np.linspace(bin_row.low, bin_row.high, _PARTS_PER_BIN + 1)[1:]
                )
    return sorted(fits, key=lambda fit: fit.year)


def _build_histogram(
    values: ValueCounts, split_points: dict[tuple[int, int], set[float]]
) -> pd.DataFrame:
    """Build each year's log-scale bins, subdivided at ``split_points``, with an upper bound on each bin's error."""
    rows = ((*key, sorted(points)) for key, points in split_points.items())
    splits_df = create_local_df(
        values.frame.sparkSession, rows, "year int, bin_no int, cuts array<double>"
    )
    binned = values.frame.selectExpr(
        "*", f"int(signum(usd) * ceil(log1p(abs(usd)) * {BINS_PER_LOG_UNIT})) AS bin_no"
    )
    grouped = binned.join(broadcast(splits_df), ["year", "bin_no"], "left").groupBy(
        "year", "bin_no", expr("array_size(filter(cuts, cut -> cut <= usd)) AS part")
    )
    bins = grouped.agg(
        *aliased_exprs(
            size="sum(n_tx)",
            mean="sum(usd * n_tx) / sum(n_tx)",
            low="min(usd)",
            high="max(usd)",
        )
    )
    # The Bhatia-Davis inequality bounds the variance within a bin using its mean, minimum and maximum.
    return bins.selectExpr(
        "*", "greatest(size * (high - mean) * (mean - low), 0) AS hidden"
    ).toPandas()


def _centroids_within_error_bound(bins: pd.DataFrame) -> list[float] | None:
    n_centroids = min(N_CLASSES, max(int((bins["bin_no"] != 0).sum()), 1))
    centroids, between_bin_error = optimal_kmeans_1d(
        bins["mean"].to_numpy(), bins["size"].to_numpy(float), n_centroids
    )
    within_bin_error = bins["hidden"].sum()
    lower_bound = (
        max(math.sqrt(between_bin_error) - math.sqrt(within_bin_error), 0.0) ** 2
    )
    has_enough_bins = n_centroids == N_CLASSES or (bins["low"] == bins["high"]).all()
    return (
        centroids
        if has_enough_bins
        and between_bin_error + within_bin_error <= MAX_ERROR_RATIO * lower_bound
        else None
    )
