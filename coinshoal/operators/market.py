"""Market reports over condensed and classified transactions.

Reports that need only counts and sums take ``value_counts``; those that include addresses take transactions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    covar_pop,
    expr,
    inline,
    lit,
    log,
    max_by,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
    zip_with,
)

from coinshoal.functions.amounts import USD_DECIMALS, percent, sum_where
from coinshoal.functions.centroids import BIG_FISH, class_name
from coinshoal.functions.dates import date_from_parts
from coinshoal.operators.kmeans import ClassModel, ValueCounts
from coinshoal.operators.ranking import with_rank, with_running_total
from coinshoal.sources.scratch import materialize

# Lower bounds, in USD, of all value bands except the first.
USD_BANDS = (1, 10, 100, 1_000, 10_000, 100_000)
NO_CLASS = "none"
RARE_CLASS_ONE_IN = 10_000


def class_profile(scored: DataFrame) -> DataFrame:
    """Return each non-empty class from ``score_fits`` with its share of the year's transactions and USD volume."""
    year_window = Window.partitionBy("year")
    return scored.filter(col("n_tx") > 0).select(
        "year",
        "cluster_id",
        "class_name",
        "centroid",
        "n_tx",
        percent(col("n_tx"), F.sum("n_tx").over(year_window)).alias("tx_pct"),
        "total_usd",
        percent(col("total_usd"), F.sum("total_usd").over(year_window)).alias(
            "usd_pct"
        ),
    )


def period_summary(scored: DataFrame) -> DataFrame:
    """Summarise ``score_fits`` by year: total USD volume, plus each class's volume and transaction count."""
    classes = sort_array(collect_list(struct("cluster_id", "total_usd", "n_tx")))
    return scored.groupBy("year").agg(
        F.sum("total_usd").alias("total_usd"),
        classes["total_usd"].alias("class_usd"),
        classes["n_tx"].alias("class_counts"),
    )


def compare_classes(profile: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Compare each class in ``class_profile`` between two years.

    Centroids are compared as a percentage change, counts and USD volume as a percentage of the first
    year's, and shares in percentage points.
    """
    a = profile.filter(col("year") == year_a).alias("a")
    b = profile.filter(col("year") == year_b).alias("b")
    return a.join(b, "class_name").select(
        "class_name",
        percent(col("b.centroid") - col("a.centroid"), col("a.centroid")).alias(
            "centroid_pct_change"
        ),
        percent(col("b.n_tx"), col("a.n_tx")).alias("n_tx_ratio_pct"),
        (col("b.tx_pct") - col("a.tx_pct")).alias("tx_point_diff"),
        percent(col("b.total_usd"), col("a.total_usd")).alias("total_usd_ratio_pct"),
        (col("b.usd_pct") - col("a.usd_pct")).alias("usd_point_diff"),
    )


def compare_totals(transactions: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Compare two years by transaction count, USD volume and the price on the last day with a transaction."""
    measures = {
        "transactions": F.count("*").cast("double"),
        "total_usd": F.sum("usd"),
        "price": max_by("price", date_from_parts()),
    }
    by_year = transactions.filter(col("year").isin(year_a, year_b)).groupBy("year")
    by_year = by_year.agg(*(measure.alias(name) for name, measure in measures.items()))
    measure_structs = [
        struct(
            lit(name).alias("measure_name"),
            F.max(when(col("year") == year_a, col(name))).alias("value_a"),
            F.max(when(col("year") == year_b, col(name))).alias("value_b"),
        )
        for name in measures
    ]
    comparison = by_year.agg(array(*measure_structs).alias("rows")).select(
        inline("rows")
    )
    return comparison.withColumn("ratio_pct", percent(col("value_b"), col("value_a")))


def class_mix_and_price(profile: DataFrame, year_prices: DataFrame) -> DataFrame:
    """Join ``class_profile`` shares to each ``year_price``, adding year-over-year changes and correlations.

    Each class's shares are correlated with the log price, using positive prices only. The correlation
    is null unless there are at least three years and neither series is constant.
    """
    price_ratio = expr("try_divide(100 * year_price, price_before) AS price_ratio_pct")
    prior_prices = year_prices.selectExpr(
        "year + 1 AS year", "year_price AS price_before"
    )
    with_prices = profile.join(
        year_prices.join(prior_prices, "year", "left").select(
            "year", "year_price", price_ratio
        ),
        "year",
    )
    # Each window partition is small, as a class has one row per year.
    class_window = Window.partitionBy("class_name")

    def compute_yoy_change(share_col: str) -> Column:
        return col(share_col) - F.max(share_col).over(
            class_window.orderBy("year").rangeBetween(-1, -1)
        )

    def compute_price_correlation(share_col: str) -> Column:
        is_valid = col(share_col).isNotNull() & (col("year_price") > 0)
        x = when(is_valid, col(share_col))
        y = when(is_valid, log("year_price"))
        x_varies, y_varies = (
            size(collect_set(F.round(series, 6)).over(class_window)) > 1
            for series in (x, y)
        )
        stddev_product = stddev_pop(x).over(class_window) * stddev_pop(y).over(
            class_window
        )
        return when(
            (F.count(x).over(class_window) >= 3) & x_varies & y_varies,
            covar_pop(x, y).over(class_window) / stddev_product,
        )

    return with_prices.select(
        *("year", "class_name", "tx_pct", "usd_pct", "year_price", "price_ratio_pct"),
        compute_yoy_change("tx_pct").alias("tx_point_diff"),
        compute_yoy_change("usd_pct").alias("usd_point_diff"),
        compute_price_correlation("tx_pct").alias("tx_price_corr"),
        compute_price_correlation("usd_pct").alias("usd_price_corr"),
    )


def class_drift(values: ValueCounts, model: ClassModel) -> DataFrame:
    """Aggregate transactions by their class under the previous year's model and under their own year's."""
    classified = model.assign(
        model.assign(values.frame), years_back=1, prefix="prior_"
    ).dropna(subset=["prior_class_name"])
    class_cols = [
        col("prior_class_name").alias("prior_class"),
        col("class_name").alias("own_class"),
    ]
    return classified.groupBy("year", *class_cols).agg(
        F.sum("n_tx").alias("n_tx"),
        F.round(F.sum(col("usd") * col("n_tx")), USD_DECIMALS).alias("total_usd"),
    )


def interesting_addresses(
    classified: DataFrame, spending_class: str = BIG_FISH
) -> DataFrame:
    """Rank the primary sender addresses in a spending class by total USD sent within each year."""
    class_txs = classified.filter(
        (col("class_name") == spending_class) & col("in_addr").isNotNull()
    )
    senders = class_txs.groupBy("year", "in_addr").agg(
        F.count("*").alias("n_tx"),
        F.sum("usd").alias("total_usd"),
        F.max("usd").alias("max_usd"),
    )
    return with_rank(
        senders,
        ["year"],
        [F.round("total_usd", USD_DECIMALS).desc(), "in_addr"],
        "addr_rank",
    )


def with_rare_class_size(
    classified: DataFrame, scored: DataFrame, one_in: int = RARE_CLASS_ONE_IN
) -> DataFrame:
    """Add ``class_size`` for classes with a single transaction or at most ``1 / one_in`` of the year's total."""
    class_size = col("class_size")
    classes = scored.select(
        "year",
        "cluster_id",
        col("n_tx").alias("class_size"),
        F.sum("n_tx").over(Window.partitionBy("year")).alias("year_tx"),
    )
    # Safe to broadcast: there are only a few classes per year.
    rare_classes = broadcast(
        classes.filter(
            (class_size == 1) | (class_size * one_in <= col("year_tx"))
        ).drop("year_tx")
    )
    return classified.join(rare_classes, ["year", "cluster_id"], "left")


def outlier_transactions(
    classified: DataFrame, scored: DataFrame, one_in: int = RARE_CLASS_ONE_IN
) -> DataFrame:
    """Return the transactions in rare classes, as defined by ``with_rare_class_size``."""
    outliers = with_rare_class_size(classified, scored, one_in).filter(
        "class_size IS NOT NULL"
    )
    return outliers.select(
        "tx_id", "year", "in_addr", "usd", "cluster_id", "centroid", "class_size"
    )


def user_classes(classified: DataFrame, users: DataFrame) -> DataFrame:
    """Return the highest class in which each user was the primary sender, per year."""
    senders = classified.groupBy(col("in_addr").alias("addr_id"), "year").agg(
        F.max("cluster_id").alias("cluster_id")
    )
    with_users = senders.join(users.select("addr_id", "user_id"), "addr_id")
    highest_classes = with_users.groupBy("user_id", "year").agg(
        F.max("cluster_id").alias("cluster_id")
    )
    return highest_classes.withColumn("class_name", expr(class_name("cluster_id")))


def class_transitions(user_classes: DataFrame, years: Sequence[int]) -> DataFrame:
    """Count users by previous-year class and current class for each of ``years``."""
    current = user_classes.select(
        "user_id", "year", col("class_name").alias("to_class")
    )
    prior = user_classes.select(
        "user_id",
        (col("year") + 1).alias("year"),
        col("class_name").alias("from_class"),
    )
    transitions = (
        current.join(prior, ["user_id", "year"], "full")
        .fillna(NO_CLASS)
        .filter(col("year").isin(list(years)))
    )
    return transitions.groupBy("year", "from_class", "to_class").agg(
        F.count("*").alias("n_users")
    )


def value_distribution_shifts(transactions: DataFrame) -> DataFrame:
    """Compute each month's lower median value, transaction count per value band and distribution ``shift``.

    The shift is the total variation distance between the band shares of the month and the previous month.
    """
    month_keys = ["year", "month"]
    values = materialize(
        transactions.groupBy(*month_keys, "usd").agg(F.count("*").alias("n_equal"))
    )
    band = sum((col("usd") >= lower_bound).cast("int") for lower_bound in USD_BANDS)
    band_counts = [
        sum_where(col("band") == band_no, "n_equal")
        for band_no in range(len(USD_BANDS) + 1)
    ]
    by_month = values.withColumn("band", band).groupBy(month_keys)
    by_month = by_month.agg(
        F.sum("n_equal").alias("n_tx"), array(*band_counts).alias("band_counts")
    )

    # Safe to broadcast: there is only one row per calendar month.
    cumulative = with_running_total(
        values, month_keys, ["usd"], col("n_equal"), "n_up_to"
    ).join(broadcast(by_month), month_keys)
    upper_half = cumulative.filter(2 * col("n_up_to") >= col("n_tx"))
    medians = upper_half.groupBy(month_keys).agg(F.min("usd").alias("median_usd"))

    month_no = col("year") * 12 + col("month")
    shares = transform("band_counts", lambda count: count / col("n_tx"))
    prior_shares = by_month.select(
        (month_no + 1).alias("next_month_no"), shares.alias("shares_before")
    )
    abs_diffs = zip_with(
        shares, "shares_before", lambda current, prior: F.abs(current - prior)
    )
    shift = aggregate(abs_diffs, lit(0.0), lambda acc, x: acc + x) / 2
    return (
        by_month.join(medians, month_keys)
        .join(prior_shares, month_no == col("next_month_no"), "left")
        .select(*month_keys, "n_tx", "median_usd", "band_counts", shift.alias("shift"))
    )
