"""Plans for market analysis by spending class, including yearly and monthly trends."""

from pyspark.sql import DataFrame, SparkSession

from coinshoal.jobs.classify import fit_models, load_model
from coinshoal.operators import market
from coinshoal.operators.condense import CORRECTED
from coinshoal.operators.kmeans import (
    ClassModel,
    ValueCounts,
    fit_classes,
    score_fits,
    value_counts,
)
from coinshoal.operators.pricing import year_end_prices
from coinshoal.operators.sketches import value_quantiles
from coinshoal.plans.steps import (
    address_owners,
    classified_senders,
    transaction_values,
    transactions,
)
from coinshoal.session import run_concurrently
from coinshoal.sources.scratch import materialize, scratch_path
from coinshoal.sources.store import get_distinct_years
from coinshoal.sources.tables import read_table


def _fit_and_score_classes(values: ValueCounts) -> DataFrame:
    return score_fits(values, fit_classes(values))


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each spending class's yearly size and spending, and its share of both totals."""
    return market.class_profile(
        _fit_and_score_classes(transaction_values(spark, data_dir))
    )


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per year with total spending and each class's spending and size."""
    return market.period_summary(
        _fit_and_score_classes(transaction_values(spark, data_dir))
    )


def compare_classes(
    spark: SparkSession, data_dir: str, year_a: int = 2011, year_b: int = 2017
) -> DataFrame:
    """Compare each spending class between two years."""
    values = value_counts(transactions(spark, data_dir, years=[year_a, year_b]))
    return market.compare_classes(
        market.class_profile(_fit_and_score_classes(values)), year_a, year_b
    )


def compare_totals(
    spark: SparkSession, data_dir: str, year_a: int = 2011, year_b: int = 2017
) -> DataFrame:
    """Compare transaction count, transaction value and coin price between two years."""
    return market.compare_totals(
        transactions(spark, data_dir, years=[year_a, year_b]), year_a, year_b
    )


def class_mix_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the spending class distribution varies with the coin price across all years."""
    dated_values = materialize(
        transactions(spark, data_dir).select("year", "month", "day", "usd")
    )
    year_prices = materialize(
        year_end_prices(dated_values, read_table(spark, data_dir, "price_book"))
    )
    return market.class_mix_and_price(
        market.class_profile(_fit_and_score_classes(value_counts(dated_values))),
        year_prices,
    )


def classify_with_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift by classifying each year's transactions with the stored prior-year and same-year models."""
    values = transaction_values(spark, data_dir)
    models_path = scratch_path(spark, "classes")
    fit_models(values, models_path)
    return market.class_drift(values, load_model(spark, models_path))


def interesting_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all addresses that send Big Fish transactions, ranked within each year."""
    return market.interesting_addresses(classified_senders(spark, data_dir))


def outlier_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier transactions that form singleton or near-singleton spending classes."""
    tx_values = materialize(
        transactions(spark, data_dir).select("tx_id", "year", "in_addr", "usd")
    )
    values = value_counts(tx_values)
    fits = fit_classes(values)
    return market.outlier_transactions(
        ClassModel.of(fits).assign(tx_values), score_fits(values, fits)
    )


def user_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year user transitions between spending classes, including entries and exits."""
    classified, owners = run_concurrently(
        spark,
        lambda: classified_senders(spark, data_dir),
        lambda: address_owners(spark, data_dir),
    )
    return market.class_transitions(
        market.user_classes(classified, owners), get_distinct_years(classified)
    )


def monthly_habit_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the month-over-month shift in the distribution of corrected transaction values."""
    return market.value_distribution_shifts(transactions(spark, data_dir, CORRECTED))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each year's corrected transaction values."""
    return value_quantiles(
        transactions(spark, data_dir, CORRECTED),
        per_milles=(100, 250, 500, 750, 900, 990, 999),
    )
