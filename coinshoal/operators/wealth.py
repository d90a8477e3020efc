"""Yearly balances, wealth concentration and coin holding times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    month,
    when,
)

from coinshoal.functions.amounts import SAT_PER_COIN, sum_where, to_wide_decimal
from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.operators.dating import deduplicate_with_dates
from coinshoal.operators.legs import is_input
from coinshoal.operators.ranking import top_per_group, with_running_total
from coinshoal.operators.skew import lookup
from coinshoal.sources.scratch import materialize


def address_flows(legs: DataFrame, dated_transactions: DataFrame) -> DataFrame:
    """Sum the amounts each address received and spent in each year it was active."""
    dated_legs = deduplicate_with_dates(
        legs.filter(col("addr_id").isNotNull()), dated_transactions, "year"
    )
    return dated_legs.groupBy("addr_id", "year").agg(
        sum_where(~is_input(), "value_sat").alias("received_sat"),
        sum_where(is_input(), "value_sat").alias("spent_sat"),
    )


def user_flows(address_flows: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate ``address_flows`` by user and year."""
    joined = address_flows.join(users.select("addr_id", "user_id"), "addr_id")
    return joined.groupBy("user_id", "year").agg(
        *(F.sum(name).alias(name) for name in ("received_sat", "spent_sat"))
    )


def with_balance(flows: DataFrame, holder_col: str) -> DataFrame:
    """Add the year-end ``balance_sat``. Expects at most one row per holder and year."""
    running_window = Window.partitionBy(holder_col).orderBy("year")
    return flows.withColumn(
        "balance_sat",
        F.sum(col("received_sat") - col("spent_sat")).over(running_window),
    )


def _positive_balance_intervals(balances: DataFrame, holder_col: str) -> DataFrame:
    """Return positive balances with their validity interval ``[since, until)``; a null ``until`` is open-ended."""
    until = lead("year").over(Window.partitionBy(holder_col).orderBy("year"))
    intervals = balances.select(
        holder_col, "balance_sat", col("year").alias("since"), until.alias("until")
    )
    return intervals.filter(col("balance_sat") > 0)


def _expand_to_year_ends(intervals: DataFrame, years: Sequence[int]) -> DataFrame:
    year = col("year")
    exploded = intervals.withColumn(
        "year", explode(lit(list(years)).cast("array<int>"))
    )
    return exploded.filter(
        (col("since") <= year) & (col("until").isNull() | (year < col("until")))
    )


def rich_list(address_balances: DataFrame, years: Sequence[int], n: int) -> DataFrame:
    """Return the top ``n`` positive year-end balances for each of ``years``, carrying inactive addresses forward."""
    order_by = [col("balance_sat").desc(), "addr_id"]
    intervals = _positive_balance_intervals(address_balances, "addr_id")
    # Only an interval's top n can reach any year's top n, so prune the rest before exploding by year.
    candidates = top_per_group(intervals, ["since", "until"], order_by, n, "place")
    ranked = top_per_group(
        _expand_to_year_ends(candidates, years), ["year"], order_by, n, "addr_rank"
    )
    return ranked.select("year", "addr_id", "addr_rank", "balance_sat")


def rich_list_owners(rich_list: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate a ``rich_list`` by year and user into the count, best rank and total balance of listed addresses."""
    owners = rich_list.join(users, "addr_id").groupBy("year", "user_id", "n_addrs")
    return owners.agg(
        *aliased_exprs(
            n_listed="count(*)",
            best_rank="min(addr_rank)",
            listed_sat="sum(balance_sat)",
        )
    )


def concentration(user_balances: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute the Gini coefficient and top 1% share of positive year-end balances for each of ``years``."""
    year_end_balances = _expand_to_year_ends(
        _positive_balance_intervals(user_balances, "user_id"), years
    )
    histogram = materialize(
        year_end_balances.groupBy("year", "balance_sat").agg(
            count("*").alias("n_equal")
        )
    )
    balance, n_equal, n_up_to, n = (
        col(name) for name in ("balance_sat", "n_equal", "n_up_to", "n_holders")
    )
    totals = histogram.groupBy("year").agg(
        F.sum(n_equal).alias("n_holders"), F.sum(balance * n_equal).alias("total_sat")
    )
    # The totals have one row per year, so they are safe to broadcast.
    cumulative = with_running_total(
        histogram, ["year"], ["balance_sat"], n_equal, "n_up_to"
    ).join(broadcast(totals), "year")

    # Mean of the Gini weight 2i - n - 1 over the ranks i of holders with the same balance.
    mean_weight = 2 * n_up_to - n_equal - n
    n_in_top = least(n_equal, greatest(n_up_to - (n - ceil(n / 100)), lit(0)))
    total = col("total_sat").cast("double")
    return cumulative.groupBy("year", "n_holders", "total_sat").agg(
        (
            F.sum(
                to_wide_decimal(mean_weight) * to_wide_decimal(balance * n_equal)
            ).cast("double")
            / (n * total)
        ).alias("gini"),
        (F.sum(balance * n_in_top) / total).alias("top_share"),
    )


def holding_times(tx_inputs: DataFrame, dated_transactions: DataFrame) -> DataFrame:
    """Summarize the age in days of the outputs spent each month. Negative ages are clamped to 0."""
    inputs = tx_inputs.select("tx_id", "seq", "prev_tx_id", "value_sat")
    creation_dates = dated_transactions.select(
        col("tx_id").alias("prev_tx_id"), col("tx_date").alias("made_on")
    )
    spends = lookup(
        deduplicate_with_dates(inputs, dated_transactions, "tx_date"),
        creation_dates,
        "prev_tx_id",
    )
    age_histogram = spends.groupBy(
        F.year("tx_date").alias("year"),
        month("tx_date").alias("month"),
        greatest(datediff("tx_date", "made_on"), lit(0)).alias("age"),
    ).agg(
        count("*").alias("n_spent"),
        F.sum(to_wide_decimal("value_sat")).alias("spent_sat"),
    )

    # A month has at most one row per day of the ledger's history, so these windows are small.
    month_window = Window.partitionBy("year", "month")
    at_or_above_median = 2 * F.sum("n_spent").over(
        month_window.orderBy("age")
    ) >= F.sum("n_spent").over(month_window)
    return (
        age_histogram.withColumn("past_middle", at_or_above_median)
        .groupBy("year", "month")
        .agg(
            F.sum("n_spent").alias("n_spent"),
            sum_where(col("age") > 365, "n_spent").alias("n_over_year"),
            F.min(when(col("past_middle"), col("age"))).alias("median_days"),
            (F.sum(col("age") * col("spent_sat")).cast("double") / SAT_PER_COIN).alias(
                "coin_days"
            ),
        )
    )
