"""Look up the USD price per coin for each day in the ledger."""

from pyspark.sql import DataFrame

from coinshoal.functions.dates import DATE_PARTS, date_parts
from coinshoal.functions.sql_text import aliased_exprs

# gated_price uses the price book only for August to December of each year from 2010 onwards. All other
# days default to the earliest known market price, in USD per coin.
FIRST_QUOTED_YEAR = 2010
FIRST_QUOTED_MONTH = 8
EARLIEST_PRICE = 0.04951


def price_calendar(price_book: DataFrame) -> DataFrame:
    """Add year, month and day columns to the price book, directly after ``price_date``."""
    market_cols = [name for name in price_book.columns if name != "price_date"]
    return price_book.select("price_date", *date_parts("price_date"), *market_cols)


def daily_prices(dated_df: DataFrame, price_book: DataFrame) -> DataFrame:
    """Return ``gated_price`` and ``asof_price`` for each distinct year, month and day in ``dated_df``.

    A quote is a day's non-null adjusted close. For eligible dates (August to December, from 2010 onwards),
    ``gated_price`` coalesces the day's quote, the year's earliest quote and the price book's latest
    quote, and ``price_rule`` records which was used. ``asof_price`` is the latest quote on or before
    the day. Both fall back to ``EARLIEST_PRICE``.

    The result has one row per calendar day regardless of ledger size, so it is safe to broadcast.
    """
    quotes = price_book.filter("adj_close IS NOT NULL").select(
        *date_parts("price_date"), "adj_close"
    )
    year_end_quotes = quotes.groupBy("year").agg(
        *aliased_exprs(price="max_by(adj_close, month * 100 + day)")
    )
    closing_prices = year_end_quotes.selectExpr(
        "sort_array(collect_list(struct(year, price)), false)"
    ).scalar()

    days = dated_df.selectExpr(*DATE_PARTS, "true AS wanted").unionByName(
        quotes, allowMissingColumns=True
    )
    days = days.groupBy(*DATE_PARTS).agg(
        *aliased_exprs(wanted="max(wanted)", quote="max(adj_close)")
    )
    year_window_sql = (
        "PARTITION BY year ORDER BY month, day ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    days = days.selectExpr(
        "*",
        f"year >= {FIRST_QUOTED_YEAR} AND month >= {FIRST_QUOTED_MONTH} AS in_gate",
        f"first(quote) IGNORE NULLS OVER ({year_window_sql} UNBOUNDED FOLLOWING) AS year_first",
        f"last(quote) IGNORE NULLS OVER ({year_window_sql} CURRENT ROW) AS year_latest",
    )
    latest_close = "get(closings, 0).price"
    prior_year_close = "get(filter(closings, closing -> closing.year < year), 0).price"
    return (
        days.filter("wanted")
        .withColumn("closings", closing_prices)
        .selectExpr(
            *DATE_PARTS,
            f"coalesce(if(in_gate, coalesce(quote, year_first, {latest_close}), NULL), {EARLIEST_PRICE}D) AS gated_price",
            f"""CASE
                WHEN NOT in_gate OR {latest_close} IS NULL THEN 'constant'
                WHEN quote IS NOT NULL THEN 'day'
                WHEN year_first IS NOT NULL THEN 'year_first'
                ELSE 'book_last'
            END AS price_rule""",
            f"coalesce(year_latest, {prior_year_close}, {EARLIEST_PRICE}D) AS asof_price",
        )
    )


def year_end_prices(dated_df: DataFrame, price_book: DataFrame) -> DataFrame:
    """Return each year's ``year_price``: the as-of price on that year's last date in ``dated_df``."""
    last_days = (
        dated_df.groupBy("year")
        .agg(*aliased_exprs(last="max(struct(month, day))"))
        .select("year", "last.*")
    )
    return daily_prices(last_days, price_book).selectExpr(
        "year", "asof_price AS year_price"
    )
