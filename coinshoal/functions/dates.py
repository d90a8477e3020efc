"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, expr, lit

from coinshoal.functions.sql_text import aliased_exprs

SECONDS_PER_DAY = 86_400
DATE_PARTS = ("year", "month", "day")


def to_utc_time(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 SECOND * `{epoch_seconds}`"
    )


def to_local_date(epoch_seconds: str, zone: str = "UTC") -> Column:
    """Convert epoch seconds to a date in the given time zone."""
    if zone == "UTC":
        return expr(
            f"date_from_unix_date(int(floor(`{epoch_seconds}` / {SECONDS_PER_DAY})))"
        )
    return convert_timezone(lit("UTC"), lit(zone), to_utc_time(epoch_seconds)).cast(
        "date"
    )


def date_parts(date_col: str) -> list[Column]:
    """Extract ``year``, ``month`` and ``day`` columns from a date column."""
    return aliased_exprs(**{part: f"{part}(`{date_col}`)" for part in DATE_PARTS})


def date_from_parts() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` columns."""
    return expr("make_date(year, month, day)")
