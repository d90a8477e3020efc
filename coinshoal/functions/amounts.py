"""Arithmetic on coin and USD amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

SAT_PER_COIN = 100_000_000

# USD amounts are compared at this many decimal places to ignore floating-point error in sums.
USD_DECIMALS = 6


def to_wide_decimal(amount: Column | str) -> Column:
    """Cast an integer to decimal for products and sums that could overflow 64 bits."""
    return (col(amount) if isinstance(amount, str) else amount).cast("decimal(19,0)")


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(
        when(condition, col(amount) if isinstance(amount, str) else amount).otherwise(0)
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total rounds to zero."""
    return when(F.round(total, USD_DECIMALS) != 0, 100.0 * part / total)


def jaccard(n_intersection: Column, n_left: Column, n_right: Column) -> Column:
    """Compute the Jaccard similarity of two sets: intersection size divided by union size."""
    return n_intersection / (n_left + n_right - n_intersection)
