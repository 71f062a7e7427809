"""Ratio and percent-change expressions that avoid division-by-zero errors and double rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    try_mod,
    when,
)

TOTAL_TYPE = "decimal(38,2)"
# Used for pair counts, which overflow 64 bits long before row counts do.
COUNT_TYPE = "decimal(38,0)"

# availability_30 counts the available nights within this many days.
BOOKING_HORIZON_DAYS = 30


def booked_nights(available_nights: Column) -> Column:
    """Return the number of unavailable nights in the booking horizon, which the warehouse counts as stays."""
    return BOOKING_HORIZON_DAYS - available_nights.cast("bigint")


def total(amounts: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amounts), lit(0)).cast(TOTAL_TYPE)


def rounded_ratio(numerator: Column, count: Column) -> Column:
    """Return numerator / count rounded half away from zero to two decimal places, or null if count is 0.

    Decimal division rounds to six places, so 0.0049999 could be double-rounded up to 0.01. Subtracting the
    remainder first makes the division exact at three places.
    """
    numerator = numerator.cast(TOTAL_TYPE)
    remainder = try_mod(numerator, count * lit(Decimal("0.001")))
    return F.round(try_divide(numerator - remainder, count), 2).cast(TOTAL_TYPE)


def mean_amount(amount: Column, count: Column) -> Column:
    """Return amount / count as a double, or null if count is 0.

    Dividing whole cents rounds only once, so equal ratios give equal doubles and tie when ranked.
    """
    return try_divide((amount * 100).cast("double"), count * 100.0)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change, or null if `previous` is null or 0."""
    return try_divide(
        ((current - previous) * 100).cast("double"), previous.cast("double")
    )


def truncated_percent_change(current: Column, previous: Column) -> Column:
    """Return a count's percent change, truncated toward zero to a multiple of 100; null if `previous` is null or 0."""
    change = current.cast(COUNT_TYPE) - previous
    return (
        try_divide(change - try_mod(change, previous), previous).cast(COUNT_TYPE) * 100
    )


def correlation(x_column: str, y_column: str) -> Column:
    """Compute the Pearson correlation over a group's non-null pairs, returning null unless both columns vary."""
    both_not_null = col(x_column).isNotNull() & col(y_column).isNotNull()
    x = when(both_not_null, col(x_column))
    y = when(both_not_null, col(y_column))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
