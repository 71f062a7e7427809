"""Exact quantiles from a histogram.

Rows are first counted per group and value, which allows partial aggregation before the shuffle. Each group then has
one row per distinct value, regardless of its observation count, and is processed by a window that can spill to disk.
"""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def group_histogram(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> GroupedData:
    """Group a histogram with one row per group and value, adding the cumulative counts that `quantile` needs.

    Rows with a null value are excluded from quantiles but remain available to other aggregates.
    """
    non_null_count = F.sum(when(col(value_col).isNotNull(), col(count_col)))
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    running_counts = {
        "_up_to_value": non_null_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "_in_group": non_null_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    return histogram.withColumns(running_counts).groupBy(*group_cols)


def quantile(value_col: str, probability: str) -> Column:
    """Return an aggregate expression for the linearly interpolated quantile at `probability` (e.g. "0.25")."""
    numerator, denominator = Fraction(probability).as_integer_ratio()
    # Scale the 0-based position by `denominator` so that each histogram row needs only integer arithmetic.
    position = (col("_in_group") - 1) * numerator
    cumulative_count = col("_up_to_value") * denominator
    lower = F.min(when(cumulative_count > position, col(value_col)))
    upper = F.min(when(cumulative_count - denominator >= position, col(value_col)))
    return lower + (upper - lower) * (F.max(position) % denominator) * lit(
        1 / Decimal(denominator)
    )
