"""Collect dates and months from the data as literals to enable partition pruning in later scans.

The collected data is bounded by the number of calendar dates. Values are collected as strings, which is safe for
any year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def get_earliest_date(df: DataFrame, date_col: str) -> Column:
    """Return the minimum date in a column as a literal, or null if there are no rows."""
    return _fetch_date(df, F.min(date_col))


def latest(df: DataFrame, date_col: str) -> Column:
    """Return the maximum date in a column as a literal, or null if there are no rows."""
    return _fetch_date(df, F.max(date_col))


def filter_to_matching_months(
    df: DataFrame, stored_df: DataFrame, month_col: str
) -> DataFrame:
    """Filter `stored_df` to rows whose `month_col` value also occurs in `df`."""
    months = df.select(col(month_col).cast("string")).distinct().collect()
    data_type = stored_df.schema[month_col].dataType
    return stored_df.filter(
        col(month_col).isin([lit(month).cast(data_type) for (month,) in months])
    )


def _fetch_date(df: DataFrame, agg_expr: Column) -> Column:
    return lit(df.agg(agg_expr.cast("string")).first()[0]).cast("date")
