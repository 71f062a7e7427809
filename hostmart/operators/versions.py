"""SCD Type 2 history for any table with at most one row per key and day.

This grain bounds each window partition by the number of calendar days, so no key can cause a hot partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, unix_date

_MIN_DAY_SENTINEL = -(2**40)


def with_validity(versions: DataFrame, key: str, updated_at_col: str) -> DataFrame:
    """Add valid_from and valid_to. Each version is valid until the next starts; the latest has a null valid_to."""
    next_start = lead(updated_at_col).over(
        Window.partitionBy(key).orderBy(updated_at_col)
    )
    return versions.withColumns(
        {"valid_from": col(updated_at_col), "valid_to": next_start}
    )


def high_watermark_at_arrival(
    key: str, updated_at_col: str, arrival_date_col: str
) -> Column:
    """Return the key's maximum `updated_at_col` among rows with earlier arrival dates. Null arrivals sort first."""
    arrival_day = coalesce(unix_date(arrival_date_col), lit(_MIN_DAY_SENTINEL))
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy(arrival_day)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.max(updated_at_col).over(prior_days_window)


def drop_late_rows(
    df: DataFrame, key: str, updated_at_col: str, arrival_date_col: str
) -> DataFrame:
    """Drop rows that are no newer than their key's high watermark at arrival.

    A late row never advances the watermark, so a single window is equivalent to processing arrivals sequentially.
    """
    return (
        df.withColumn(
            "_known", high_watermark_at_arrival(key, updated_at_col, arrival_date_col)
        )
        .filter(col("_known").isNull() | (col(updated_at_col) > col("_known")))
        .drop("_known")
    )
