"""Referential integrity checks for the star schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from hostmart.functions.arithmetic import COUNT_TYPE

# (child model, foreign key column, parent model)
STAR_FOREIGN_KEYS = (
    ("fact_listing", "listing_id", "dim_listing"),
    ("fact_listing", "host_id", "dim_host"),
    ("fact_listing", "property_id", "dim_property_type"),
    ("fact_listing", "room_id", "dim_room_type"),
    ("fact_listing", "lga_code", "dim_lga"),
    ("dim_listing", "lga_code", "dim_lga"),
    ("dim_host", "lga_code", "dim_lga"),
    ("dim_suburb", "lga_code", "dim_lga"),
)


def star_link_audit(models: Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key, count the rows with zero, one or multiple parents, and the rows a join would produce.

    Both sides are pre-aggregated by key, which avoids the row-level join and reduces each hot key to one row.
    """
    return reduce(
        DataFrame.union,
        (_audit_foreign_key(models, *foreign_key) for foreign_key in STAR_FOREIGN_KEYS),
    )


def _audit_foreign_key(
    models: Mapping[str, DataFrame], child_model: str, key_col: str, parent_model: str
) -> DataFrame:
    def count_rows_where(condition: str) -> Column:
        return coalesce(F.sum(when(expr(condition), col("children"))), lit(0))

    child_counts = (
        models[child_model].groupBy(key_col).agg(count("*").alias("children"))
    )
    parent_counts = (
        models[parent_model].groupBy(key_col).agg(count("*").alias("parents"))
    )
    is_orphan = f"{key_col} IS NOT NULL AND parents IS NULL"
    joined_row_count = F.sum(col("children").cast(COUNT_TYPE) * col("parents"))
    return child_counts.join(parent_counts, key_col, "left").agg(
        lit(child_model).alias("model"),
        lit(key_col).alias("link_column"),
        lit(parent_model).alias("parent"),
        count_rows_where("true").alias("row_count"),
        count_rows_where(f"{key_col} IS NULL").alias("null_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        count_rows_where("parents = 1").alias("matched_rows"),
        count_rows_where("parents > 1").alias("ambiguous_rows"),
        count_if(expr(is_orphan)).alias("orphan_keys"),
        coalesce(joined_row_count, lit(0)).cast(COUNT_TYPE).alias("joined_rows"),
    )
