"""Global row numbering and ranking without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, spark_partition_id

from hostmart.sources.scratch import materialize


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str, copies: str | None = None
) -> DataFrame:
    """Add a 1-based global row number. `order` must have no ties.

    If `copies` names a weight column, each row counts as that many rows and gets the first of their numbers (its
    rank). Rows are range-partitioned, numbered within each partition, and offset by the size of preceding partitions.
    """
    weight = col(copies) if copies else lit(1)
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        name, partition_offset + F.sum(weight).over(running_window) - weight
    ).drop("_range")


def top_with_ties(df: DataFrame, value_col: str, order: Column, n: int) -> DataFrame:
    """Return the top `n` rows by `value_col`, sorted by `order`, including ties."""
    top_values = df.orderBy(order).limit(n).select(col(value_col).alias("_leading"))
    return df.join(
        broadcast(top_values), col(value_col).eqNullSafe(col("_leading")), "left_semi"
    )
