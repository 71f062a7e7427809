"""Joins with a checked broadcast side or a skewed key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, desc, upper, when

BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 10_000


def estimated_bytes(rows: DataFrame) -> int:
    """The optimizer's size for these rows, which it derives from the files behind them. Starts no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Mark rows that come from stored files for broadcast if their size is within the limit.

    Larger ones are left to a shuffle join, whose skewed partitions adaptive execution splits.
    """
    return broadcast(rows) if estimated_bytes(rows) <= limit_bytes else rows


def lookup_by_name(
    rows: DataFrame, name: str, lookup: DataFrame, lookup_name: str, *take: Column | str
) -> DataFrame:
    """Left join on names that are equal in upper case. A row is repeated for every match."""
    entries = broadcast_if_small(
        lookup.select(upper(lookup_name).alias("_name"), *take)
    )
    return rows.join(entries, upper(name) == col("_name"), "left").drop("_name")


def join_skewed_totals(
    rows: DataFrame,
    totals: DataFrame,
    key: str,
    size: str,
    spread_by: str,
    hot_key_rows: int = HOT_KEY_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left join `totals`, one row per text key and too many to broadcast, to rows that are skewed on that key.

    The `size` column of `totals` tells which keys are hot. The totals of at most `max_hot_keys` of them are
    broadcast, and their rows pass the shuffle under a key salted with `spread_by`. Every other key is matched
    in the shuffle, so the result does not depend on the two limits.
    """
    values = [name for name in totals.columns if name != key]
    totals = totals.filter(col(key).isNotNull())
    hottest = (
        totals.filter(col(size) >= hot_key_rows).orderBy(desc(size)).limit(max_hot_keys)
    )
    is_hot = col(f"_hot_{size}").isNotNull()
    return (
        rows.join(
            broadcast(
                hottest.withColumnsRenamed({name: f"_hot_{name}" for name in values})
            ),
            key,
            "left",
        )
        .withColumn(
            "_key", when(is_hot, concat_ws("#", key, spread_by)).otherwise(col(key))
        )
        .join(totals.withColumnRenamed(key, "_key"), "_key", "left")
        .withColumns(
            {
                name: when(is_hot, col(f"_hot_{name}")).otherwise(col(name))
                for name in values
            }
        )
        .selectExpr(*rows.columns, *values)
    )
