"""Data quality checks on delivered rows, before they are deduplicated into the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, length, struct, when

from hostmart.functions.text import fingerprint, is_not_missing
from hostmart.ingest.listings import flag_overlong_rows, to_raw_listing_text
from hostmart.operators.joins import broadcast_if_small
from hostmart.operators.keys import first_per_key
from hostmart.schema import (
    ARRIVAL_ORDER,
    DELIVERY_FILE_KEY,
    LISTING_COLUMNS,
    LISTING_KEY,
)
from hostmart.sources.scratch import materialize


def build_load_ledger(deliveries: DataFrame) -> DataFrame:
    """Count the rows per file that a load inserts, skips as exact duplicates, skips as conflicts, and rejects."""
    variants = materialize(
        _with_fingerprint(flag_overlong_rows(deliveries))
        .groupBy(*LISTING_KEY, "values", "overlong", *DELIVERY_FILE_KEY)
        .agg(count("*").alias("copies"), F.min("line_no").alias("line_no"))
    )
    first_arrivals = first_per_key(
        variants.filter("NOT overlong"), LISTING_KEY, ARRIVAL_ORDER
    )
    # Join on the fingerprint instead of the key to avoid skew when one key has many variants.
    joined = variants.join(
        first_arrivals.select("values", struct(*DELIVERY_FILE_KEY).alias("kept_from")),
        "values",
        "left",
    )
    inserted_count = count_if(col("kept_from") == struct(*DELIVERY_FILE_KEY))
    return joined.groupBy(*DELIVERY_FILE_KEY).agg(
        F.sum("copies").alias("rows_read"),
        inserted_count.alias("rows_inserted"),
        (expr("sum(if(kept_from IS NOT NULL, copies, 0))") - inserted_count).alias(
            "rows_repeated"
        ),
        expr("sum(if(kept_from IS NULL AND NOT overlong, copies, 0))").alias(
            "rows_conflicting"
        ),
        expr("sum(if(overlong, copies, 0))").alias("rows_rejected"),
    )


def find_key_violations(deliveries: DataFrame) -> DataFrame:
    """Return duplicate or incomplete keys with their row, variant and file counts and delivery date range.

    Keys are counted first, so only rows with violating keys are fingerprinted.
    """
    is_complete = is_not_missing("listing_id") & is_not_missing("scraped_date")
    by_variant = [*LISTING_KEY, "values"]
    by_file = [*LISTING_KEY, *DELIVERY_FILE_KEY]
    raw_df = to_raw_listing_text(deliveries)
    invalid_keys = materialize(
        raw_df.groupBy(*LISTING_KEY).count().filter((col("count") > 1) | ~is_complete)
    )
    return (
        _with_fingerprint(
            raw_df.join(
                broadcast_if_small(invalid_keys), list(LISTING_KEY), "left_semi"
            )
        )
        .groupingSets([by_variant, by_file], *by_variant, *DELIVERY_FILE_KEY)
        .count()
        .groupBy(*LISTING_KEY)
        .agg(
            when(is_complete, "repeated_key").otherwise("missing_key").alias("problem"),
            F.sum(when(col("values").isNotNull(), col("count"))).alias("row_count"),
            count("values").alias("variant_count"),
            count("source_file").alias("file_count"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )


def profile_columns(deliveries: DataFrame) -> DataFrame:
    """Compute row, missing and distinct counts and the maximum value length per delivery and listing column."""
    unpivoted = to_raw_listing_text(deliveries).unpivot(
        "delivery_date", list(LISTING_COLUMNS), "column_name", "value"
    )
    return (
        unpivoted.groupBy("delivery_date", "column_name", "value")
        .count()
        .groupBy("delivery_date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_not_missing("value"), 0).otherwise(col("count"))).alias(
                "missing_count"
            ),
            count_if(is_not_missing("value")).alias("distinct_count"),
            F.max(when(is_not_missing("value"), length("value"))).alias("max_length"),
        )
    )


def _with_fingerprint(df: DataFrame) -> DataFrame:
    return df.withColumn("values", fingerprint(*LISTING_COLUMNS))
