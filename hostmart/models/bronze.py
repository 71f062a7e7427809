"""Bronze models: raw rows with keys and dates added and source values unchanged."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, explode, lpad, sequence

from hostmart.conventions import LEGACY_CONVENTIONS, Conventions
from hostmart.functions.parsing import iso_date
from hostmart.functions.text import surrogate_key
from hostmart.operators.compact import transform_packed
from hostmart.operators.numbering import with_global_row_number
from hostmart.schema import ARRIVAL_ORDER, LISTING_COLUMNS

BRONZE_COLUMNS = ("transaction_id", *LISTING_COLUMNS, "updated_at")


def transaction_id() -> Column:
    """Return the surrogate key expression for a listing row."""
    return surrogate_key("listing_id", "scraped_date", "host_id").alias(
        "transaction_id"
    )


def select_dated_rows(raw: DataFrame) -> DataFrame:
    """Select the bronze columns and arrival metadata for raw rows with a valid scrape date."""
    return raw.select(
        transaction_id(),
        *LISTING_COLUMNS,
        iso_date("scraped_date").alias("updated_at"),
        *ARRIVAL_ORDER,
    ).filter("updated_at IS NOT NULL")


def transform_by_listing(
    dated_rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that shuffles entire rows but reads only listing_id and the date columns.

    String columns are packed for the shuffle. The surrogate key does not compress, so it is recomputed afterwards.
    """
    return transform_packed(
        dated_rows.drop("transaction_id"), ["listing_id"], transform
    ).select(transaction_id(), "*")


def undated_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows rejected from bronze because their scrape date is missing or malformed."""
    return raw.filter(iso_date("scraped_date").isNull()).select(
        *LISTING_COLUMNS, *ARRIVAL_ORDER
    )


def bronze_listing(raw: DataFrame) -> DataFrame:
    """Return raw rows with a valid scrape date, adding a surrogate key and the parsed date as updated_at."""
    return select_dated_rows(raw).drop(*ARRIVAL_ORDER)


def bronze_suburb(
    suburbs: DataFrame, conventions: Conventions = LEGACY_CONVENTIONS
) -> DataFrame:
    """Assign sequential IDs to the suburb mapping in name order, padded or truncated to five characters."""
    suburb_counts = suburbs.groupBy("suburb_name", "lga_name").agg(
        count("*").alias("copies")
    )
    sort_order = [asc_nulls_last("suburb_name"), asc_nulls_last("lga_name")]
    row_numbers = explode(sequence("first", col("first") + col("copies") - 1))
    suburb_id = lpad(col("number").cast("string"), 5, conventions.suburb_id_padding)
    return (
        with_global_row_number(suburb_counts, sort_order, "first", copies="copies")
        .withColumn("number", row_numbers)
        .select(suburb_id.alias("suburb_id"), "suburb_name", "lga_name")
    )
