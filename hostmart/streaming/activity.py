"""Incremental monthly totals per neighbourhood, counting each scrape exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, when
from pyspark.sql.types import StringType, StructField, StructType

from hostmart.functions.arithmetic import booked_nights, total
from hostmart.functions.months import month_start
from hostmart.functions.parsing import amount, iso_date, whole_number
from hostmart.functions.text import is_flag_true
from hostmart.ingest.listings import append_new_keys
from hostmart.models.silver import with_listing_lga
from hostmart.schema import LISTING_KEY
from hostmart.sources.stored_table import StoredTable
from hostmart.sources.warehouse import Warehouse

_SCRAPE_COLUMNS = (
    *LISTING_KEY,
    "listing_neighbourhood",
    "price",
    "has_availability",
    "availability_30",
)
_SCRAPE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*_SCRAPE_COLUMNS, "scrape_month")]
)


def get_activity_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("gold", "area_activity")


def add_deliveries(
    warehouse: Warehouse, deliveries_df: DataFrame, lga_codes: DataFrame
) -> None:
    """Append scrapes with new keys, then merge all unprocessed scrapes into the totals.

    The activity table's label stores the last processed version of `counted_scrapes`, so the next batch recovers
    from a failure between the two steps.
    """
    scrapes = warehouse.table(
        "silver", "counted_scrapes", _SCRAPE_SCHEMA, partition_by="scrape_month"
    )
    append_new_keys(scrapes, deliveries_df)
    table = get_activity_table(warehouse)
    last_processed_version = int(table.label) if table.exists else 0
    if last_processed_version < scrapes.version:
        new_df = _to_partial_totals(
            scrapes.read(after_version=last_processed_version), lga_codes
        )
        table.replace(
            _merge_totals(new_df.unionByName(table.read()) if table.exists else new_df),
            str(scrapes.version),
        )


def _to_partial_totals(scrapes_df: DataFrame, lga_codes: DataFrame) -> DataFrame:
    """Convert each scrape with a valid date to a one-row partial aggregate, using the silver layer's cleaning rules."""
    is_active = is_flag_true("has_availability")
    price = when(is_active, amount("price"))
    stays = when(is_active, booked_nights(whole_number("availability_30")))
    valid_df = scrapes_df.withColumn("day", iso_date("scraped_date")).filter(
        "day IS NOT NULL"
    )
    return with_listing_lga(valid_df, lga_codes).select(
        lower("listing_neighbourhood").alias("listing_neighbourhood"),
        "lga_code",
        month_start("day").alias("month_start"),
        lit(1).alias("scrapes"),
        is_active.cast("int").alias("active_scrapes"),
        price.alias("min_price"),
        price.alias("max_price"),
        stays.alias("total_stays"),
        (stays * price).alias("total_revenue"),
    )


def _merge_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy("listing_neighbourhood", "lga_code", "month_start").agg(
        F.sum("scrapes").alias("scrapes"),
        F.sum("active_scrapes").alias("active_scrapes"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        coalesce(F.sum("total_stays"), lit(0)).alias("total_stays"),
        total("total_revenue").alias("total_revenue"),
    )
