"""Build and maintain the monthly panel, which has one cleaned row per listing and calendar month."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, desc, when

from hostmart.functions.arithmetic import BOOKING_HORIZON_DAYS, TOTAL_TYPE
from hostmart.functions.months import month_start
from hostmart.functions.parsing import amount, whole_number
from hostmart.functions.text import (
    UNKNOWN,
    if_missing,
    is_not_missing,
    is_flag_true,
    normalise_name,
)
from hostmart.ingest.listings import filter_valid_rows
from hostmart.models.bronze import select_dated_rows
from hostmart.operators.calendar import filter_to_matching_months, latest
from hostmart.operators.compact import transform_packed
from hostmart.operators.joins import broadcast_if_small
from hostmart.operators.keys import first_per_key
from hostmart.schema import ARRIVAL_ORDER
from hostmart.sources.scratch import materialize
from hostmart.sources.source_files import DELIVERIES, read_table
from hostmart.sources.stored_table import StoredTable
from hostmart.sources.warehouse import Warehouse

PANEL_KEY = ["listing_id", "month_start"]

_RAW_STRING_COLUMNS = (
    *(
        "host_id",
        "host_is_superhost",
        "listing_neighbourhood",
        "property_type",
        "room_type",
        "accommodates",
        "price",
    ),
    *(
        "has_availability",
        "availability_30",
        "number_of_reviews",
        "review_scores_rating",
    ),
)


def build_monthly_panel(
    listings: DataFrame, used: Collection[str] = _RAW_STRING_COLUMNS
) -> DataFrame:
    """Select and clean the latest scrape per listing and month from raw or validated rows.

    Arrival order breaks same-day ties, so duplicate keys need no separate deduplication shuffle. Raw columns listed
    in `used` are packed for the shuffle; the rest stay unpacked so Spark can prune them.
    """
    scrapes = (
        select_dated_rows(listings)
        .filter(is_not_missing("listing_id"))
        .withColumn("month_start", month_start("updated_at"))
    )
    scrapes = scrapes.select(
        *PANEL_KEY, "updated_at", *ARRIVAL_ORDER, *_RAW_STRING_COLUMNS
    )
    unpacked_columns = [
        name
        for name in scrapes.columns
        if name not in _RAW_STRING_COLUMNS or name not in used
    ]
    select_latest_per_month = partial(
        first_per_key, key=PANEL_KEY, order=[desc("updated_at"), *ARRIVAL_ORDER]
    )
    typed_df = transform_packed(
        scrapes, unpacked_columns, select_latest_per_month
    ).select(
        *PANEL_KEY,
        "updated_at",
        if_missing("host_id", None).alias("host_id"),
        _name("listing_neighbourhood").alias("area"),
        _name("property_type").alias("property_type"),
        _name("room_type").alias("room_type"),
        whole_number("accommodates").alias("accommodates"),
        amount("price").alias("price"),
        whole_number("number_of_reviews").alias("number_of_reviews"),
        amount("review_scores_rating").alias("review_scores_rating"),
        is_flag_true("has_availability").alias("is_active"),
        is_flag_true("host_is_superhost").alias("is_superhost"),
        whole_number("availability_30").alias("free_nights"),
    )
    is_inactive = ~col("is_active")
    free_nights = col("free_nights")
    price = when(col("price") > 0, col("price"))
    stays = when(is_inactive, 0).when(
        free_nights.between(0, BOOKING_HORIZON_DAYS), BOOKING_HORIZON_DAYS - free_nights
    )
    revenue = when(is_inactive, 0).otherwise(stays * price).cast(TOTAL_TYPE)
    return typed_df.withColumns(
        {"price": price, "stays": stays, "revenue": revenue}
    ).drop("free_nights")


def with_lga_code(panel: DataFrame, lga_codes: DataFrame) -> DataFrame:
    """Add the lowest matching LGA code after the `area` column. Unlike the silver lookup, the join never fans out."""
    lga_lookup = lga_codes.groupBy(normalise_name("lga_name").alias("area")).agg(
        F.min("lga_code").alias("lga_code")
    )
    columns = panel.columns
    columns.insert(columns.index("area") + 1, "lga_code")
    return panel.join(broadcast_if_small(lga_lookup), "area", "left").select(*columns)


def build_panel_from_sources(
    spark: SparkSession, data_dir: str, lga_codes: bool = False
) -> DataFrame:
    """Build the panel directly from the source files in `data_dir`, optionally adding LGA codes."""
    panel = build_monthly_panel(
        filter_valid_rows(read_table(spark, data_dir, DELIVERIES))
    )
    return (
        with_lga_code(panel, read_table(spark, data_dir, "lga_codes"))
        if lga_codes
        else panel
    )


def get_latest_month(panel: DataFrame) -> Column:
    return latest(panel, "month_start")


def filter_last_twelve_months(panel: DataFrame) -> DataFrame:
    """Keep the twelve calendar months ending with the latest one. For a stored panel, other partitions are pruned."""
    return panel.filter(col("month_start") > add_months(get_latest_month(panel), -12))


def get_panel_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("gold", "listing_months", partition_by="month_start")


def merge_into_panel(table: StoredTable, source_df: DataFrame) -> DataFrame:
    """Upsert a new delivery's panel into the stored panel and return the inserted and updated rows.

    A source row replaces a target row only if it is newer, so the merge is idempotent and redelivered rows are ignored.
    Only month partitions with changes are rewritten, all in a single operation.
    """
    source_df = materialize(source_df)
    target_df = table.read() if table.exists else source_df.limit(0)
    existing_df = filter_to_matching_months(source_df, target_df, "month_start")
    action = when(col("previous_updated_at").isNull(), "insert").otherwise("update")
    changes_df = materialize(
        source_df.join(
            existing_df.selectExpr(*PANEL_KEY, "updated_at AS previous_updated_at"),
            PANEL_KEY,
            "left",
        )
        .filter("previous_updated_at IS NULL OR updated_at > previous_updated_at")
        .select(*source_df.columns, action.alias("action"), "previous_updated_at")
    )
    unchanged_df = filter_to_matching_months(changes_df, target_df, "month_start").join(
        changes_df, PANEL_KEY, "left_anti"
    )
    table.replace_partitions(
        unchanged_df.unionByName(changes_df.select(*source_df.columns))
    )
    return changes_df


def _name(column: str) -> Column:
    return if_missing(column, UNKNOWN, otherwise=normalise_name(column))
