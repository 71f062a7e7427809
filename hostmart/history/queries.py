"""Standalone queries that build each history view from the sources in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from hostmart.history import hosts, listings, transfers
from hostmart.models.bronze import transform_by_listing, select_dated_rows
from hostmart.models.direct import DirectModels
from hostmart.schema import LISTING_COLUMNS
from hostmart.sources.warehouse import Warehouse


def listing_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the SCD Type 2 history from all bronze rows, including late-arriving ones."""
    history = transform_by_listing(
        DirectModels(spark, data_dir, used=LISTING_COLUMNS)["bronze_listing"],
        listings.full_history,
    )
    return (
        Warehouse.temporary(spark).table("silver", "listing_history").replace(history)
    )


def listing_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each listing."""
    return transform_by_listing(
        DirectModels(spark, data_dir, used=LISTING_COLUMNS)["bronze_listing"],
        listings.current_listings,
    )


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving rows that the snapshot ignored, with their lag in days."""
    return listings.find_late_arriving_rows(
        select_dated_rows(DirectModels(spark, data_dir)["raw_listing"])
    )


def listing_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute changes between consecutive versions of each listing."""
    return listings.build_change_log(DirectModels(spark, data_dir)["bronze_listing"])


def listings_as_of_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, active and stale listings per neighbourhood at each month end."""
    return listings.count_listings_at_month_ends(
        listings.full_history(DirectModels(spark, data_dir)["bronze_listing"])
    )


def host_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each host."""
    return hosts.get_current_hosts(DirectModels(spark, data_dir)["listing_snapshot"])


def host_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each host's name, superhost flag and neighbourhood."""
    return hosts.build_host_history(DirectModels(spark, data_dir)["bronze_listing"])


def host_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of hosts connected directly or transitively by listing transfers."""
    return transfers.find_transfer_groups(
        DirectModels(spark, data_dir)["bronze_listing"]
    )
