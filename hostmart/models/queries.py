"""Standalone entry points that build each model from `data_dir` and publish it to a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from hostmart.conventions import CORRECTED_CONVENTIONS
from hostmart.models import bronze, marts, silver, snapshot
from hostmart.models.direct import (
    FACT_INPUTS,
    MEASURE_INPUTS,
    REVENUE_INPUTS,
    WEIGHT_INPUTS,
    DirectModels,
)
from hostmart.schema import LISTING_COLUMNS, LISTING_TYPE_COLUMNS
from hostmart.sources.warehouse import Warehouse

_LISTING_INPUTS = (
    "host_id",
    "listing_neighbourhood",
    *LISTING_TYPE_COLUMNS,
    "has_availability",
    *silver.NUMERIC_PARSERS,
)


def bronze_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze listings with a surrogate key and parsed date, quarantining rows without a valid date."""
    return DirectModels(spark, data_dir, used=LISTING_COLUMNS).publish("bronze_listing")


def bronze_suburb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the suburb mapping with five-character IDs assigned in name order."""
    return DirectModels(spark, data_dir).publish("bronze_suburb")


def listing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 listing snapshot from all deliveries, ignoring late-arriving rows."""
    incoming_rows = bronze.select_dated_rows(
        DirectModels(spark, data_dir, used=LISTING_COLUMNS)["raw_listing"]
    )
    return snapshot.merge_snapshot(
        snapshot.get_snapshot_table(Warehouse.temporary(spark)), incoming_rows
    )


def silver_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cleaned, typed listing rows with their LGA code, quarantining malformed numbers."""
    return DirectModels(spark, data_dir, shared=_LISTING_INPUTS).publish(
        "silver_listing"
    )


def silver_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cleaned host fields and the host's LGA for each listing row, quarantining malformed dates."""
    return DirectModels(
        spark, data_dir, shared=(*WEIGHT_INPUTS, "host_name", "host_since")
    ).publish("silver_host")


def dim_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing dimension, with one row per scrape and LGA code."""
    return DirectModels(spark, data_dir, used=_LISTING_INPUTS).publish("dim_listing")


def dim_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the host dimension, with one row per scrape and host location."""
    return DirectModels(spark, data_dir).publish("dim_host")


def dim_lga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the LGA dimension with code, name and all census measures."""
    return DirectModels(spark, data_dir).publish("dim_lga")


def dim_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the property type dimension from the listing snapshot."""
    return DirectModels(spark, data_dir).publish("dim_property_type")


def dim_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the room type dimension from the bronze listings."""
    return DirectModels(spark, data_dir).publish("dim_room_type")


def dim_suburb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the suburb dimension with LGA codes."""
    return DirectModels(spark, data_dir).publish("dim_suburb")


def fact_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly listing fact table with foreign keys to host, LGA, property type and room type."""
    return DirectModels(spark, data_dir, shared=FACT_INPUTS).publish("fact_listing")


def neighbourhood_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly activity, price, host, review, stay and revenue KPIs per neighbourhood."""
    models = DirectModels(spark, data_dir, shared=MEASURE_INPUTS)
    return marts.compute_neighbourhood_kpis(models["dim_listing"], models["dim_host"])


def property_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month changes in active and inactive listings per listing type."""
    models = DirectModels(
        spark, data_dir, shared=(*REVENUE_INPUTS, *LISTING_TYPE_COLUMNS)
    )
    return marts.compute_property_type_changes(
        models["dim_listing"], models["dim_host"]
    )


def mart_listing_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart by listing neighbourhood."""
    return DirectModels(spark, data_dir, shared=MEASURE_INPUTS).publish(
        "mart_listing_neighbourhood"
    )


def mart_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart by property type, room type and guest capacity."""
    return DirectModels(
        spark, data_dir, shared=(*MEASURE_INPUTS, *LISTING_TYPE_COLUMNS)
    ).publish("mart_property_type")


def mart_host_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart by host neighbourhood."""
    return DirectModels(
        spark, data_dir, shared=(*FACT_INPUTS, "host_neighbourhood")
    ).publish("mart_host_neighbourhood")


def corrected_neighbourhood_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the neighbourhood mart with each scrape and superhost counted once, and exact month-over-month changes."""
    return DirectModels(
        spark, data_dir, shared=MEASURE_INPUTS, conventions=CORRECTED_CONVENTIONS
    )["mart_listing_neighbourhood"]
