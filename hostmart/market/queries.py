"""Standalone entry points that run each market report over the sources in `data_dir`.

Reports that scan the panel more than once materialize only the columns they use.
"""

from pyspark.sql import DataFrame, SparkSession

from hostmart.ingest.listings import filter_valid_rows, split_off_latest_delivery
from hostmart.market import areas, hosts, prices
from hostmart.market.panel import (
    merge_into_panel,
    build_monthly_panel,
    build_panel_from_sources,
    get_panel_table,
    with_lga_code,
)
from hostmart.models.direct import FACT_INPUTS, REVENUE_INPUTS, DirectModels
from hostmart.schema import ARRIVAL_ORDER
from hostmart.sources.scratch import materialize
from hostmart.sources.source_files import DELIVERIES, read_table
from hostmart.sources.warehouse import Warehouse


def listing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly panel, with one cleaned row per listing and calendar month."""
    return build_panel_from_sources(spark, data_dir, lga_codes=True)


def listing_months_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivery into a stored panel of earlier deliveries and return the inserted or updated rows."""
    lga_codes = read_table(spark, data_dir, "lga_codes")
    base_panel, updates = (
        with_lga_code(build_monthly_panel(filter_valid_rows(deliveries)), lga_codes)
        for deliveries in split_off_latest_delivery(
            read_table(spark, data_dir, DELIVERIES)
        )
    )
    table = get_panel_table(Warehouse.temporary(spark))
    table.replace(base_panel)
    return merge_into_panel(table, updates)


def area_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly supply, prices and revenue per area, with exact month-over-month changes."""
    columns = (
        "area",
        "month_start",
        "host_id",
        "is_active",
        "is_superhost",
        "price",
        "stays",
        "revenue",
    )
    return areas.compute_monthly_trend(
        materialize(build_panel_from_sources(spark, data_dir).select(*columns))
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continued, returned, reactivated and churned listings per area and month."""
    return areas.compute_listing_churn(build_panel_from_sources(spark, data_dir))


def best_mix_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three listing types by stays in each area."""
    return areas.get_top_listing_types_per_area(
        build_panel_from_sources(spark, data_dir)
    )


def area_demographic_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all LGAs by revenue per active listing, including their supply per resident and age profile."""
    panel = listing_months(spark, data_dir).select(
        "listing_id", "month_start", "lga_code", "is_active", "revenue"
    )
    census_counts, census_medians = (
        read_table(spark, data_dir, name) for name in ("census_g01", "census_g02")
    )
    return areas.rank_areas_with_demographics(
        materialize(panel), census_counts, census_medians
    )


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's home LGA, total listings, listings in the home LGA and revenue."""
    return hosts.build_host_portfolios(*_build_panel_and_home_areas(spark, data_dir))


def host_area_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by host home LGA, including the portion earned within that LGA."""
    return hosts.compute_host_area_revenue(
        *_build_panel_and_home_areas(spark, data_dir)
    )


def top_hosts_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hosts by revenue per area and month, with their revenue shares."""
    return hosts.get_top_hosts_per_area(build_panel_from_sources(spark, data_dir))


def mortgage_coverage_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each LGA's share of single-listing hosts whose trailing 12-month revenue covers the median annual mortgage."""
    panel = listing_months(spark, data_dir).select(
        "listing_id", "month_start", "host_id", "lga_code", "revenue"
    )
    return hosts.compute_mortgage_coverage_by_area(
        materialize(panel), read_table(spark, data_dir, "census_g02")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nightly price outliers that distort averages and revenue."""
    columns = ("listing_id", "month_start", "area", "room_type", "is_active", "price")
    return prices.find_price_outliers(
        materialize(build_panel_from_sources(spark, data_dir).select(*columns))
    )


def star_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly listing counts and prices from the star schema by LGA, room type and property type."""
    models = DirectModels(spark, data_dir, shared=FACT_INPUTS)
    return prices.build_price_rollup(
        models["fact_listing"], models["dim_room_type"], models["dim_property_type"]
    )


def _build_panel_and_home_areas(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    models = DirectModels(spark, data_dir, shared=REVENUE_INPUTS + ARRIVAL_ORDER)
    panel = build_monthly_panel(models["raw_listing"], used=REVENUE_INPUTS)
    return panel, hosts.resolve_host_home_areas(
        models["bronze_listing"], models["raw_lga_suburbs"]
    )
