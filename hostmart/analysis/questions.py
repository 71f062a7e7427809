"""The seven recurring analyst queries, as transformations of the gold tables and the neighbourhood mart."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    when,
)

from hostmart.conventions import LEGACY_CONVENTIONS, Conventions
from hostmart.functions.arithmetic import (
    booked_nights,
    correlation,
    mean_amount,
    rounded_ratio,
)
from hostmart.functions.months import month_sort_key
from hostmart.functions.text import is_flag_true
from hostmart.operators.joins import broadcast_if_small
from hostmart.operators.numbering import top_with_ties
from hostmart.schema import LISTING_TYPE_COLUMNS
from hostmart.sources.scratch import materialize

# The first month of the reporting period.
REPORTING_START = "04/2020"

AGE_CORRELATION = {"age_revenue_correlation": "median_age_persons"}
CENSUS_CORRELATIONS = {
    **AGE_CORRELATION,
    "mortgage_revenue_correlation": "median_mortgage_repay_monthly",
    "hhd_inc_revenue_correlation": "median_tot_hhd_inc_weekly",
    "rent_revenue_correlation": "median_rent_weekly",
}

_AREA_COLUMN = "listing_neighbourhood"
_REVENUE_COLUMN = "total_estimated_revenue"


def top_bottom_areas(
    mart: DataFrame,
    lgas: DataFrame,
    count: int = 3,
    since: str = REPORTING_START,
    conventions: Conventions = LEGACY_CONVENTIONS,
) -> DataFrame:
    """Return the census profiles of the top and bottom `count` areas by revenue, including ties.

    Null revenue ranks highest. Areas with null revenue or no matching LGA occupy a rank but produce no output row.
    """
    period_mart = mart.filter(_is_in_period("month_year", since, conventions))
    area_revenue = materialize(
        period_mart.groupBy(col(_AREA_COLUMN).alias("lga_name")).agg(
            F.sum(_REVENUE_COLUMN).alias("total_revenue")
        )
    )
    top_areas, bottom_areas = (
        top_with_ties(area_revenue, "total_revenue", sort_order("total_revenue"), count)
        for sort_order in (desc_nulls_first, asc_nulls_last)
    )
    selected_areas = (
        top_areas.union(bottom_areas).distinct().filter("total_revenue IS NOT NULL")
    )
    return (
        lgas.join(selected_areas, "lga_name")
        .selectExpr(*lgas.columns, "total_revenue")
        .orderBy(desc("total_revenue"))
    )


def revenue_correlations(
    mart: DataFrame, lgas: DataFrame, measures: Mapping[str, str] = CENSUS_CORRELATIONS
) -> DataFrame:
    """Return one row correlating monthly neighbourhood revenue with each census measure, aliased by its key."""
    census = broadcast_if_small(
        lgas.select(col("lga_name").alias(_AREA_COLUMN), *measures.values())
    )
    correlations = (
        correlation(_REVENUE_COLUMN, column).alias(name)
        for name, column in measures.items()
    )
    return mart.join(census, _AREA_COLUMN).agg(*correlations)


def best_listing_mix(mart: DataFrame, listings: DataFrame, count: int = 5) -> DataFrame:
    """Return total stays per listing type in the top `count` neighbourhoods by revenue per active listing.

    Neighbourhoods where this ratio is undefined rank first.
    """
    top_areas = (
        mart.groupBy(_AREA_COLUMN)
        .agg(
            mean_amount(F.sum(_REVENUE_COLUMN), F.sum("active_listings")).alias(
                "earnings"
            )
        )
        .orderBy(desc_nulls_first("earnings"), _AREA_COLUMN)
        .limit(count)
    )
    stays = when(
        is_flag_true("has_availability"), booked_nights(col("availability_30"))
    ).otherwise(0)
    return (
        listings.join(broadcast(top_areas), _AREA_COLUMN, "left_semi")
        .groupBy(_AREA_COLUMN, *LISTING_TYPE_COLUMNS)
        .agg(F.sum(stays).alias("total_stays"))
        .orderBy(_AREA_COLUMN, desc_nulls_first("total_stays"))
    )


def host_concentration(listings: DataFrame) -> DataFrame:
    """Count multi-listing hosts by whether their listings are in one LGA or several."""
    host_stats = (
        listings.select("host_id", "lga_code", "listing_id")
        .distinct()
        .groupBy("host_id")
        .agg(
            F.count("*").alias("listings"),
            (F.min("lga_code") == F.max("lga_code")).alias("in_one_lga"),
        )
    )
    label = when(col("in_one_lga"), "Concentrated in one LGA").otherwise(
        "Distributed across multiple LGAs"
    )
    return (
        host_stats.filter("listings > 1")
        .groupBy(label.alias("lga_concentration"))
        .agg(
            F.count("*").alias("host_count"),
            rounded_ratio(F.sum("listings"), F.count("*")).alias(
                "avg_listings_per_host"
            ),
        )
    )


def distinct_host_count(listings: DataFrame) -> DataFrame:
    """Return a single row with the exact number of distinct hosts."""
    return listings.agg(count_distinct("host_id").alias("host_count"))


def mortgage_coverage_top_area(
    listings: DataFrame,
    lgas: DataFrame,
    since: str = REPORTING_START,
    conventions: Conventions = LEGACY_CONVENTIONS,
) -> DataFrame:
    """Return the top area by share of single-observation listings earning the annual median mortgage in that month."""
    area_columns = [_AREA_COLUMN, "lga_code"]
    single_observation_listings = (
        listings.filter(_is_in_period("date", since, conventions))
        .groupBy("host_id", "listing_id", *area_columns)
        .agg(
            F.count("*").alias("sightings"),
            F.max("availability_30").alias("free"),
            F.max("price").alias("price"),
        )
        .filter("sightings = 1")
    )
    mortgages = lgas.select(
        "lga_code",
        (col("median_mortgage_repay_monthly").cast("bigint") * 12).alias("yearly"),
    )
    covering_count = count_if(
        booked_nights(col("free")) * col("price") >= col("yearly")
    )
    return (
        single_observation_listings.join(
            broadcast_if_small(mortgages), "lga_code", "left"
        )
        .groupBy(*area_columns)
        .agg(
            F.count("*").alias("total_single_listing_hosts"),
            covering_count.alias("hosts_covering_mortgage"),
            rounded_ratio(covering_count * 100, F.count("*")).alias(
                "pct_hosts_covering_mortgage"
            ),
        )
        .orderBy(
            desc("pct_hosts_covering_mortgage"), *map(asc_nulls_last, area_columns)
        )
        .limit(1)
    )


def _is_in_period(month_column: str, since: str, conventions: Conventions) -> Column:
    return month_sort_key(col(month_column), conventions) >= month_sort_key(
        lit(since), conventions
    )
