"""Host home areas, portfolios and revenue, computed from the monthly panel.

One host may own a large share of all listings, so the panel is always aggregated before joining on host to avoid skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    max_by,
    posexplode,
    row_number,
    when,
)

from hostmart.functions.arithmetic import mean_amount, total
from hostmart.functions.text import census_key, is_not_missing, normalise_name
from hostmart.market.panel import filter_last_twelve_months
from hostmart.operators.joins import broadcast_if_small
from hostmart.operators.keys import first_per_key
from hostmart.schema import CENSUS_KEY
from hostmart.sources.scratch import materialize


def resolve_host_home_areas(bronze: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Resolve home_area to the LGA of each host's latest neighbourhood, or to the neighbourhood name if unmapped."""
    valid_rows = bronze.filter(
        is_not_missing("host_id") & is_not_missing("host_neighbourhood")
    )
    latest_rows = first_per_key(
        valid_rows, ["host_id"], [desc("updated_at"), "listing_id"]
    )
    lga_lookup = suburbs.groupBy(normalise_name("suburb_name").alias("suburb")).agg(
        F.min(normalise_name("lga_name")).alias("lga")
    )
    return (
        latest_rows.select(
            "host_id", normalise_name("host_neighbourhood").alias("suburb")
        )
        .join(broadcast_if_small(lga_lookup), "suburb", "left")
        .select("host_id", coalesce("lga", "suburb").alias("home_area"))
    )


def build_host_portfolios(panel: DataFrame, home_areas: DataFrame) -> DataFrame:
    """Return one row per host with home area, total and home-area listing counts, first and last month, and revenue."""
    month_range_aggs = [
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
    ]
    is_first_area = col("area_no") == 0
    # A listing has at most one area per month. Count it in each area, but attribute its totals only to the first.
    host_area_metrics = (
        panel.filter("host_id IS NOT NULL")
        .groupBy("host_id", "listing_id")
        .agg(
            collect_set("area").alias("areas"),
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.sum("revenue").alias("revenue"),
        )
        .select("*", posexplode("areas").alias("area_no", "area"))
        .groupBy("host_id", "area")
        .agg(
            count("*").alias("in_area"),
            count_if(is_first_area).alias("listings"),
            *month_range_aggs,
            F.sum(when(is_first_area, col("revenue"))).alias("revenue"),
        )
    )
    return (
        host_area_metrics.join(home_areas, "host_id", "left")
        .groupBy("host_id", "home_area")
        .agg(
            F.sum("listings").alias("listings"),
            count("*").alias("areas"),
            expr("sum(if(area = home_area, in_area, 0))").alias("home_listings"),
            *month_range_aggs,
            total("revenue").alias("revenue"),
        )
    )


def compute_host_area_revenue(panel: DataFrame, home_areas: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by host home area, including the amount earned within that area."""
    return (
        _aggregate_host_months(panel)
        .filter("host_id IS NOT NULL")
        .join(home_areas, "host_id", "left")
        .groupBy("home_area", "month_start")
        .agg(
            count_distinct("host_id").alias("hosts"),
            F.sum("listings").alias("listings"),
            total("revenue").alias("revenue"),
            total(when(col("area") == col("home_area"), col("revenue"))).alias(
                "local_revenue"
            ),
        )
        .withColumn("revenue_per_host", mean_amount(col("revenue"), col("hosts")))
    )


def get_top_hosts_per_area(panel: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top hosts by revenue in each area and month, with their share of that market's revenue."""
    market_key = ["area", "month_start"]
    host_months = materialize(_aggregate_host_months(panel))
    rank_window = Window.partitionBy(*market_key).orderBy(desc("revenue"), "host_id")
    top_hosts = (
        host_months.filter("host_id IS NOT NULL AND revenue > 0")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
    )
    market_totals = host_months.groupBy(*market_key).agg(
        F.sum("revenue").alias("market_revenue")
    )
    revenue_share = col("revenue").cast("double") / col("market_revenue").cast("double")
    return top_hosts.join(market_totals, market_key).select(
        *market_key,
        "position",
        "host_id",
        "listings",
        "revenue",
        revenue_share.alias("revenue_share"),
    )


def compute_mortgage_coverage_by_area(
    panel: DataFrame, census_medians: DataFrame
) -> DataFrame:
    """Compute each LGA's share of single-listing hosts whose last-12-month revenue covers a year's median mortgage."""
    single_listing_hosts = (
        filter_last_twelve_months(panel)
        .filter("host_id IS NOT NULL")
        .groupBy("host_id")
        .agg(
            (F.min("listing_id") == F.max("listing_id")).alias("has_one_listing"),
            max_by("lga_code", "month_start").alias("lga_code"),
            total("revenue").alias("revenue"),
        )
        .filter("has_one_listing AND lga_code IS NOT NULL")
    )
    monthly_mortgage = col("median_mortgage_repay_monthly").cast("bigint")
    mortgages = census_medians.filter(monthly_mortgage > 0).select(
        CENSUS_KEY, (monthly_mortgage * 12).alias("annual_mortgage")
    )
    n_covering_hosts = F.sum((col("revenue") >= col("annual_mortgage")).cast("int"))
    return (
        single_listing_hosts.join(
            broadcast_if_small(mortgages),
            census_key("lga_code") == col(CENSUS_KEY),
            "left",
        )
        .groupBy("lga_code")
        .agg(
            count("*").alias("single_listing_hosts"),
            F.max("annual_mortgage").alias("annual_mortgage"),
            n_covering_hosts.alias("covering_hosts"),
            (n_covering_hosts * 100 / count("*")).alias("pct_covering"),
        )
    )


def _aggregate_host_months(panel: DataFrame) -> DataFrame:
    return panel.groupBy("host_id", "area", "month_start").agg(
        count("*").alias("listings"), F.sum("revenue").alias("revenue")
    )
