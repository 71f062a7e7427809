"""Supply, revenue and demographic metrics per area, computed from the monthly panel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    lag,
    lead,
    lit,
    rank,
    try_divide,
    when,
)

from hostmart.functions.arithmetic import mean_amount, percent_change, total
from hostmart.functions.text import census_key
from hostmart.market.panel import filter_last_twelve_months, get_latest_month
from hostmart.operators.joins import broadcast_if_small
from hostmart.operators.numbering import with_global_row_number
from hostmart.operators.quantiles import group_histogram, quantile
from hostmart.schema import CENSUS_KEY, LISTING_TYPE_COLUMNS
from hostmart.sources.scratch import materialize

_AREA_MONTH_KEY = ["area", "month_start"]
_YOUNG_ADULT_AGE_COLUMNS = ("age_20_24_yr_p", "age_25_34_yr_p")
_SENIOR_AGE_COLUMNS = ("age_65_74_yr_p", "age_75_84_yr_p", "age_85ov_p")


def compute_monthly_trend(panel: DataFrame) -> DataFrame:
    """Aggregate listings, hosts, median price, stays and revenue by area and month, with month-over-month changes."""
    active_price = when(col("is_active"), col("price")).alias("price")
    histogram = panel.groupBy(*_AREA_MONTH_KEY, active_price).agg(
        F.count("*").alias("listings"),
        count_if("is_active").alias("active"),
        F.sum("stays").alias("stays"),
        F.sum("revenue").alias("revenue"),
    )
    listing_metrics = group_histogram(
        histogram, _AREA_MONTH_KEY, "price", "listings"
    ).agg(
        F.sum("listings").alias("listings"),
        F.sum("active").alias("active_listings"),
        quantile("price", "0.5").cast("double").alias("median_price"),
        coalesce(F.sum("stays"), lit(0)).alias("stays"),
        total("revenue").alias("revenue"),
    )
    host_metrics = (
        panel.filter("host_id IS NOT NULL")
        .groupBy(*_AREA_MONTH_KEY, "host_id")
        .agg(F.max("is_superhost").cast("int").alias("is_superhost"))
        .groupBy(*_AREA_MONTH_KEY)
        .agg(F.count("*").alias("hosts"), avg("is_superhost").alias("superhost_rate"))
    )
    return listing_metrics.join(host_metrics, _AREA_MONTH_KEY, "left").select(
        *_AREA_MONTH_KEY,
        "listings",
        "active_listings",
        coalesce("hosts", lit(0)).alias("hosts"),
        "superhost_rate",
        "median_price",
        "stays",
        "revenue",
        percent_change(
            col("active_listings"), _previous_month_value("active_listings", "area")
        ).alias("pct_change_active"),
        percent_change(col("revenue"), _previous_month_value("revenue", "area")).alias(
            "pct_change_revenue"
        ),
    )


def compute_listing_churn(panel: DataFrame) -> DataFrame:
    """Count new, continued, returned, activated, deactivated and leaving listings per area and month."""
    listing_window = Window.partitionBy("listing_id").orderBy("month_start")
    is_active = col("is_active")
    was_active = col("was_active")
    is_new = col("is_new")
    transitions = panel.withColumns(
        {
            "is_new": lag("month_start").over(listing_window).isNull(),
            "was_active": _previous_month_value("is_active", "listing_id"),
            "leaves": ~lead("month_start")
            .over(listing_window)
            .eqNullSafe(add_months("month_start", 1)),
        }
    )
    churn = materialize(
        transitions.groupBy(*_AREA_MONTH_KEY).agg(
            F.count("*").alias("listings"),
            count_if(is_new).alias("new_listings"),
            F.count(was_active).alias("continued_listings"),
            count_if(~is_new & was_active.isNull()).alias("returned_listings"),
            count_if(is_active & ~was_active).alias("activated"),
            count_if(was_active & ~is_active).alias("deactivated"),
            count_if("leaves").alias("leaving_listings"),
        )
    )
    is_before_latest_month = col("month_start") < get_latest_month(churn)
    return churn.withColumn(
        "leaving_listings", when(is_before_latest_month, col("leaving_listings"))
    )


def get_top_listing_types_per_area(panel: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top listing types by total stays in each area, including ties."""
    rank_window = Window.partitionBy("area").orderBy(desc("total_stays"))
    return (
        panel.filter("is_active AND stays IS NOT NULL")
        .groupBy("area", *LISTING_TYPE_COLUMNS)
        .agg(
            F.sum("stays").alias("total_stays"),
            count_distinct("listing_id").alias("listings"),
            avg("stays").alias("avg_stays"),
        )
        .withColumn("stays_rank", rank().over(rank_window))
        .filter(col("stays_rank") <= top_n)
        .withColumn("stays_rank", col("stays_rank").cast("bigint"))
    )


def rank_areas_with_demographics(
    panel: DataFrame, census_counts: DataFrame, census_medians: DataFrame
) -> DataFrame:
    """Rank LGAs by revenue per active listing over the last twelve months, adding supply per capita and age profile."""
    active_revenue = when(col("is_active"), col("revenue"))
    area_metrics = materialize(
        filter_last_twelve_months(panel)
        .filter("lga_code IS NOT NULL")
        .groupBy("lga_code")
        .agg(
            count_distinct("listing_id").alias("listings"),
            mean_amount(F.sum(active_revenue), F.count(active_revenue)).alias(
                "revenue_per_active"
            ),
        )
    )
    revenue_counts = area_metrics.groupBy("revenue_per_active").count()
    ranks = with_global_row_number(
        revenue_counts,
        [desc_nulls_last("revenue_per_active")],
        "revenue_rank",
        copies="count",
    )
    return (
        area_metrics.join(ranks, "revenue_per_active", "left")
        .withColumn(CENSUS_KEY, census_key("lga_code"))
        .join(broadcast_if_small(census_counts), CENSUS_KEY, "left")
        .join(broadcast_if_small(census_medians), CENSUS_KEY, "left")
        .select(
            *area_metrics.columns,
            "revenue_rank",
            _per_resident(col("listings") * 1000).alias("listings_per_1000"),
            _per_resident(*map(col, _YOUNG_ADULT_AGE_COLUMNS)).alias("share_20_34"),
            _per_resident(*map(col, _SENIOR_AGE_COLUMNS)).alias("share_65_plus"),
            "median_age_persons",
            "average_household_size",
        )
    )


def _previous_month_value(column: str, key: str) -> Column:
    """Return `column` from the previous calendar month for the same key, or null if there is no such row."""
    window = Window.partitionBy(key).orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return when(is_consecutive, lag(column).over(window))


def _per_resident(*counts: Column) -> Column:
    return try_divide(sum(count.cast("double") for count in counts), col("tot_p_p"))
