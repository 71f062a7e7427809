"""The three monthly marts. They are published as views, so building one does not trigger a Spark job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from hostmart.conventions import LEGACY_CONVENTIONS, Conventions
from hostmart.functions.arithmetic import (
    COUNT_TYPE,
    TOTAL_TYPE,
    percent_change,
    rounded_ratio,
    truncated_percent_change,
)
from hostmart.functions.months import month_sort_key
from hostmart.models.kpis import compute_listing_kpis
from hostmart.schema import LISTING_TYPE_COLUMNS

_NEIGHBOURHOOD_KEY = ("listing_neighbourhood", "lga_code")
_PREVIOUS_COUNT_COLUMNS = ("prev_active_listings", "prev_inactive_listings")
_PCT_CHANGE_COLUMNS = ("pct_change_active_listings", "pct_change_inactive_listings")
_PRICE_AND_HOST_COLUMNS = (
    "active_listing_rate",
    "min_price",
    "max_price",
    "median_price",
    "avg_price",
    "distinct_hosts",
    "superhost_rate",
    "avg_review_score",
)
_REVENUE_COLUMNS = (
    "total_stays",
    "total_estimated_revenue",
    "avg_estimated_revenue_per_active_listing",
)


def compute_neighbourhood_kpis(
    listings: DataFrame, hosts: DataFrame, conventions: Conventions = LEGACY_CONVENTIONS
) -> DataFrame:
    """Compute the shared monthly KPIs per listing neighbourhood and LGA code."""
    return _with_integer_counts(
        compute_listing_kpis(listings, hosts, _NEIGHBOURHOOD_KEY, conventions)
    )


def mart_listing_neighbourhood(
    listings: DataFrame, hosts: DataFrame, conventions: Conventions = LEGACY_CONVENTIONS
) -> DataFrame:
    """Build the published mart from `compute_neighbourhood_trends`, sorted and with counts cast to bigint."""
    mart = _with_integer_counts(
        compute_neighbourhood_trends(listings, hosts, conventions)
    )
    return _sort_mart(mart, ["listing_neighbourhood"], conventions)


def compute_neighbourhood_trends(
    listings: DataFrame, hosts: DataFrame, conventions: Conventions = LEGACY_CONVENTIONS
) -> DataFrame:
    """Compute monthly KPIs per neighbourhood, with changes in active and inactive listings. Counts are decimals.

    Under the legacy conventions, changes are keyed by neighbourhood name and month. If a name maps to several
    LGA codes, each code's row therefore fans out to one row for every code's changes.
    """
    neighbourhood_window = Window.partitionBy(
        *(
            _NEIGHBOURHOOD_KEY
            if conventions.one_code_per_name
            else ["listing_neighbourhood"]
        )
    )
    month = _month_sort_key(conventions)
    kpis = compute_listing_kpis(listings, hosts, _NEIGHBOURHOOD_KEY, conventions)
    change_columns = (
        name if conventions.exact_changes else coalesce(name, lit(0)).alias(name)
        for name in _PCT_CHANGE_COLUMNS
    )
    trends = _with_monthly_changes(
        kpis,
        neighbourhood_window.orderBy(month, asc_nulls_last("lga_code")),
        conventions,
    )
    trends = trends.withColumn(
        "changes", struct("prev_active_listings", *change_columns)
    )
    if not conventions.one_code_per_name:
        # Explode on the number of codes only, so that a row count does not evaluate any KPIs.
        same_month_window = neighbourhood_window.orderBy(month).rangeBetween(0, 0)
        trends = (
            trends.withColumns(
                {
                    "changes": collect_list("changes").over(same_month_window),
                    "codes": count("*").over(same_month_window),
                }
            )
            .withColumn("code", explode(sequence(lit(0), col("codes") - 1)))
            .withColumn("changes", col("changes")[col("code")])
        )
    return trends.select(
        *_NEIGHBOURHOOD_KEY,
        "month_year",
        "changes.prev_active_listings",
        "active_listings",
        *_PRICE_AND_HOST_COLUMNS,
        *(f"changes.{name}" for name in _PCT_CHANGE_COLUMNS),
        *_REVENUE_COLUMNS,
    )


def mart_property_type(
    listings: DataFrame, hosts: DataFrame, conventions: Conventions = LEGACY_CONVENTIONS
) -> DataFrame:
    """Build the monthly KPI mart per listing type. Previous counts are null when `accommodates` is null."""
    previous_counts = (
        when(col("accommodates").isNotNull(), col(name)).alias(name)
        for name in _PREVIOUS_COUNT_COLUMNS
    )
    mart = _compute_listing_type_kpis(listings, hosts, conventions).select(
        *LISTING_TYPE_COLUMNS,
        "month_year",
        *_PRICE_AND_HOST_COLUMNS,
        *previous_counts,
        *_REVENUE_COLUMNS,
    )
    return _sort_mart(_with_integer_counts(mart), LISTING_TYPE_COLUMNS, conventions)


def compute_property_type_changes(
    listings: DataFrame, hosts: DataFrame, conventions: Conventions = LEGACY_CONVENTIONS
) -> DataFrame:
    """Compute month-over-month changes in active and inactive listings per listing type (null if undefined)."""
    return _with_integer_counts(
        _compute_listing_type_kpis(listings, hosts, conventions)
    ).select(
        *LISTING_TYPE_COLUMNS,
        "month_year",
        "active_listings",
        "inactive_listings",
        *_PREVIOUS_COUNT_COLUMNS,
        *_PCT_CHANGE_COLUMNS,
    )


def mart_host_neighbourhood(
    hosts: DataFrame, facts: DataFrame, conventions: Conventions = LEGACY_CONVENTIONS
) -> DataFrame:
    """Count hosts and sum their nightly prices per month, under every neighbourhood ever recorded for each host.

    Both sides are pre-aggregated, so even the largest host yields only one joined row per neighbourhood and month.
    """
    weight = lit(1) if conventions.count_hosts_once else count("*")
    host_neighbourhoods = hosts.groupBy("host_id", "host_neighbourhood").agg(
        weight.alias("weight")
    )
    monthly_prices = facts.groupBy("host_id", col("date").alias("month_year")).agg(
        F.sum("price").alias("prices")
    )
    revenue = F.sum(col("prices") * col("weight")).cast(TOTAL_TYPE)
    mart = (
        host_neighbourhoods.join(monthly_prices, "host_id")
        .groupBy("host_neighbourhood", "month_year")
        .agg(
            count("*").alias("num_distinct_hosts"),
            revenue.alias("total_estimated_revenue"),
            rounded_ratio(revenue, count("*")).alias("estimated_revenue_per_host"),
        )
    )
    return _sort_mart(mart, ["host_neighbourhood"], conventions)


def _compute_listing_type_kpis(
    listings: DataFrame, hosts: DataFrame, conventions: Conventions
) -> DataFrame:
    window = Window.partitionBy(*LISTING_TYPE_COLUMNS).orderBy(
        _month_sort_key(conventions)
    )
    return _with_monthly_changes(
        compute_listing_kpis(listings, hosts, LISTING_TYPE_COLUMNS, conventions),
        window,
        conventions,
    )


def _with_monthly_changes(
    kpis: DataFrame, window: WindowSpec, conventions: Conventions
) -> DataFrame:
    """Add previous-month counts and percent changes, with the previous month defined by `conventions`."""
    month = _month_sort_key(conventions)
    is_consecutive = (
        lag(month).over(window) == add_months(month, -1)
        if conventions.calendar_months
        else lit(True)
    )
    compute_change = (
        percent_change if conventions.exact_changes else truncated_percent_change
    )
    count_columns = ("active_listings", "inactive_listings")
    return (
        kpis.withColumn(
            "inactive_listings", col("total_listings") - col("active_listings")
        )
        .withColumns(
            {
                f"prev_{name}": when(is_consecutive, lag(name).over(window))
                for name in count_columns
            }
        )
        .withColumns(
            {
                f"pct_change_{name}": compute_change(col(name), col(f"prev_{name}"))
                for name in count_columns
            }
        )
    )


def _with_integer_counts(df: DataFrame) -> DataFrame:
    """Cast decimal counts to bigint. An overflow raises an error only when the affected column is read."""
    return df.withColumns(
        {
            name: col(name).cast("bigint")
            for name, dtype in df.dtypes
            if dtype == COUNT_TYPE
        }
    )


def _month_sort_key(conventions: Conventions) -> Column:
    return month_sort_key(col("month_year"), conventions)


def _sort_mart(
    mart: DataFrame, group_keys: Sequence[str], conventions: Conventions
) -> DataFrame:
    return mart.orderBy(*map(asc_nulls_last, group_keys), _month_sort_key(conventions))
