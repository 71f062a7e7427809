"""Monthly KPIs shared by both listing marts.

Under the legacy conventions, KPIs are defined over a many-to-many join of listing rows and host rows. A host with
n rows would fan out to n * n rows, so that join is avoided: each listing row is weighted by its host's row count,
and all KPIs, including the median, come from a single weighted price histogram. Weighted counts grow quadratically
with the largest host's row count, so they use a decimal type.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, row_number, when

from hostmart.conventions import LEGACY_CONVENTIONS, Conventions
from hostmart.functions.arithmetic import (
    COUNT_TYPE,
    TOTAL_TYPE,
    booked_nights,
    rounded_ratio,
)
from hostmart.functions.text import is_flag_true
from hostmart.operators.quantiles import group_histogram, quantile


def host_weights(hosts: DataFrame) -> DataFrame:
    """Count total rows (`weight`) and superhost rows (`superhost_weight`) per host_id."""
    return hosts.groupBy("host_id").agg(
        count("*").alias("weight"),
        count_if(is_flag_true("host_is_superhost")).alias("superhost_weight"),
    )


def compute_listing_kpis(
    listings: DataFrame,
    hosts: DataFrame,
    group_by: Sequence[str],
    conventions: Conventions = LEGACY_CONVENTIONS,
) -> DataFrame:
    """Compute activity, price, host, review, stay and revenue KPIs by month and the `group_by` columns."""
    group_keys = [*group_by, "month_year"]
    listings = listings.withColumnRenamed("date", "month_year")
    histogram = _build_price_histogram(
        listings, host_weights(hosts), group_keys, conventions
    )
    # Inactive rows contribute 0, so revenue is null only if every row in the group is active and lacks price or stays.
    revenue = coalesce(
        F.sum(col("price") * col("stays")), when(F.sum("all") > F.sum("active"), lit(0))
    ).cast(TOTAL_TYPE)
    priced_count = F.sum(when(col("price").isNotNull(), col("active")))
    return group_histogram(histogram, group_keys, "price", "active").agg(
        F.sum("all").alias("total_listings"),
        F.sum("active").alias("active_listings"),
        (F.sum("active") * 100.0 / F.sum("all")).alias("active_listing_rate"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        quantile("price", "0.5").cast("double").alias("median_price"),
        rounded_ratio(F.sum(col("price") * col("active")), priced_count).alias(
            "avg_price"
        ),
        F.sum("hosts").alias("distinct_hosts"),
        rounded_ratio(F.sum("superhost"), F.sum("hosts")).alias("superhost_rate"),
        rounded_ratio(F.sum("ratings"), F.sum("rated") * 100).alias("avg_review_score"),
        F.sum("stays").alias("total_stays"),
        revenue.alias("total_estimated_revenue"),
        rounded_ratio(revenue, F.sum("active")).alias(
            "avg_estimated_revenue_per_active_listing"
        ),
    )


def _build_price_histogram(
    listings: DataFrame,
    weights: DataFrame,
    group_keys: Sequence[str],
    conventions: Conventions,
) -> DataFrame:
    """Compute weighted sums per group and price. Inactive rows go in the null price bucket; ratings are scaled by 100.

    Rows are pre-aggregated per host to limit skew: no host contributes more rows to the join than the histogram has.
    Each host is counted at its first price in a group, reusing the join's partitioning. The window sorts by the
    group keys first because similar adjacent rows compress better in the next shuffle.
    """
    is_active = is_flag_true("has_availability")
    rating = when(is_active, (col("review_scores_rating") * 100).cast("bigint"))
    aggregations = {
        "all": count("*"),
        "active": count_if(is_active),
        "rated": count(rating),
        "ratings": F.sum(rating),
        "stays": F.sum(
            when(is_active, booked_nights(col("availability_30"))).otherwise(0)
        ),
    }
    host_totals = listings.groupBy(
        "host_id", *group_keys, when(is_active, col("price")).alias("price")
    ).agg(*(expr.alias(name) for name, expr in aggregations.items()))
    is_first = (
        row_number().over(Window.partitionBy(*group_keys, "host_id").orderBy("price"))
        == 1
    )
    weight, superhost_weight = coalesce("weight", lit(1)), coalesce(
        "superhost_weight", lit(0)
    )
    superhost_count = superhost_weight.cast(COUNT_TYPE) * col("all")
    if conventions.count_hosts_once:
        weight, superhost_count = lit(1), (
            col("is_first") & (superhost_weight > 0)
        ).cast("int")
    return (
        host_totals.join(weights, "host_id", "left")
        .withColumn("is_first", is_first)
        .groupBy(*group_keys, "price")
        .agg(
            *(
                F.sum(col(name) * weight.cast(COUNT_TYPE)).alias(name)
                for name in aggregations
            ),
            count_if("is_first").alias("hosts"),
            F.sum(superhost_count).alias("superhost"),
        )
    )
