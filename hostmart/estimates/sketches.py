"""Approximate aggregations that shuffle one small sketch per task and group instead of the input rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    get,
    grouping_id,
    lit,
    lower,
    nullif,
    percentile_approx,
)

from hostmart.ingest.listings import to_raw_listing_text
from hostmart.market.prices import filter_active_priced_listings
from hostmart.schema import MISSING

# Labels for the grouping sets of a cube over (area, delivery_date), indexed by grouping id.
_SCOPES = ["area_delivery", "area", "delivery", "all"]
_PERCENTILES = (10, 50, 90, 99)


def estimate_distinct_hosts_and_listings(
    deliveries: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Estimate distinct hosts and listings with HyperLogLog, by area, by delivery, by both and overall."""
    raw_listings = to_raw_listing_text(deliveries).withColumn(
        "area", lower("listing_neighbourhood")
    )
    approx_counts = (
        approx_count_distinct(nullif(column, lit(MISSING)), relative_error).alias(name)
        for column, name in (("host_id", "hosts"), ("listing_id", "listings"))
    )
    scope = get(lit(_SCOPES), grouping_id().cast("int"))
    return (
        raw_listings.cube("area", "delivery_date")
        .agg(scope.alias("scope"), count("*").alias("row_count"), *approx_counts)
        .select("scope", "area", "delivery_date", "row_count", "hosts", "listings")
    )


def estimate_price_quantiles(panel: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate price percentiles per area and month, and per month (null area), with a rank error of 1 / `accuracy`."""
    quantiles = percentile_approx(
        "price", [percentile / 100 for percentile in _PERCENTILES], accuracy
    )
    return (
        filter_active_priced_listings(panel)
        .groupingSets([["area", "month_start"], ["month_start"]], "area", "month_start")
        .agg(
            count("*").alias("price_count"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(_PERCENTILES)
            ),
        )
    )


def find_heavy_hitter_hosts(
    deliveries: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Return the hosts that account for at least 1 / `inverse_support` of the rows with a non-null host_id.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second pass counts only those
    candidates, so the counts are exact without shuffling the full set of hosts.
    """
    hosts = deliveries.select("host_id").dropna()
    candidates = hosts.freqItems(["host_id"], support=0.8 / inverse_support).first()[0]
    return (
        hosts.filter(col("host_id").isin(candidates))
        .groupBy(col("host_id").cast("string"))
        .agg(
            count("*").alias("estimated_rows"),
            lit(hosts.count()).cast("bigint").alias("total_rows"),
        )
        .filter(col("estimated_rows") * inverse_support >= col("total_rows"))
    )
