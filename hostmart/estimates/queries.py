"""Entry points that run each estimate ad hoc against the sources in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from hostmart.estimates import sketches
from hostmart.estimates.delisting import score_latest_labelled_month
from hostmart.estimates.price_index import compute_like_for_like_index
from hostmart.estimates.price_model import FEATURES, predict_latest_prices
from hostmart.estimates.regression import fit_revenue_regression
from hostmart.estimates.segments import FEATURE_TRANSFORMS, segment_listings
from hostmart.market.panel import PANEL_KEY, build_panel_from_sources
from hostmart.sources.scratch import materialize
from hostmart.sources.source_files import DELIVERIES, read_table


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct host and listing counts per neighbourhood, per delivery and overall."""
    return sketches.estimate_distinct_hosts_and_listings(
        read_table(spark, data_dir, DELIVERIES)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nightly price percentiles per area and month, and for the whole market."""
    return sketches.estimate_price_quantiles(build_panel_from_sources(spark, data_dir))


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with at least 0.5% of all delivered rows. These heavy hitters dominate the weighted marts."""
    return sketches.find_heavy_hitter_hosts(read_table(spark, data_dir, DELIVERIES))


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per room type that tracks the same listings over time."""
    return compute_like_for_like_index(build_panel_from_sources(spark, data_dir))


def revenue_census_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple regression of monthly listing revenue on listing size and four census medians."""
    panel = build_panel_from_sources(spark, data_dir, lga_codes=True)
    return fit_revenue_regression(panel, read_table(spark, data_dir, "census_g02"))


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's price in the latest month from location and listing type, training on earlier months."""
    panel = build_panel_from_sources(spark, data_dir).select(
        *PANEL_KEY, *FEATURES, "price"
    )
    return predict_latest_prices(materialize(panel))


def delisting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's next-month delisting probability, for the latest month with a known outcome."""
    return score_latest_labelled_month(build_panel_from_sources(spark, data_dir))


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current active listings into five segments by price, size, stays and reviews."""
    panel = build_panel_from_sources(spark, data_dir).select(
        *PANEL_KEY, "is_active", *FEATURE_TRANSFORMS
    )
    return segment_listings(materialize(panel))
