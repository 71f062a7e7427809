"""Data quality checks on the place names used in geography lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, upper

from hostmart.functions.text import is_not_missing
from hostmart.operators.joins import broadcast_if_small
from hostmart.operators.spelling import find_closest_matches
from hostmart.sources.scratch import materialize


def find_unmatched_places(
    bronze: DataFrame, suburbs: DataFrame, lga_codes: DataFrame
) -> DataFrame:
    """Return listing and host neighbourhoods with no lookup match, with affected row, listing and host counts."""
    return (
        _find_unmatched_references(bronze, suburbs, lga_codes)
        .groupBy("role", "place")
        .agg(
            count("*").alias("row_count"),
            count_distinct("listing_id").alias("listings"),
            count_distinct("host_id").alias("hosts"),
            F.max("updated_at").alias("last_seen"),
        )
    )


def suggest_place_names(
    bronze: DataFrame, suburbs: DataFrame, lga_codes: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest suburb name for each unmatched host neighbourhood; null if none is within `max_distance`."""
    unmatched_df = _find_unmatched_references(bronze, suburbs, lga_codes).filter(
        "role = 'host'"
    )
    places = materialize(
        unmatched_df.groupBy(col("place").alias("name")).agg(
            count("*").alias("row_count")
        )
    )
    suburb_names = (
        suburbs.select(upper("suburb_name").alias("word")).dropna().distinct()
    )
    return places.join(
        find_closest_matches(places, suburb_names, max_distance), "name", "left"
    ).selectExpr("name AS place", "row_count", "word AS suggestion", "distance")


def find_ambiguous_suburbs(bronze: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Return duplicate suburb names in the lookup table and the number of extra host rows caused by join fan-out."""
    duplicate_suburbs = (
        suburbs.groupBy(upper("suburb_name").alias("suburb_name"))
        .agg(
            count("*").alias("map_rows"),
            count_distinct(upper("lga_name")).alias("lga_count"),
        )
        .filter("suburb_name IS NOT NULL AND map_rows > 1")
    )
    affected_counts = (
        bronze.select(upper("host_neighbourhood").alias("suburb_name"), "host_id")
        .join(broadcast_if_small(duplicate_suburbs), "suburb_name", "left_semi")
        .groupBy("suburb_name")
        .agg(
            count("*").alias("affected_rows"),
            count_distinct("host_id").alias("affected_hosts"),
        )
    )
    return (
        duplicate_suburbs.join(affected_counts, "suburb_name", "left")
        .fillna(0)
        .withColumn("extra_rows", col("affected_rows") * (col("map_rows") - 1))
    )


def _find_unmatched_references(
    bronze: DataFrame, suburbs: DataFrame, lga_codes: DataFrame
) -> DataFrame:
    """Return every unmatched place reference. Listings must match an LGA; hosts may match an LGA or a suburb."""
    known_places = lga_codes.selectExpr(
        "explode(array('listing', 'host')) AS role", "upper(lga_name) AS place"
    ).union(suburbs.selectExpr("'host'", "upper(suburb_name)"))
    neighbourhood_cols = [
        col("listing_neighbourhood").alias("listing"),
        col("host_neighbourhood").alias("host"),
    ]
    return (
        bronze.unpivot(
            ["listing_id", "host_id", "updated_at"], neighbourhood_cols, "role", "name"
        )
        .filter(is_not_missing("name"))
        .withColumn("place", upper("name"))
        .join(broadcast_if_small(known_places), ["role", "place"], "left_anti")
    )
