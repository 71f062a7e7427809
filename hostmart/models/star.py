"""Gold-layer star schema. The listing and host dimensions are the silver models, unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower, right

from hostmart.operators.joins import broadcast_if_small, lookup_by_name
from hostmart.operators.numbering import with_global_row_number
from hostmart.schema import CENSUS_COUNTS, CENSUS_KEY, CENSUS_MEDIANS

FACT_COLUMNS = (
    "listing_id",
    "date",
    "host_id",
    "accommodates",
    "price",
    "lga_code",
    "property_id",
    "room_id",
)


def dim_lga(counts: DataFrame, medians: DataFrame, lga_codes: DataFrame) -> DataFrame:
    """Build one row per LGA in the census counts, with its five-digit code, lowercase name and medians."""
    return (
        counts.join(broadcast_if_small(medians), CENSUS_KEY, "left")
        .withColumn("lga_code", right(CENSUS_KEY, lit(5)))
        .join(broadcast_if_small(lga_codes), "lga_code", "left")
        .selectExpr(
            "lga_code", "lower(lga_name) AS lga_name", *CENSUS_COUNTS, *CENSUS_MEDIANS
        )
    )


def dim_suburb(suburbs: DataFrame, lga_codes: DataFrame) -> DataFrame:
    """Build the suburb dimension with lowercase names, one row per suburb and code matching its LGA name."""
    return lookup_by_name(
        suburbs, "lga_name", lga_codes, "lga_name", "lga_code"
    ).select(
        "suburb_id",
        "lga_code",
        *(lower(name).alias(name) for name in ("lga_name", "suburb_name"))
    )


def dim_property_type(snapshot: DataFrame) -> DataFrame:
    """Assign a surrogate key to each distinct property type spelling in the listing snapshot."""
    return _build_lookup_dimension(snapshot, "property_type", "property_id")


def dim_room_type(bronze: DataFrame) -> DataFrame:
    """Assign a surrogate key to each distinct room type spelling, including those in late-arriving rows."""
    return _build_lookup_dimension(bronze, "room_type", "room_id")


def fact_listing(
    listings: DataFrame, property_types: DataFrame, room_types: DataFrame
) -> DataFrame:
    """Build the fact table of distinct monthly listing records, with foreign keys to the dimensions.

    Every host_id exists in the host dimension, so it needs no join. Repartitioning by listing co-locates each
    listing's months, which improves compression.
    """
    return (
        listings.join(broadcast_if_small(property_types), "property_type", "left")
        .join(broadcast_if_small(room_types), "room_type", "left")
        .select(*FACT_COLUMNS)
        .repartition("listing_id")
        .distinct()
    )


def _build_lookup_dimension(df: DataFrame, value_col: str, id_col: str) -> DataFrame:
    numbered_values = with_global_row_number(
        df.select(value_col).distinct(), [value_col], id_col
    )
    return numbered_values.select(id_col, lower(value_col).alias(value_col))
