"""Silver models: cleaned, typed listings and hosts, and the values that failed to parse."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    explode,
    lit,
    lower,
    struct,
    upper,
    when,
)

from hostmart.conventions import LEGACY_CONVENTIONS, Conventions
from hostmart.functions.months import format_month_label
from hostmart.functions.parsing import (
    AMOUNT_TYPE,
    amount,
    day_first_date,
    iso_date,
    whole_number,
)
from hostmart.functions.text import UNKNOWN, if_missing, is_not_missing
from hostmart.operators.joins import lookup_by_name
from hostmart.schema import COUNT_COLUMNS, LISTING_KEY, SCORE_COLUMNS

ColumnParsers = Mapping[str, Callable[[str], Column]]

# Parsers that convert raw string columns to their target types.
NUMERIC_PARSERS: ColumnParsers = {
    **dict.fromkeys(COUNT_COLUMNS, whole_number),
    **dict.fromkeys(("price", *SCORE_COLUMNS), amount),
}
HOST_PARSERS: ColumnParsers = {"host_since": day_first_date}
ALL_PARSERS: ColumnParsers = {
    "scraped_date": iso_date,
    **HOST_PARSERS,
    **NUMERIC_PARSERS,
}

# Fill value for a missing host_since.
DEFAULT_HOST_SINCE = "01/01/2000"


def with_listing_lga(rows: DataFrame, lga_codes: DataFrame) -> DataFrame:
    """Look up lga_code by listing neighbourhood. Rows fan out if the name matches multiple codes."""
    return lookup_by_name(
        rows, "listing_neighbourhood", lga_codes, "lga_name", "lga_code"
    )


def silver_listing(
    bronze: DataFrame,
    lga_codes: DataFrame,
    conventions: Conventions = LEGACY_CONVENTIONS,
) -> DataFrame:
    """Build typed listing rows, one for each LGA code matching the listing's neighbourhood name."""
    score_sources = {score: score for score in SCORE_COLUMNS}
    if not conventions.own_value_score:
        score_sources["review_scores_value"] = "review_scores_communication"
    if conventions.one_code_per_name:
        lga_codes = lga_codes.groupBy(upper("lga_name").alias("lga_name")).agg(
            F.min("lga_code").alias("lga_code")
        )
    return with_listing_lga(bronze, lga_codes).select(
        "transaction_id",
        "listing_id",
        format_month_label("scraped_date").alias("date"),
        "host_id",
        "lga_code",
        *(
            lower(name).alias(name)
            for name in ("listing_neighbourhood", "property_type", "room_type")
        ),
        _parse_numeric_column("accommodates"),
        _parse_numeric_column("price"),
        "has_availability",
        _parse_numeric_column("availability_30"),
        _parse_numeric_column("number_of_reviews"),
        *(
            if_missing(score, 0, otherwise=amount(source))
            .cast(AMOUNT_TYPE)
            .alias(score)
            for score, source in score_sources.items()
        ),
    )


def with_host_lga(
    bronze: DataFrame, suburbs: DataFrame, lga_codes: DataFrame
) -> DataFrame:
    """Add the host's `place` (the matched suburb's LGA, or host_neighbourhood if unmatched) and its lga_code.

    Rows fan out for every matching entry in the suburb mapping and every matching LGA code.
    """
    joined = lookup_by_name(
        bronze, "host_neighbourhood", suburbs, "suburb_name", "suburb_name", "lga_name"
    )
    place = when(col("suburb_name").isNull(), col("host_neighbourhood")).otherwise(
        col("lga_name")
    )
    return lookup_by_name(
        joined.withColumn("place", place), "place", lga_codes, "lga_name", "lga_code"
    )


def silver_host(
    bronze: DataFrame, suburbs: DataFrame, lga_codes: DataFrame
) -> DataFrame:
    """Clean the host fields of each listing row. The grain is the scrape, not the host."""
    host_since = date_format(day_first_date("host_since"), "dd/MM/yyyy")
    return with_host_lga(bronze, suburbs, lga_codes).select(
        "host_id",
        if_missing("host_name", UNKNOWN).alias("host_name"),
        if_missing("host_since", DEFAULT_HOST_SINCE, otherwise=host_since).alias(
            "host_since"
        ),
        if_missing("host_is_superhost", "f").alias("host_is_superhost"),
        "lga_code",
        if_missing("place", UNKNOWN, otherwise=lower("place")).alias(
            "host_neighbourhood"
        ),
    )


def malformed_cells(rows: DataFrame, readers: ColumnParsers = ALL_PARSERS) -> DataFrame:
    """Return one row per value that fails to parse. Missing values count as malformed only in key columns."""
    error_structs = []
    for name, parse in readers.items():
        is_malformed = (
            parse(name).isNull()
            if name in LISTING_KEY
            else is_not_missing(name) & parse(name).isNull()
        )
        error_structs.append(
            when(
                is_malformed,
                struct(lit(name).alias("column_name"), col(name).alias("raw_value")),
            )
        )
    parse_errors = rows.select(
        *LISTING_KEY, explode(array(*error_structs)).alias("cell")
    )
    return parse_errors.filter("cell IS NOT NULL").select(*LISTING_KEY, "cell.*")


def _parse_numeric_column(name: str) -> Column:
    return NUMERIC_PARSERS[name](name).alias(name)
