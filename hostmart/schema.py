"""Columns, keys and schemas of the sources and raw tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from hostmart.errors import MissingColumnsError

# Sentinel for missing values in the raw listing table, which holds no nulls.
MISSING = "NaN"
MAX_TEXT_LENGTH = 255

# The columns of a listing file, in file order.
LISTING_COLUMNS = (
    "listing_id",
    "scrape_id",
    "scraped_date",
    "host_id",
    "host_name",
    "host_since",
    "host_is_superhost",
    "host_neighbourhood",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "price",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
)
LISTING_HEADER = tuple(name.upper() for name in LISTING_COLUMNS)
ID_COLUMNS = ("listing_id", "scrape_id", "host_id")
COUNT_COLUMNS = ("accommodates", "availability_30", "number_of_reviews")
SCORE_COLUMNS = tuple(
    name for name in LISTING_COLUMNS if name.startswith("review_scores_")
)

LISTING_KEY = ("listing_id", "scraped_date")
LISTING_TYPE_COLUMNS = ("property_type", "room_type", "accommodates")
DELIVERY_FILE_KEY = ("delivery_date", "source_file")
ARRIVAL_ORDER = (*DELIVERY_FILE_KEY, "line_no")

CENSUS_KEY = "lga_code_2016"

# Topics of census table G01. Each is counted for males, females and persons.
CENSUS_TOPICS = (
    "tot_p",
    "age_0_4_yr",
    "age_5_14_yr",
    "age_15_19_yr",
    "age_20_24_yr",
    "age_25_34_yr",
    "age_35_44_yr",
    "age_45_54_yr",
    "age_55_64_yr",
    "age_65_74_yr",
    "age_75_84_yr",
    "age_85ov",
    "counted_census_night_home",
    "count_census_nt_ewhere_aust",
    "indigenous_psns_aboriginal",
    "indig_psns_torres_strait_is",
    "indig_bth_abor_torres_st_is",
    "indigenous_p_tot",
    "birthplace_australia",
    "birthplace_elsewhere",
    "lang_spoken_home_eng_only",
    "lang_spoken_home_oth_lang",
    "australian_citizen",
    "age_psns_att_educ_inst_0_4",
    "age_psns_att_educ_inst_5_14",
    "age_psns_att_edu_inst_15_19",
    "age_psns_att_edu_inst_20_24",
    "age_psns_att_edu_inst_25_ov",
    "high_yr_schl_comp_yr_12_eq",
    "high_yr_schl_comp_yr_11_eq",
    "high_yr_schl_comp_yr_10_eq",
    "high_yr_schl_comp_yr_9_eq",
    "high_yr_schl_comp_yr_8_belw",
    "high_yr_schl_comp_d_n_g_sch",
    "count_psns_occ_priv_dwgs",
    "count_persons_other_dwgs",
)
CENSUS_COUNTS = tuple(f"{topic}_{sex}" for topic in CENSUS_TOPICS for sex in "mfp")

# Measures of census table G02, in the order of the published file.
CENSUS_MEDIANS = (
    "median_age_persons",
    "median_mortgage_repay_monthly",
    "median_tot_prsnl_inc_weekly",
    "median_rent_weekly",
    "median_tot_fam_inc_weekly",
    "average_num_psns_per_bedroom",
    "median_tot_hhd_inc_weekly",
    "average_household_size",
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_ARRIVAL_FIELDS = [
    StructField("delivery_date", DateType()),
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
]

DELIVERY_SCHEMA = StructType(
    [
        StructField(name, LongType() if name in ID_COLUMNS else StringType())
        for name in LISTING_COLUMNS
    ]
    + _ARRIVAL_FIELDS
)

RAW_SCHEMAS = {
    "listing": StructType(
        _fields(StringType(), *LISTING_COLUMNS)
        + _ARRIVAL_FIELDS
        + _fields(StringType(), "scrape_month")
    ),
    "lga_codes": StructType(_fields(StringType(), "lga_code", "lga_name")),
    "lga_suburbs": StructType(_fields(StringType(), "lga_name", "suburb_name")),
    "census_g01": StructType(
        _fields(StringType(), CENSUS_KEY) + _fields(IntegerType(), *CENSUS_COUNTS)
    ),
    "census_g02": StructType(
        _fields(StringType(), CENSUS_KEY) + _fields(IntegerType(), *CENSUS_MEDIANS)
    ),
}


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from `df`, ignoring case. Names in `required` must be lowercase."""
    present = {name.lower() for name in df.columns}
    return [name for name in required if name not in present]


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise MissingColumnsError if `df` lacks any required columns, listing all of them."""
    if missing := missing_columns(df, required):
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )
