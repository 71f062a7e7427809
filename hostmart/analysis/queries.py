"""Entry points that run each analyst query ad hoc against the sources in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from hostmart.analysis import questions
from hostmart.models.direct import REVENUE_INPUTS, DirectModels
from hostmart.models.marts import compute_neighbourhood_trends
from hostmart.schema import LISTING_TYPE_COLUMNS


def top_bottom_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census profiles of the top three and bottom three areas by revenue."""
    models = DirectModels(spark, data_dir, shared=REVENUE_INPUTS)
    return questions.top_bottom_areas(
        _build_neighbourhood_mart(models), models["dim_lga"]
    )


def revenue_age_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly neighbourhood revenue with the median age of residents."""
    models = DirectModels(spark, data_dir, shared=REVENUE_INPUTS)
    return questions.revenue_correlations(
        _build_neighbourhood_mart(models), models["dim_lga"], questions.AGE_CORRELATION
    )


def revenue_census_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly neighbourhood revenue with median age, mortgage, household income and rent."""
    models = DirectModels(spark, data_dir, shared=REVENUE_INPUTS)
    return questions.revenue_correlations(
        _build_neighbourhood_mart(models), models["dim_lga"]
    )


def best_listing_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total stays per listing type in the top five neighbourhoods by revenue per active listing."""
    models = DirectModels(spark, data_dir, shared=REVENUE_INPUTS + LISTING_TYPE_COLUMNS)
    return questions.best_listing_mix(
        _build_neighbourhood_mart(models), models["dim_listing"]
    )


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count multi-listing hosts by whether their listings are in one LGA or several."""
    return questions.host_concentration(DirectModels(spark, data_dir)["dim_listing"])


def distinct_host_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct hosts in the listing dimension."""
    return questions.distinct_host_count(
        DirectModels(spark, data_dir)["bronze_listing"]
    )


def mortgage_coverage_top_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top area by share of single-observation listings whose revenue covers the annual median mortgage."""
    models = DirectModels(spark, data_dir)
    return questions.mortgage_coverage_top_area(
        models["dim_listing"], models["dim_lga"]
    )


def _build_neighbourhood_mart(models: DirectModels) -> DataFrame:
    return compute_neighbourhood_trends(models["dim_listing"], models["dim_host"])
