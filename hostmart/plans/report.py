"""Analyst report that answers all recurring business questions from one snapshot of the gold layer."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from hostmart.analysis import questions
from hostmart.conventions import LEGACY_CONVENTIONS, Conventions
from hostmart.models.marts import compute_neighbourhood_trends
from hostmart.models.stored import StoredModels
from hostmart.operators.joins import estimated_bytes
from hostmart.session import tune_partitioning, run_concurrently
from hostmart.sources.scratch import materialize
from hostmart.sources.stored_table import StoredTable
from hostmart.sources.warehouse import Warehouse

REPORT_TABLES = ("dim_listing", "dim_host", "dim_lga")

_MART_COLUMNS = (
    "listing_neighbourhood",
    "month_year",
    "active_listings",
    "total_estimated_revenue",
)


def write_report(
    warehouse: Warehouse, output_dir: str, conventions: Conventions = LEGACY_CONVENTIONS
) -> DataFrame:
    """Write each query result to the table `<output_dir>/<question>`.

    Returns each table's row and column counts as read back, and a `path` that any Parquet reader can load.
    """
    spark = warehouse.spark
    gold = StoredModels(warehouse, conventions)
    listings = gold["dim_listing"]
    lgas = gold["dim_lga"]
    tune_partitioning(spark, estimated_bytes(listings))
    mart = materialize(
        compute_neighbourhood_trends(listings, gold["dim_host"], conventions).select(
            *_MART_COLUMNS
        )
    )
    queries = {
        "top_bottom_areas": partial(
            questions.top_bottom_areas, mart, lgas, conventions=conventions
        ),
        "revenue_age_correlation": partial(
            questions.revenue_correlations, mart, lgas, questions.AGE_CORRELATION
        ),
        "revenue_census_correlations": partial(
            questions.revenue_correlations, mart, lgas
        ),
        "best_listing_mix": partial(questions.best_listing_mix, mart, listings),
        "host_concentration": partial(questions.host_concentration, listings),
        "distinct_host_count": partial(questions.distinct_host_count, listings),
        "mortgage_coverage_top_area": partial(
            questions.mortgage_coverage_top_area,
            listings,
            lgas,
            conventions=conventions,
        ),
    }

    def write_result(question: str) -> DataFrame:
        table = StoredTable(spark, f"{output_dir}/{question}")
        written_df = table.replace(queries[question]())
        return written_df.agg(
            lit(question).alias("question"),
            count("*").alias("row_count"),
            lit(len(written_df.columns)).alias("column_count"),
            lit(table.parquet_path).alias("path"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(write_result, question) for question in queries)
        ),
    )
