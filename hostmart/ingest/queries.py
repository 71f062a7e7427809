"""Standalone queries that load the sources in `data_dir` into a temporary warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hostmart.ingest import landing, lookups
from hostmart.ingest.listings import load_deliveries
from hostmart.ingest.strict import append_files_atomically
from hostmart.schema import LISTING_COLUMNS
from hostmart.session import run_concurrently
from hostmart.sources.filesystem import FileSystem
from hostmart.sources.scratch import new_scratch_path
from hostmart.sources.source_files import (
    DELIVERIES,
    LISTING_FILES,
    find_source,
    read_table,
)
from hostmart.sources.warehouse import Warehouse


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and return the raw listing table, keeping the first row per listing and scrape date."""
    warehouse = Warehouse.temporary(spark)
    load_deliveries(warehouse, read_table(spark, data_dir, DELIVERIES))
    return warehouse.raw("listing").read().select(*LISTING_COLUMNS)


def strict_append_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivered file atomically and return a per-file load report."""
    return append_files_atomically(
        Warehouse.temporary(spark), read_table(spark, data_dir, DELIVERIES)
    )


def parse_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pending CSV files, mapping fields to listing columns by header name."""
    return landing.parse_file_texts(read_table(spark, data_dir, LISTING_FILES))


def listing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pending file can be loaded and how its header differs from the listing columns."""
    return landing.audit_file_texts(read_table(spark, data_dir, LISTING_FILES))


def load_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries, then the pending files, and return the rows inserted from those files."""
    warehouse = Warehouse.temporary(spark)
    _, folder = run_concurrently(
        spark,
        lambda: load_deliveries(warehouse, read_table(spark, data_dir, DELIVERIES)),
        lambda: landing.write_landing_files(
            read_table(spark, data_dir, LISTING_FILES),
            new_scratch_path(spark, "landing"),
        ),
    )
    inserted_rows = landing.load_landing_folder(warehouse, folder, date.today())
    return inserted_rows.selectExpr(
        "source_file AS file_name", "line_no AS record_no", *LISTING_COLUMNS
    )


def backfill_listing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw listing table from one folder of all monthly files, deduplicating in file name order."""
    warehouse = Warehouse.temporary(spark)
    folder = landing.export_listing_files(
        read_table(spark, data_dir, DELIVERIES), new_scratch_path(spark, "landing")
    )
    landing.load_landing_folder(warehouse, folder, date.today())
    return warehouse.raw("listing").read().select(*LISTING_COLUMNS, "source_file")


def load_census_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both raw census tables and return their integer measures in long format."""
    warehouse = _load_source_copies(spark, data_dir, lookups.CENSUS_TABLES)
    counts, medians = (
        lookups.unpivot_census_table(warehouse.raw(name).read(), name)
        for name in lookups.CENSUS_TABLES
    )
    return counts.unionByName(medians)


def load_geography_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw LGA code and suburb mapping tables and return their union."""
    warehouse = _load_source_copies(spark, data_dir, lookups.GEOGRAPHY_TABLES)
    codes, suburbs = (
        warehouse.raw(name).read().select(lit(name).alias("source_table"), "*")
        for name in lookups.GEOGRAPHY_TABLES
    )
    return codes.unionByName(suburbs, allowMissingColumns=True)


def _load_source_copies(
    spark: SparkSession, data_dir: str, table_names: tuple[str, ...]
) -> Warehouse:
    """Load and archive copies of the lookup sources, leaving `data_dir` unchanged."""
    folder = new_scratch_path(spark, "landing")
    for path in filter(
        None, (find_source(spark, data_dir, name) for name in table_names)
    ):
        FileSystem(spark, folder).copy_in(path, f"{folder}/{path.rpartition('/')[2]}")
    warehouse = Warehouse.temporary(spark)
    lookups.load_lookup_tables(warehouse, folder, table_names, archive=True)
    return warehouse
