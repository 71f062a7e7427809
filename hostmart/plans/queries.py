"""One-off pipeline runs that load the sources in `data_dir` into a temporary warehouse."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmart.ingest.landing import write_landing_files
from hostmart.ingest.listings import split_off_latest_delivery
from hostmart.ingest.lookups import LOOKUP_TABLES, export_lookup_table
from hostmart.models.direct import DirectModels
from hostmart.operators.calendar import latest
from hostmart.plans import withdrawal
from hostmart.plans.report import REPORT_TABLES, write_report
from hostmart.schema import LISTING_COLUMNS
from hostmart.session import run_concurrently
from hostmart.sources.scratch import new_scratch_path
from hostmart.sources.source_files import LISTING_FILES, read_table
from hostmart.sources.warehouse import Warehouse


def analyst_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven report tables and return their row and column counts."""
    warehouse = Warehouse.temporary(spark)
    models = DirectModels(spark, data_dir, shared=LISTING_COLUMNS)
    run_concurrently(
        spark,
        *(
            partial(warehouse.table("gold", name).replace, models[name])
            for name in REPORT_TABLES
        )
    )
    return write_report(warehouse, new_scratch_path(spark, "report")).drop("path")
