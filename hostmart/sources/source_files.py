"""Readers for named sources in a directory: `<name>.parquet`, or `<name>.csv` with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hostmart.operators.joins import estimated_bytes
from hostmart.schema import missing_columns, require_columns
from hostmart.session import tune_partitioning
from hostmart.sources.filesystem import FileSystem

DELIVERIES = "listing_scrapes"
LISTING_FILES = "listing_files"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a required Parquet source. Reading the listing deliveries also tunes the session's partitioning."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    if name == DELIVERIES:
        tune_partitioning(spark, estimated_bytes(df))
    return df


def find_source(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of a source, or None if it is missing or zero bytes."""
    filesystem = FileSystem(spark, folder)
    candidates = (f"{folder}/{name}.parquet", f"{folder}/{name}.csv")
    return next(
        (
            path
            for path in candidates
            if filesystem.exists(path) and filesystem.size(path) > 0
        ),
        None,
    )


def read_source(spark: SparkSession, path: str | None, schema: StructType) -> DataFrame:
    """Read the columns of `schema` from a source, matching names case-insensitively and without casting.

    Return an empty DataFrame if `path` is None or the source is empty. A non-empty source must have every column.
    """
    if path is None:
        return create_empty_df(spark, schema)
    if path.endswith(".csv"):
        # Use a nullValue that never occurs in the data so that only unquoted empty fields become null.
        df = spark.read.csv(
            path, header=True, multiLine=True, escape='"', nullValue="\0"
        )
    else:
        df = spark.read.parquet(path)
    if missing_columns(df, schema.names) and df.isEmpty():
        return create_empty_df(spark, schema)
    require_columns(df, schema.names, path)
    return df.selectExpr(*(f"{name} AS {name}" for name in schema.names))
