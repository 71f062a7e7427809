"""Audit, load and export listing CSV files."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from hostmart.ingest.listings import load_deliveries, quarantine
from hostmart.ingest.strict import append_files_atomically
from hostmart.operators.joins import broadcast_if_small
from hostmart.schema import DELIVERY_FILE_KEY, LISTING_COLUMNS, LISTING_HEADER, MISSING
from hostmart.session import run_concurrently
from hostmart.sources.csv_records import format_csv_line, parse_csv_texts
from hostmart.sources.landing_folder import LandingFolder
from hostmart.sources.scratch import materialize
from hostmart.sources.warehouse import Warehouse

_LINES_PER_PART = 20_000


def extract_listing_rows(records: DataFrame) -> DataFrame:
    """Select file_name, record_no and the listing columns from valid CSV records. Empty fields become `MISSING`."""
    fields = (
        f"if(values.{name} != '', values.{name}, '{MISSING}') AS {name.lower()}"
        for name in LISTING_HEADER
    )
    return records.filter("values IS NOT NULL").selectExpr(
        "file_name", "record_no", *fields
    )


def audit_records(records: DataFrame) -> DataFrame:
    """Report each file's validation status, missing and extra columns, and total and accepted record counts."""
    required_columns = lit(list(LISTING_HEADER))
    status = (
        when(col("is_broken"), "broken_quoting")
        .when(col("record_count") == 0, "empty")
        .when(col("has_columns"), "ok")
        .otherwise("missing_columns")
    )
    header_diffs = {
        "missing_columns": array_except(required_columns, "header"),
        "extra_columns": array_except("header", required_columns),
    }
    file_stats = records.groupBy("file_name").agg(
        F.max("header").alias("header"),
        F.max("has_columns").alias("has_columns"),
        F.max("is_broken").alias("is_broken"),
        F.max("record_no").alias("record_count"),
        count("values").alias("accepted_count"),
    )
    return file_stats.select(
        "file_name",
        status.alias("status"),
        *(
            when(col("record_count") > 0, array_join(sort_array(columns), ",")).alias(
                name
            )
            for name, columns in header_diffs.items()
        ),
        "record_count",
        "accepted_count",
    )


def parse_file_texts(files: DataFrame) -> DataFrame:
    """Parse listing rows from the CSV files in a DataFrame of (file_name, file_text)."""
    return extract_listing_rows(
        parse_csv_texts(files.filter(col("file_name").endswith(".csv")), LISTING_HEADER)
    )


def audit_file_texts(files: DataFrame) -> DataFrame:
    """Audit a DataFrame of (file_name, file_text). Files not named *.csv get the status 'ignored'."""
    is_csv = col("file_name").endswith(".csv")
    csv_texts = files.withColumn("file_text", when(is_csv, col("file_text")))
    audit = audit_records(parse_csv_texts(csv_texts, LISTING_HEADER))
    return audit.withColumn("status", when(is_csv, col("status")).otherwise("ignored"))


def load_landing_folder(
    warehouse: Warehouse, folder: LandingFolder, delivery_date: date | Column
) -> DataFrame:
    """Merge the folder's files into the raw listing table in file name order and return the inserted rows.

    Unreadable files are left in place and reported in quarantine. Records with extra fields are also quarantined.
    Readable files are archived last, so after an earlier failure they are reprocessed idempotently on retry.
    """
    records = materialize(folder.records(LISTING_HEADER))
    audit = audit_records(records)
    is_loaded = col("status").isin("ok", "empty")
    unreadable_files = audit.filter(~is_loaded).select(
        "file_name", "status", "missing_columns"
    )
    extra_field_rows = records.selectExpr(
        "file_name", "record_no", "too_wide AS record"
    ).dropna()
    inserted_rows, _, _ = run_concurrently(
        warehouse.spark,
        lambda: load_deliveries(
            warehouse,
            _with_delivery_metadata(extract_listing_rows(records), delivery_date),
        ),
        lambda: quarantine(
            warehouse,
            "unreadable_files",
            _with_delivery_metadata(unreadable_files, delivery_date),
        ),
        lambda: quarantine(
            warehouse,
            "records_with_extra_fields",
            _with_delivery_metadata(extra_field_rows, delivery_date),
        ),
    )
    folder.archive(audit.filter(is_loaded))
    return inserted_rows


def append_landing_folder(
    warehouse: Warehouse, folder: LandingFolder, delivery_date: date | Column
) -> DataFrame:
    """Append each file atomically in name order and report its file_name, status, rows_loaded and archived flag.

    The status is 'ignored' (wrong suffix), an audit failure, 'extra_fields', or a status from
    `append_files_atomically`. Only files whose rows are stored are archived; rejected files are listed in quarantine.
    """
    file_names = folder.file_names()
    records = materialize(folder.records(LISTING_HEADER))
    status = expr(
        "if(status = 'ok' AND accepted_count < record_count, 'extra_fields', status)"
    )
    audit = materialize(
        audit_records(records).select("file_name", status.alias("status"))
    )
    valid_rows = extract_listing_rows(records).join(
        broadcast_if_small(audit.filter("status = 'ok'")), "file_name", "left_semi"
    )
    append_report = append_files_atomically(
        warehouse, _with_delivery_metadata(valid_rows, delivery_date)
    )
    invalid_files = audit.filter("status != 'ok'")
    quarantine(
        warehouse,
        "refused_files",
        _with_delivery_metadata(invalid_files, delivery_date).select(
            *DELIVERY_FILE_KEY, "status"
        ),
    )
    ignored_files = file_names.filter(
        ~col("file_name").endswith(folder.suffix)
    ).withColumn("status", lit("ignored"))
    report = (
        append_report.selectExpr("source_file AS file_name", "status", "rows_loaded")
        .unionByName(
            invalid_files.unionByName(ignored_files).withColumn("rows_loaded", lit(0))
        )
        .withColumn("archived", col("status").isin("loaded", "already_loaded"))
    )
    folder.archive(report.filter("archived"))
    return report


def export_listing_files(deliveries: DataFrame, location: str) -> LandingFolder:
    """Export the latest delivery of each source_file as a CSV file.

    Each file is written in parts with a bounded line count, so large files are distributed across tasks.
    """
    latest_deliveries = materialize(
        deliveries.groupBy("source_file").agg(
            F.max("delivery_date").alias("delivery_date")
        )
    )
    lines = sort_array(
        collect_set(struct("line_no", format_csv_line(LISTING_COLUMNS).alias("line")))
    )["line"]
    # The offset makes part numbers positive and fixed-width, so they sort lexicographically.
    part_name = expr(
        f"concat('lines-', hex(line_no div {_LINES_PER_PART} + {1 << 62}))"
    )
    parts = (
        deliveries.join(
            broadcast_if_small(latest_deliveries), list(DELIVERY_FILE_KEY), "left_semi"
        )
        .groupBy("source_file", part_name.alias("part"))
        .agg(array_join(lines, "").alias("text"))
    )
    headers = latest_deliveries.select(
        "source_file", lit("header"), lit(",".join(LISTING_HEADER) + "\n")
    )
    return LandingFolder.fill(
        parts.union(headers).withColumnRenamed("source_file", "file_name"),
        location,
        suffix="",
    )


def write_landing_files(files: DataFrame, location: str) -> LandingFolder:
    """Write rows of (file_name, file_text) as a new landing folder."""
    return LandingFolder.fill(
        files.selectExpr("file_name", "file_text AS text"), location
    )


def _with_delivery_metadata(df: DataFrame, delivery_date: date | Column) -> DataFrame:
    renamed = df.withColumnsRenamed(
        {"file_name": "source_file", "record_no": "line_no"}
    )
    return renamed.withColumn("delivery_date", lit(delivery_date))
