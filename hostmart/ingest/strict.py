"""Load listing files under a unique key constraint, accepting or rejecting each file atomically."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, every, lit, struct, when

from hostmart.ingest.listings import (
    flag_overlong_rows,
    quarantine,
    read_matching_partitions,
    with_scrape_month,
)
from hostmart.operators.claims import find_rejected_claimants
from hostmart.operators.joins import broadcast_if_small
from hostmart.schema import DELIVERY_FILE_KEY, LISTING_KEY
from hostmart.session import run_concurrently
from hostmart.sources.scratch import materialize
from hostmart.sources.warehouse import Warehouse

_FILE_KEY = list(DELIVERY_FILE_KEY)


def append_files_atomically(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Validate files in arrival order, append the valid ones in a single write, and return a per-file report.

    The status is the first that applies: 'too_long', 'repeated_key' (within the file), 'already_loaded' (by an
    earlier run), 'key_exists' (in the table or an earlier accepted file), 'loaded'. Rejected files reserve no
    keys and are recorded in the refused_files quarantine table.
    """
    table = warehouse.raw("listing")
    incoming = flag_overlong_rows(deliveries)
    report = materialize(
        _build_file_report(incoming, read_matching_partitions(table, deliveries))
    )
    accepted_rows = incoming.join(
        _filter_files_by_status(report, "loaded"), _FILE_KEY, "left_semi"
    )
    rejected_files = report.filter("status NOT IN ('loaded', 'already_loaded')").select(
        *_FILE_KEY, "status"
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.append(with_scrape_month(accepted_rows)),
        lambda: quarantine(warehouse, "refused_files", rejected_files),
    )
    return report


def _build_file_report(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    keys = materialize(_get_keys_per_file(incoming, existing))
    files = materialize(
        keys.groupBy(*_FILE_KEY).agg(
            F.sum("copies").alias("row_count"), _standalone_file_status()
        )
    )
    key_claims = keys.join(
        _filter_files_by_status(files, "loaded"), _FILE_KEY, "left_semi"
    ).select(struct(*_FILE_KEY).alias("claimant"), struct(*LISTING_KEY).alias("key"))
    conflicting_files = find_rejected_claimants(key_claims).select(
        "claimant.*", lit("key_exists").alias("refusal")
    )
    return (
        files.join(conflicting_files, _FILE_KEY, "left")
        .select(*_FILE_KEY, coalesce("refusal", "status").alias("status"), "row_count")
        .withColumn(
            "rows_loaded",
            when(col("status") == "loaded", col("row_count")).otherwise(0),
        )
    )


def _get_keys_per_file(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one row per file and key, with the file that the key was previously loaded from, if any."""
    existing_keys = existing.select(
        *LISTING_KEY, struct(*_FILE_KEY).alias("stored_from")
    )
    keys = incoming.groupBy(*_FILE_KEY, *LISTING_KEY).agg(
        count("*").alias("copies"), F.max("overlong").alias("overlong")
    )
    return keys.join(existing_keys, list(LISTING_KEY), "left")


def _standalone_file_status() -> Column:
    """Build an aggregate expression for a file's status, ignoring other files in the batch."""
    return (
        when(F.max("overlong"), "too_long")
        .when(F.max("copies") > 1, "repeated_key")
        .when(
            every(col("stored_from").eqNullSafe(struct(*_FILE_KEY))), "already_loaded"
        )
        .when(count("stored_from") > 0, "key_exists")
        .otherwise("loaded")
        .alias("status")
    )


def _filter_files_by_status(files: DataFrame, status: str) -> DataFrame:
    return broadcast_if_small(files.filter(col("status") == status).select(*_FILE_KEY))
