"""SCD Type 2 listing snapshot, maintained incrementally across deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, date_sub, lag, lead, lit, when

from hostmart.models.bronze import BRONZE_COLUMNS, transform_by_listing, transaction_id
from hostmart.operators.calendar import latest
from hostmart.operators.versions import (
    high_watermark_at_arrival,
    with_validity,
    drop_late_rows,
)
from hostmart.sources.stored_table import StoredTable
from hostmart.sources.warehouse import Warehouse

_PARTITION_COLUMN = "segment"
_OPEN_PARTITION = "open"
_STORED_COLUMNS = (*BRONZE_COLUMNS, "delivery_date")


def listing_snapshot(offered: DataFrame) -> DataFrame:
    """Build the SCD Type 2 snapshot from dated rows in delivery order.

    A row becomes a version if it is newer than its listing's high watermark from earlier deliveries.
    """
    return _build_versions(offered.select(*_STORED_COLUMNS)).drop(
        "delivery_date", _PARTITION_COLUMN
    )


def get_snapshot_table(warehouse: Warehouse) -> StoredTable:
    """Return the snapshot table. Open versions share one partition; the others hold versions closed up to their date."""
    return warehouse.table("silver", "listing_snapshot", partition_by=_PARTITION_COLUMN)


def read_snapshot(table: StoredTable) -> DataFrame:
    return table.read().drop("delivery_date", _PARTITION_COLUMN)


def can_merge_into(table: StoredTable) -> bool:
    """Return whether the snapshot table exists and has a delivery_date column."""
    return table.exists and "delivery_date" in table.read().columns


def rebuild_snapshot(
    table: StoredTable, offered: DataFrame, label: str | None = None
) -> DataFrame:
    """Overwrite the snapshot with versions built from the given dated rows, and return it."""
    table.replace(
        transform_by_listing(offered.select(*_STORED_COLUMNS), _build_versions), label
    )
    return read_snapshot(table)


def mark_versions(df: DataFrame) -> DataFrame:
    """Add an `is_version` flag and, for each version, its valid_to and the `closing_delivery` that set it.

    Late-arriving rows and rows with a null updated_at are retained, so other consumers can reuse the same pass.
    """
    updated_at = col("updated_at")
    high_watermark = high_watermark_at_arrival(
        "listing_id", "updated_at", "delivery_date"
    )
    window = Window.partitionBy("listing_id", "is_version").orderBy(updated_at)
    lead_columns = {"valid_to": "updated_at", "closing_delivery": "delivery_date"}
    return df.withColumn(
        "is_version", coalesce(updated_at > high_watermark, updated_at.isNotNull())
    ).withColumns(
        {
            name: when(col("is_version"), lead(source).over(window))
            for name, source in lead_columns.items()
        }
    )


def store_marked_versions(
    table: StoredTable, marked_rows: DataFrame, label: str | None = None
) -> DataFrame:
    """Rebuild the snapshot without a shuffle, from raw rows already processed by `mark_versions`.

    All versions closed before the latest delivery share one partition, which keeps a listing's versions adjacent
    for better compression. A merge reads that partition only when part of an older delivery arrives late.
    """
    closing_delivery = col("closing_delivery")
    latest_delivery = latest(marked_rows, "delivery_date")
    partition_date = when(
        closing_delivery < latest_delivery, date_sub(latest_delivery, 1)
    ).otherwise(closing_delivery)
    scd_columns = (
        col("updated_at").alias("valid_from"),
        "valid_to",
        _partition_value(partition_date).alias(_PARTITION_COLUMN),
    )
    table.replace(
        marked_rows.filter("is_version").select(
            transaction_id(), *_STORED_COLUMNS[1:], *scd_columns
        ),
        label,
    )
    return read_snapshot(table)


def merge_snapshot(
    table: StoredTable, offered: DataFrame, label: str | None = None
) -> DataFrame:
    """Merge dated rows into the snapshot in a single write, and return the updated snapshot.

    Deliveries may be partial or replayed. Only partitions holding versions that were open as of the earliest
    incoming delivery, or added later, are read and rewritten. For a new delivery, that is just the open partition.
    """
    if not table.exists:
        return rebuild_snapshot(table, offered, label)
    if min_partition := offered.agg(
        F.min(_closed_partition_value(col("delivery_date")))
    ).first()[0]:
        existing_rows = (
            table.read()
            .filter(col(_PARTITION_COLUMN) >= min_partition)
            .select(*_STORED_COLUMNS)
        )
        versions = transform_by_listing(
            existing_rows.unionByName(offered.select(*_STORED_COLUMNS)),
            lambda df: _build_versions(_deduplicate_per_day(df)),
        )
        table.replace_partitions(
            versions, label, also=lambda partition: partition >= min_partition
        )
    return read_snapshot(table)


def _deduplicate_per_day(df: DataFrame) -> DataFrame:
    window = Window.partitionBy("listing_id").orderBy("updated_at", "delivery_date")
    is_duplicate = lag("updated_at").over(window).eqNullSafe(col("updated_at"))
    return (
        df.withColumn("is_repeat", is_duplicate)
        .filter("NOT is_repeat")
        .drop("is_repeat")
    )


def _build_versions(offered: DataFrame) -> DataFrame:
    versions = drop_late_rows(offered, "listing_id", "updated_at", "delivery_date")
    closing_delivery = lead("delivery_date").over(
        Window.partitionBy("listing_id").orderBy("updated_at")
    )
    return with_validity(versions, "listing_id", "updated_at").withColumn(
        _PARTITION_COLUMN, _partition_value(closing_delivery)
    )


def _partition_value(closing_delivery: Column) -> Column:
    return coalesce(_closed_partition_value(closing_delivery), lit(_OPEN_PARTITION))


def _closed_partition_value(delivery_date: Column) -> Column:
    """Return the partition value for closed versions. Values sort by delivery date and before the open partition."""
    return concat(lit("closed-"), delivery_date.cast("string"))
