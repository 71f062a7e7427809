"""Load listing deliveries, deduplicating by listing and scrape date and keeping the first row to arrive."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, substring, when

from hostmart.functions.parsing import iso_date
from hostmart.operators.calendar import filter_to_matching_months, latest
from hostmart.operators.compact import transform_packed
from hostmart.operators.keys import first_per_key, deduplicate_new_keys
from hostmart.schema import (
    ARRIVAL_ORDER,
    DELIVERY_SCHEMA,
    LISTING_COLUMNS,
    LISTING_KEY,
    MAX_TEXT_LENGTH,
    MISSING,
    require_columns,
)
from hostmart.session import run_concurrently
from hostmart.sources.scratch import COMPRESSION, materialize
from hostmart.sources.stored_table import StoredTable
from hostmart.sources.warehouse import Warehouse


def to_raw_listing_text(deliveries: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the listing columns in the raw table's string format, plus the arrival columns and `extra_columns`."""
    require_columns(deliveries, DELIVERY_SCHEMA.names, "the listing delivery")
    return deliveries.selectExpr(
        *(f"{_raw_text_expr(name)} AS {name}" for name in LISTING_COLUMNS),
        "date(delivery_date) AS delivery_date",
        "source_file AS source_file",
        "bigint(line_no) AS line_no",
        *extra_columns,
    )


def flag_overlong_rows(deliveries: DataFrame) -> DataFrame:
    """Apply `to_raw_listing_text` and add an `overlong` flag for rows with a value longer than `MAX_TEXT_LENGTH`."""
    require_columns(deliveries, DELIVERY_SCHEMA.names, "the listing delivery")
    numeric_columns = {
        name for name, data_type in deliveries.dtypes if data_type == "bigint"
    }
    # The cheap byte-length check short-circuits the character count for nearly every value.
    overlong_predicate = " OR ".join(
        f"(octet_length({name}) > {MAX_TEXT_LENGTH} AND length({name}) > {MAX_TEXT_LENGTH})"
        for name in LISTING_COLUMNS
        if name not in numeric_columns
    )
    # The explode blocks predicate pushdown on the flag. Below a projection that renames the listing columns,
    # Catalyst would derive a constraint for each of their 2^22 subsets and never finish.
    flagged = deliveries.selectExpr(
        "*", f"explode(array(({overlong_predicate}) IS TRUE)) AS overlong"
    )
    return to_raw_listing_text(flagged, "overlong")


def filter_valid_rows(deliveries: DataFrame) -> DataFrame:
    """Return rows within the raw table's length limit, in its string format. Keys are not deduplicated."""
    return flag_overlong_rows(deliveries).filter("NOT overlong").drop("overlong")


def deduplicate_deliveries(
    deliveries: DataFrame, used_columns: Collection[str] = ()
) -> DataFrame:
    """Return the first valid row per key, as the raw listing table would store it, without writing anything.

    The `used_columns` are packed for the shuffle; the others stay unpacked so that Spark can prune them.
    """
    valid_rows = filter_valid_rows(deliveries)
    packed_columns = set(used_columns) - {*LISTING_KEY, *ARRIVAL_ORDER}
    unpacked_columns = [
        name for name in valid_rows.columns if name not in packed_columns
    ]
    return transform_packed(
        valid_rows,
        unpacked_columns,
        partial(first_per_key, key=LISTING_KEY, order=ARRIVAL_ORDER),
    )


def get_new_records(
    deliveries: DataFrame,
    existing: DataFrame,
    columns: Collection[str] = LISTING_COLUMNS,
) -> DataFrame:
    """Return the first valid row for each key that is not in `existing`.

    The result contains `columns`, which must include the key, and the arrival columns.
    """
    require_columns(deliveries, DELIVERY_SCHEMA.names, "the listing delivery")
    normalised = deliveries.withColumns(
        {name: expr(_raw_text_expr(name)) for name in LISTING_KEY}
    )

    def select_valid_rows(df: DataFrame) -> DataFrame:
        return filter_valid_rows(df).select(*dict.fromkeys([*columns, *ARRIVAL_ORDER]))

    return deduplicate_new_keys(
        normalised, existing, LISTING_KEY, ARRIVAL_ORDER, accept=select_valid_rows
    )


def materialize_deduplicated_deliveries(
    deliveries: DataFrame, used_columns: Collection[str]
) -> DataFrame:
    """Materialize the key and `used_columns` of the `deduplicate_deliveries` result for reuse.

    Wide rows are rescanned rather than sorted: only rows with potentially duplicate keys are sorted or shuffled.
    """
    output_columns = [
        name for name in DELIVERY_SCHEMA.names if name in {*LISTING_KEY, *used_columns}
    ]
    if 2 * len(used_columns) > len(LISTING_COLUMNS):
        deduplicated = get_new_records(
            deliveries, to_raw_listing_text(deliveries).limit(0), output_columns
        )
    else:
        deduplicated = deduplicate_deliveries(deliveries, used_columns)
    return materialize(deduplicated.select(*output_columns), COMPRESSION)


def load_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Append rows with new keys to the raw listing table, quarantine overlong rows, and return the inserted rows.

    Both writes skip existing rows, so the load is idempotent and can be retried after a failure at any point.
    """
    overlong_rows = flag_overlong_rows(deliveries).filter("overlong").drop("overlong")
    inserted_rows, _ = run_concurrently(
        warehouse.spark,
        lambda: append_new_keys(warehouse.raw("listing"), deliveries),
        lambda: quarantine(warehouse, "overlong_rows", overlong_rows),
    )
    return inserted_rows


def append_new_keys(table: StoredTable, deliveries: DataFrame) -> DataFrame:
    """Append the first valid row per new key to a table partitioned by scrape_month and return the inserted rows."""
    existing = read_matching_partitions(table, deliveries)
    return table.append(with_scrape_month(get_new_records(deliveries, existing)))


def read_matching_partitions(table: StoredTable, deliveries: DataFrame) -> DataFrame:
    """Read the partitions that could share a key with the deliveries, pruning all others."""
    if table.is_empty:
        return table.read()
    return filter_to_matching_months(
        with_scrape_month(to_raw_listing_text(deliveries)), table.read(), "scrape_month"
    )


def with_scrape_month(df: DataFrame) -> DataFrame:
    """Add the scrape_month partition column: yyyy-MM, or 'undated' if scraped_date is invalid."""
    has_valid_date = iso_date("scraped_date").isNotNull()
    return df.withColumn(
        "scrape_month",
        when(has_valid_date, substring("scraped_date", 1, 7)).otherwise("undated"),
    )


def quarantine(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Append distinct rejected rows to a quarantine table, skipping any it already contains."""
    table = warehouse.table(
        "quarantine", name, df.schema.toNullable(), partition_by="delivery_date"
    )
    table.append(df.distinct().subtract(table.read()))


def split_off_latest_delivery(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into rows before the latest delivery_date and rows on that date."""
    delivery_date = col("delivery_date")
    latest_date = latest(deliveries, "delivery_date")
    return deliveries.filter(delivery_date < latest_date), deliveries.filter(
        delivery_date == latest_date
    )


def _raw_text_expr(name: str) -> str:
    return f"if(string({name}) != '', string({name}), '{MISSING}')"
