"""Incremental SCD Type 2 listing history. Late-arriving rows are inserted by their effective date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, date_format, lit

from hostmart.ingest.listings import filter_valid_rows
from hostmart.models.bronze import select_dated_rows, transaction_id
from hostmart.operators.calendar import get_earliest_date
from hostmart.operators.keys import first_per_key
from hostmart.operators.versions import with_validity
from hostmart.schema import ARRIVAL_ORDER
from hostmart.sources.stored_table import StoredTable
from hostmart.sources.warehouse import Warehouse

_KEY = ("listing_id", "valid_from")
_ATTRIBUTES = ("host_id", "listing_neighbourhood", "price", "has_availability")
_END_MONTH_COLUMN = "ends_in"
_MONTH_FORMAT = "yyyy-MM"


def get_versions_table(warehouse: Warehouse) -> StoredTable:
    """Return the versions table, partitioned by end month. The 'open' partition sorts after every month."""
    return warehouse.table("silver", "listing_versions", partition_by=_END_MONTH_COLUMN)


def read_versions(warehouse: Warehouse) -> DataFrame:
    return get_versions_table(warehouse).read().drop(_END_MONTH_COLUMN)


def select_candidate_versions(deliveries: DataFrame) -> DataFrame:
    """Select valid, dated delivery rows as candidate versions, including their arrival order columns."""
    valid_df = select_dated_rows(filter_valid_rows(deliveries)).withColumnRenamed(
        "updated_at", "valid_from"
    )
    return valid_df.select(*_KEY, *_ATTRIBUTES, *ARRIVAL_ORDER)


def merge_versions(table: StoredTable, candidates: DataFrame) -> None:
    """Insert candidates with a new (listing_id, valid_from) key and update `valid_to` on the preceding versions.

    Partitions that end before the earliest candidate date are pruned, since their versions cannot change or conflict.
    """
    versions = first_per_key(candidates, _KEY, ARRIVAL_ORDER)
    if table.exists:
        earliest_month = date_format(
            get_earliest_date(candidates, "valid_from"), _MONTH_FORMAT
        )
        existing_df = (
            table.read()
            .filter(col(_END_MONTH_COLUMN) >= earliest_month)
            .select(*_KEY, *_ATTRIBUTES)
        )
        # Existing rows have a null delivery_date, so they sort first. At most two rows per key remain, so a single
        # shuffle on listing_id serves both the deduplication and the validity period calculation.
        combined_df = versions.unionByName(
            existing_df, allowMissingColumns=True
        ).repartition("listing_id")
        versions = first_per_key(combined_df, _KEY, ["delivery_date"])
    # The surrogate key does not compress, so it is derived after the shuffles.
    history = with_validity(versions, "listing_id", "valid_from").selectExpr(
        "*", "string(valid_from) AS scraped_date"
    )
    end_month = coalesce(date_format("valid_to", _MONTH_FORMAT), lit("open"))
    table.replace_partitions(
        history.select(
            *_KEY,
            "valid_to",
            transaction_id(),
            *_ATTRIBUTES,
            end_month.alias(_END_MONTH_COLUMN)
        )
    )
