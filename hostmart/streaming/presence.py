"""Track the continuous periods during which each listing is on the market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    datediff,
    get,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
)

from hostmart.functions.parsing import iso_date
from hostmart.sources.stored_table import StoredTable
from hostmart.sources.warehouse import Warehouse

MAX_GAP_DAYS = 45
REVISIONS_PER_COMPACTION = 8


def compute_presence_periods(
    deliveries: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Sessionize each listing's scrape dates, starting a new period after any gap longer than `max_gap_days`.

    When streaming, Spark keeps each listing's set of dates as state and re-emits all its periods on every update.
    The set is bounded to one entry per calendar day and ignores duplicates. A late date can merge two periods.
    """
    observations = deliveries.select(
        col("listing_id").cast("string"), iso_date("scraped_date").alias("day")
    ).dropna()
    days = col("days")
    start_indices = F.filter(
        sequence(lit(0), size(days) - 1),
        lambda i: (i == 0) | (datediff(get(days, i), get(days, i - 1)) > max_gap_days),
    )
    return (
        observations.groupBy("listing_id")
        .agg(sort_array(collect_set("day")).alias("days"))
        .withColumn("starts", start_indices)
        .select("*", posexplode_outer("starts").alias("period", "start"))
        .withColumn("stop", coalesce(get("starts", col("period") + 1), size(days)))
        .selectExpr(
            "listing_id",
            "days[start] AS first_seen",
            "days[stop - 1] AS last_seen",
            "bigint(stop - start) AS sightings",
        )
    )


def append_revision(
    warehouse: Warehouse,
    periods: DataFrame,
    compact_every: int = REVISIONS_PER_COMPACTION,
) -> None:
    """Append updated periods as a new revision, periodically dropping superseded revisions to keep reads fast."""
    table = _get_revisions_table(warehouse)
    table.append(periods.withColumn("revision", lit(table.version)))
    if table.version - table.rewritten_at >= compact_every:
        table.replace(_get_latest_revisions(table.read()))


def read_presence(warehouse: Warehouse) -> DataFrame:
    """Return the presence periods from each listing's latest revision."""
    return _get_latest_revisions(_get_revisions_table(warehouse).read()).drop(
        "revision"
    )


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    is_latest = col("revision") == F.max("revision").over(
        Window.partitionBy("listing_id")
    )
    return revisions.withColumn("latest", is_latest).filter("latest").drop("latest")


def _get_revisions_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("gold", "listing_presence")
