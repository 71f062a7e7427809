"""Host history. Conflicting rows for the same host and day are resolved by the smallest listing_id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, lag, struct

from hostmart.functions.text import is_not_missing
from hostmart.operators.keys import first_per_key
from hostmart.operators.versions import with_validity

_TRACKED_COLUMNS = ("host_name", "host_is_superhost", "host_neighbourhood")


def get_current_hosts(snapshot: DataFrame) -> DataFrame:
    """Return the latest record for each host in the listing snapshot."""
    versions = snapshot.select(
        "host_id",
        "updated_at",
        "listing_id",
        "host_name",
        "host_since",
        "host_is_superhost",
        "host_neighbourhood",
    )
    return first_per_key(versions, ["host_id"], [desc("updated_at"), "listing_id"])


def build_host_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 host history that tracks changes to name, superhost flag and neighbourhood.

    Rows are first deduplicated by host and day, so even the largest host's window partition has one row per day.
    """
    daily_hosts = first_per_key(
        bronze.filter(is_not_missing("host_id")),
        ["host_id", "updated_at"],
        ["listing_id"],
    )
    host_window = Window.partitionBy("host_id").orderBy("updated_at")
    state = struct(*_TRACKED_COLUMNS)
    state_periods = (
        daily_hosts.withColumn(
            "changed", ~state.eqNullSafe(lag(state).over(host_window))
        )
        .withColumn("run", count_if("changed").over(host_window))
        .groupBy("host_id", "run", *_TRACKED_COLUMNS)
        .agg(
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
            count("*").alias("days_seen"),
        )
    )
    versions = with_validity(state_periods, "host_id", "first_seen")
    return versions.select(
        "host_id", "valid_from", "valid_to", "last_seen", "days_seen", *_TRACKED_COLUMNS
    )
