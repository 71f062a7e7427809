"""Listing history views. Bronze has at most one row per listing and day, which bounds window partition sizes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    datediff,
    desc,
    explode,
    expr,
    lag,
    last_day,
    lead,
    lit,
    lower,
    struct,
    when,
)

from hostmart.functions.parsing import amount, whole_number
from hostmart.functions.text import is_not_missing, is_flag_true
from hostmart.operators.keys import first_per_key
from hostmart.operators.versions import high_watermark_at_arrival, with_validity
from hostmart.schema import DELIVERY_FILE_KEY
from hostmart.sources.scratch import materialize

# Maps each change log attribute to the function that normalises its values before comparison.
_TRACKED_ATTRIBUTES = {
    "host_id": col,
    "listing_neighbourhood": lower,
    "property_type": lower,
    "room_type": lower,
    "accommodates": whole_number,
    "price": amount,
    "has_availability": col,
}


def full_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from all bronze rows, including late-arriving ones, sequenced by updated_at."""
    return with_validity(bronze, "listing_id", "updated_at")


def current_listings(bronze: DataFrame) -> DataFrame:
    """Return the latest record for each listing."""
    return first_per_key(bronze, ["listing_id"], [desc("updated_at")])


def find_late_arriving_rows(dated_rows: DataFrame) -> DataFrame:
    """Return rows that the snapshot ignores because an earlier delivery had a newer row for the same listing."""
    high_watermark = high_watermark_at_arrival(
        "listing_id", "updated_at", "delivery_date"
    ).alias("newest_known")
    return (
        dated_rows.select(
            "listing_id", "updated_at", *DELIVERY_FILE_KEY, high_watermark
        )
        .filter("newest_known > updated_at")
        .withColumn("days_behind", datediff("newest_known", "updated_at"))
    )


def build_change_log(bronze: DataFrame) -> DataFrame:
    """Return one row for each tracked attribute that differs between consecutive versions of a listing."""
    listing_window = Window.partitionBy("listing_id").orderBy("updated_at")
    with_previous = bronze.filter(is_not_missing("listing_id")).withColumns(
        {
            f"previous_{name}": lag(name).over(listing_window)
            for name in ("updated_at", *_TRACKED_ATTRIBUTES)
        }
    )
    return (
        with_previous.filter("previous_updated_at IS NOT NULL")
        .withColumn(
            "change", explode(array(*map(_build_change_entry, _TRACKED_ATTRIBUTES)))
        )
        .filter("change IS NOT NULL")
        .selectExpr(
            "listing_id",
            "updated_at AS changed_on",
            "change.attribute",
            "previous_updated_at AS previous_on",
            "change.old_value",
            "change.new_value",
        )
    )


def count_listings_at_month_ends(history: DataFrame) -> DataFrame:
    """Count listings per neighbourhood as of the end of each month in which a version starts.

    To avoid exploding versions into every month they span, each contributes +1 in its valid_from month and -1 in
    its valid_to month. The counts are running sums of these deltas.
    """
    area_column = "listing_neighbourhood"
    monthly_deltas = materialize(
        history.selectExpr("*", "stack(2, valid_from, 1, valid_to, -1) AS (day, step)")
        .filter("day IS NOT NULL")
        .withColumn(
            "step", when(is_not_missing("listing_id"), col("step")).otherwise(0)
        )
        .groupBy(
            lower(area_column).alias(area_column), last_day("day").alias("month_end")
        )
        .agg(
            F.sum("step").alias("net"),
            F.sum(col("step") * is_flag_true("has_availability").cast("int")).alias(
                "net_active"
            ),
            F.sum(
                col("step") * (last_day("valid_from") == last_day("day")).cast("int")
            ).alias("fresh"),
        )
    )
    area_window = Window.partitionBy(area_column).orderBy("month_end")
    running_totals = monthly_deltas.withColumns(
        {
            "listings": F.sum("net").over(area_window),
            "active_listings": F.sum("net_active").over(area_window),
            "next_movement": lead("month_end").over(area_window),
            "month_ends": monthly_deltas.agg(collect_set("month_end")).scalar(),
        }
    )
    forward_fill_months = "filter(month_ends, day -> day >= month_end AND (day < next_movement) IS NOT FALSE)"
    return (
        running_totals.filter("listings > 0")
        .withColumn("as_of", explode(expr(forward_fill_months)))
        .selectExpr(
            "as_of",
            area_column,
            "listings",
            "active_listings",
            "listings - if(as_of = month_end, fresh, 0) AS stale_listings",
        )
    )


def _build_change_entry(attribute: str) -> Column:
    normalise = _TRACKED_ATTRIBUTES[attribute]
    old = f"previous_{attribute}"
    new = attribute
    has_changed = (col(old) != col(new)) & ~normalise(old).eqNullSafe(normalise(new))
    entry = struct(
        lit(attribute).alias("attribute"),
        col(old).alias("old_value"),
        col(new).alias("new_value"),
    )
    return when(has_changed, entry)
