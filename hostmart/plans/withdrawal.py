"""Roll back a faulty delivery. Deduplication keeps the first arrival, so its rows would block any correction."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, lit, struct, when

from hostmart.conventions import LEGACY_CONVENTIONS, Conventions
from hostmart.functions.parsing import iso_date
from hostmart.ingest.listings import filter_valid_rows, quarantine, with_scrape_month
from hostmart.models.snapshot import mark_versions
from hostmart.operators.compact import transform_packed
from hostmart.operators.joins import broadcast_if_small
from hostmart.operators.keys import first_per_key
from hostmart.plans.build import build_models
from hostmart.schema import ARRIVAL_ORDER, LISTING_KEY
from hostmart.sources.scratch import materialize
from hostmart.sources.warehouse import Warehouse

_KEY = list(LISTING_KEY)


def withdraw_delivery(
    warehouse: Warehouse,
    delivery_date: date | Column,
    deliveries: DataFrame,
    conventions: Conventions = LEGACY_CONVENTIONS,
) -> DataFrame:
    """Roll back the delivery for `delivery_date` and return the keys changed by this run.

    Each withdrawn row is replaced by its key's next arrival in `deliveries`, excluding other withdrawn deliveries.
    Only the affected month partitions are rewritten, in a single operation, and the withdrawn rows are quarantined.
    Models are rebuilt last, so an interrupted run can simply be retried.

    A key's `change` is 'removed', 'replaced' (by another arrival), 'restored' (no longer late) or 'redated' (its
    valid_to changed), whichever applies first.
    """
    table = warehouse.raw("listing")
    withdrawn_date = lit(delivery_date)
    before_df = table.read()
    withdrawn_df = materialize(before_df.filter(col("delivery_date") == withdrawn_date))
    affected_months = [
        month for (month,) in withdrawn_df.select("scrape_month").distinct().collect()
    ]
    active_deliveries = deliveries.join(
        broadcast_if_small(_record_withdrawal(warehouse, withdrawn_date)),
        "delivery_date",
        "left_anti",
    )
    in_affected_months = col("scrape_month").isin(affected_months)
    withdrawn_keys = broadcast_if_small(withdrawn_df.select(*_KEY))
    replacement_df = transform_packed(
        with_scrape_month(filter_valid_rows(active_deliveries)).filter(
            in_affected_months
        ),
        (*_KEY, *ARRIVAL_ORDER),
        lambda candidates: first_per_key(
            candidates.join(withdrawn_keys, _KEY, "left_semi"), _KEY, ARRIVAL_ORDER
        ),
    )
    retained_df = before_df.filter(
        in_affected_months & (col("delivery_date") != withdrawn_date)
    )
    quarantine(warehouse, "withdrawn_rows", withdrawn_df)
    after_df = table.replace_partitions(
        retained_df.unionByName(replacement_df), also=affected_months.__contains__
    )
    build_models(warehouse, conventions=conventions)
    old_df = before_df.select(
        *_KEY,
        *ARRIVAL_ORDER,
        lit(True).alias("in_old"),
        (~in_affected_months).alias("in_new"),
    )
    new_df = after_df.filter(in_affected_months).select(
        *_KEY, *ARRIVAL_ORDER, lit(False), lit(True)
    )
    # This join, both version histories and their comparison share a single shuffle on listing_id.
    return _compute_changes(
        old_df.union(new_df).join(
            broadcast_if_small(withdrawn_df.select("listing_id").distinct()),
            "listing_id",
        )
    )


def _record_withdrawal(warehouse: Warehouse, delivery_date: Column) -> DataFrame:
    """Record `delivery_date` as withdrawn and return all withdrawn delivery dates."""
    new_entry = (
        warehouse.spark.range(1).select(delivery_date.alias("delivery_date")).dropna()
    )
    table = warehouse.table(
        "quarantine", "withdrawn_deliveries", new_entry.schema.toNullable()
    )
    return table.replace(new_entry.union(table.read()).distinct())


def _with_version_state(df: DataFrame, state: str) -> DataFrame:
    """Add a struct of arrival, is_version and valid_to for rows present in the given table state ("old" or "new")."""
    is_present = col(f"in_{state}")
    versioned_df = mark_versions(
        df.withColumn("updated_at", when(is_present, iso_date("scraped_date")))
    )
    version_state = struct(
        struct(*ARRIVAL_ORDER).alias("arrival"), "is_version", "valid_to"
    )
    return versioned_df.select(
        *df.columns, when(is_present, version_state).alias(state)
    )


def _compute_changes(df: DataFrame) -> DataFrame:
    key_window = Window.partitionBy(*_KEY)
    change_type = (
        when(col("new").isNull(), "removed")
        .when(col("new.arrival") != col("old.arrival"), "replaced")
        .when(col("new.is_version") & ~col("old.is_version"), "restored")
        .when(~col("new.valid_to").eqNullSafe(col("old.valid_to")), "redated")
    )
    is_version = coalesce("new.is_version", lit(False))
    return (
        _with_version_state(_with_version_state(df, "old"), "new")
        .withColumn("new", first("new", ignorenulls=True).over(key_window))
        .filter("in_old")
        .select(
            *_KEY,
            change_type.alias("change"),
            "new.arrival.*",
            is_version.alias("is_version"),
            "new.valid_to",
        )
        .filter("change IS NOT NULL")
    )
