"""Cross-model data quality checks. Both take a mapping of model names to DataFrames, stored or computed directly."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit

from hostmart.functions.months import parse_month_label, month_start
from hostmart.models.kpis import host_weights
from hostmart.models.silver import with_host_lga

DECLARED_KEYS = {
    "bronze_listing": "transaction_id",
    "bronze_suburb": "suburb_id",
    "silver_listing": "transaction_id",
    "silver_host": "host_id",
    "dim_listing": "listing_id",
    "dim_host": "host_id",
    "dim_lga": "lga_code",
    "dim_property_type": "property_id",
    "dim_room_type": "room_id",
    "dim_suburb": "suburb_id",
    "fact_listing": "listing_id",
}


def model_key_audit(models: Mapping[str, DataFrame]) -> DataFrame:
    """Report uniqueness metrics for each model's declared key. Violations do not raise an exception."""
    return reduce(
        DataFrame.union,
        (_audit_key(models[name], name, key) for name, key in DECLARED_KEYS.items()),
    )


def layer_reconciliation(models: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per scrape month in each layer to show where rows are dropped or fan out."""
    bronze = models["bronze_listing"]
    listings = models["silver_listing"]
    host_rows = with_host_lga(
        bronze, models["raw_lga_suburbs"], models["bronze_lga_codes"]
    )
    month_from_date = month_start("updated_at")
    month_from_label = parse_month_label("date")
    row_count = F.count("*")
    host_month_counts = (
        listings.groupBy("host_id", "date")
        .count()
        .join(host_weights(models["silver_host"]), "host_id")
    )
    layer_counts = [
        _count_by_month(
            bronze,
            month_from_date,
            listings=count_distinct("listing_id"),
            bronze_rows=row_count,
        ),
        _count_by_month(
            models["listing_snapshot"], month_from_date, snapshot_rows=row_count
        ),
        _count_by_month(listings, month_from_label, silver_rows=row_count),
        _count_by_month(host_rows, month_from_date, host_rows=row_count),
        _count_by_month(models["fact_listing"], month_from_label, fact_rows=row_count),
        _count_by_month(
            host_month_counts,
            month_from_label,
            weighted_rows=F.sum(col("count") * col("weight")),
        ),
    ]
    return reduce(
        lambda acc, df: acc.join(df, "month_start", "left"), layer_counts
    ).fillna(0)


def _audit_key(df: DataFrame, model_name: str, key: str) -> DataFrame:
    key_counts = df.groupBy(key).count()
    return key_counts.agg(
        lit(model_name).alias("model"),
        lit(key).alias("key_column"),
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        F.count("*").alias("distinct_keys"),
        count_if(col("count") > 1).alias("repeated_keys"),
        coalesce(F.max("count"), lit(0)).alias("max_rows_per_key"),
    )


def _count_by_month(df: DataFrame, month: Column, **counts: Column) -> DataFrame:
    return df.groupBy(month.alias("month_start")).agg(
        *(count.alias(name) for name, count in counts.items())
    )
