"""Price reports: star schema rollups and price outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    lag,
    lit,
    row_number,
    when,
)

from hostmart.functions.arithmetic import mean_amount
from hostmart.operators.joins import broadcast_if_small
from hostmart.operators.quantiles import group_histogram, quantile
from hostmart.sources.scratch import materialize

_ROLLUP_LEVELS = ("lga_code", "room_type", "property_type")
_FINEST_GRAIN = ("month_year", *_ROLLUP_LEVELS)
_ROLLUP_DEPTHS = range(len(_ROLLUP_LEVELS) + 1)
_PEER_GROUP = ["month_start", "area", "room_type"]


def filter_active_priced_listings(panel: DataFrame) -> DataFrame:
    """Filter the panel to active listings with a non-null price."""
    return panel.filter("is_active AND price IS NOT NULL")


def build_price_rollup(
    facts: DataFrame, room_types: DataFrame, property_types: DataFrame
) -> DataFrame:
    """Roll up monthly counts and mean prices at four levels: overall, by LGA, then room type, then property type.

    Additive measures are pre-aggregated at the finest grain, so only the aggregated rows are exploded.
    """
    enriched_facts = materialize(
        facts.withColumnRenamed("date", "month_year")
        .join(broadcast_if_small(room_types), "room_id", "left")
        .join(broadcast_if_small(property_types), "property_id", "left")
        .select(*_FINEST_GRAIN, "listing_id", "host_id", "price")
    )
    partial_aggs = enriched_facts.groupBy(*_FINEST_GRAIN).agg(
        count("*").alias("fact_rows"),
        F.sum("price").alias("prices"),
        count("price").alias("priced"),
    )
    # A listing's rows per month are bounded by the number of days. A host's are unbounded, so deduplicate hosts first.
    for id_column, occurrences in {
        "listing_id": enriched_facts,
        "host_id": enriched_facts.select(*_FINEST_GRAIN, "host_id").distinct(),
    }.items():
        partial_aggs = partial_aggs.unionByName(
            _count_first_occurrences(occurrences, id_column), allowMissingColumns=True
        )
    depth = col("depth")
    grouping_columns = (
        when(depth > index, col(level)).alias(level)
        for index, level in enumerate(_ROLLUP_LEVELS)
    )
    return (
        partial_aggs.withColumn("depth", explode(lit(list(_ROLLUP_DEPTHS))))
        .groupBy("month_year", "depth", *grouping_columns)
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum(get("listing_id", depth)).alias("listings"),
            F.sum(get("host_id", depth)).alias("hosts"),
            mean_amount(F.sum("prices"), F.sum("priced")).alias("avg_price"),
        )
    )


def find_price_outliers(
    panel: DataFrame, min_peers: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Find prices more than `iqr_multiplier` IQRs outside the quartiles for their area, room type and month."""
    priced_listings = filter_active_priced_listings(panel)
    histogram = priced_listings.groupBy(*_PEER_GROUP, "price").count()
    peer_stats = group_histogram(histogram, _PEER_GROUP, "price", "count").agg(
        F.sum("count").alias("peers"),
        quantile("price", "0.25").alias("q1"),
        quantile("price", "0.75").alias("q3"),
    )
    quartiles = materialize(peer_stats.filter(col("peers") >= min_peers))
    price = col("price")
    q1 = col("q1")
    q3 = col("q3")
    outlier_side = when(price > q3 + (q3 - q1) * iqr_multiplier, "high").when(
        price < q1 - (q3 - q1) * iqr_multiplier, "low"
    )
    return (
        priced_listings.join(broadcast_if_small(quartiles), _PEER_GROUP)
        .select(
            "listing_id",
            *_PEER_GROUP,
            price,
            "peers",
            q1.cast("double"),
            q3.cast("double"),
            outlier_side.alias("side"),
        )
        .filter("side IS NOT NULL")
    )


def _count_first_occurrences(df: DataFrame, id_column: str) -> DataFrame:
    """Compute additive distinct counts per depth by counting each ID in its first finest-grain group of a subtotal."""
    window = Window.partitionBy(id_column, "month_year").orderBy(*_ROLLUP_LEVELS)
    is_first = [row_number().over(window) == 1]
    for level in _ROLLUP_LEVELS:
        is_first.append(is_first[-1] | ~lag(level).over(window).eqNullSafe(col(level)))
    return (
        df.select(
            *_FINEST_GRAIN,
            *(is_first[depth].alias(f"new_{depth}") for depth in _ROLLUP_DEPTHS),
        )
        .groupBy(*_FINEST_GRAIN)
        .agg(
            array(*(count_if(f"new_{depth}") for depth in _ROLLUP_DEPTHS)).alias(
                id_column
            )
        )
    )
