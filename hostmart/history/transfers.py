"""Connected components of hosts linked by listing transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, count, count_if, explode

from hostmart.functions.text import is_not_missing
from hostmart.operators.components import connected_components
from hostmart.operators.joins import join_skewed_totals
from hostmart.sources.scratch import materialize


def find_transfer_groups(bronze: DataFrame) -> DataFrame:
    """Return each host with its group's ID (the smallest host_id), host count and listing count.

    Each listing adds an edge from each of its hosts to its smallest host_id, the anchor. This gives the same
    connected components as linking all pairs, and counting listings only at their anchor avoids double counting.
    """
    edges = materialize(
        bronze.filter(is_not_missing("listing_id") & is_not_missing("host_id"))
        .groupBy("listing_id")
        .agg(collect_set("host_id").alias("hosts"))
        .select(explode("hosts").alias("a"), array_min("hosts").alias("b"))
        .groupBy("a", "b")
        .agg(count_if(col("a") == col("b")).alias("anchored"))
    )
    hosts = materialize(
        edges.groupBy(col("a").alias("node"))
        .agg(F.sum("anchored").alias("anchored"))
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "node AS host_id", "coalesce(component, node) AS component", "anchored"
        )
    )
    group_totals = hosts.groupBy("component").agg(
        F.min("host_id").alias("group_id"),
        count("*").alias("group_hosts"),
        F.sum("anchored").alias("group_listings"),
    )
    members = join_skewed_totals(
        hosts, group_totals, "component", size="group_hosts", spread_by="host_id"
    )
    return members.drop("component", "anchored")
