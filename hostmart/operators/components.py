"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-ranked neighbour. The first ranks nodes by value, which contracts a
star centred on its smallest node in one step. Later iterations rank by a reseeded hash, so the node count falls by a
constant factor regardless of graph topology, and a long chain needs only O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from hostmart.operators.joins import broadcast_if_small
from hostmart.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked `node` with a member of its `component`, given undirected edges (a, b) of an orderable type."""
    links = _materialize_edges(links)
    contractions = [materialize(_lowest_neighbours(links, seed=0))]
    while not (
        links := _materialize_edges(
            _relabel(_relabel(links, "a", contractions[-1]), "b", contractions[-1])
        )
    ).isEmpty():
        contractions.append(
            materialize(_lowest_neighbours(links, seed=len(contractions)))
        )
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, "component", labels))
    return labels


def _materialize_edges(links: DataFrame) -> DataFrame:
    canonical_edges = links.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _lowest_neighbours(links: DataFrame, seed: int) -> DataFrame:
    ranks = {
        endpoint: xxhash64(endpoint, lit(seed)) if seed else lit(0) for endpoint in "ab"
    }
    endpoints = [
        struct(rank.alias("rank"), col(endpoint).alias("name"))
        for endpoint, rank in ranks.items()
    ]
    return (
        links.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["name"].alias("component"))
    )


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace nodes in `node_col` with their labels. Large inputs use a shuffle join, so AQE splits skewed nodes."""
    labels = broadcast_if_small(
        labels.select(col("node").alias(node_col), col("component").alias("_label"))
    )
    return (
        df.join(labels, node_col, "left")
        .withColumn(node_col, coalesce("_label", node_col))
        .drop("_label")
    )
