"""First-come, first-served key allocation, where each claimant acquires all of its keys or none."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, sort_array, when

from hostmart.operators.components import connected_components
from hostmart.operators.joins import broadcast_if_small
from hostmart.sources.scratch import materialize

# Keys with more claimants than this are not deduplicated, so their claimant lists are never collected.
_MAX_COMPARED_CLAIMANTS = 64


def find_rejected_claimants(claims: DataFrame) -> DataFrame:
    """Return claimants that request an already allocated key, given distinct rows of `claimant` and `key` structs.

    Claimants are processed in ascending order and a rejected one acquires no keys, so each outcome can depend on a
    chain of earlier ones. Among claimants with identical contested keys, only the first can succeed, which resolves a
    hot key in one aggregation. The remaining candidates form connected components, which are resolved in parallel.
    """
    contested = _find_contested_keys(claims)
    candidates = materialize(
        contested.groupBy("keys").agg(F.min("claimant").alias("claimant"))
    )
    candidate_keys = candidates.select(
        col("claimant").alias("a"), explode("keys").alias("key")
    )
    first_claimants = materialize(
        candidate_keys.groupBy("key").agg(F.min("a").alias("b"))
    )
    components = connected_components(
        candidate_keys.join(broadcast_if_small(first_claimants), "key")
    ).withColumnRenamed("node", "claimant")
    rejected_candidates = (
        candidates.join(components, "claimant")
        .repartition("component")
        .sortWithinPartitions("claimant")
        .mapInArrow(
            _resolve_claims_in_order, claims.select("claimant").schema.toNullable()
        )
    )
    return (
        contested.join(candidates, "claimant", "left_anti")
        .select("claimant")
        .unionByName(rejected_candidates)
    )


def _find_contested_keys(claims: DataFrame) -> DataFrame:
    """Return each claimant's sorted `keys` that others also claim, deduplicating keys with identical claimants."""
    claimant_counts = materialize(claims.groupBy("key").count().filter("count > 1"))
    contested_claims = materialize(
        claims.join(broadcast_if_small(claimant_counts), "key")
    )
    is_within_limit = col("count") <= _MAX_COMPARED_CLAIMANTS
    representative_keys = (
        contested_claims.groupBy("key", "count")
        .agg(
            sort_array(collect_list(when(is_within_limit, col("claimant")))).alias(
                "queue"
            )
        )
        .groupBy("queue", when(~is_within_limit, col("key")))
        .agg(F.min("key").alias("key"))
    )
    deduplicated = contested_claims.join(
        broadcast_if_small(materialize(representative_keys.select("key"))),
        "key",
        "left_semi",
    )
    return materialize(
        deduplicated.groupBy("claimant").agg(
            sort_array(collect_list("key")).alias("keys")
        )
    )


def _resolve_claims_in_order(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    allocated_keys = set()
    for batch in batches:
        rejected_mask = []
        for requested_keys in batch["keys"].to_pylist():
            keys = {tuple(key.values()) for key in requested_keys}
            rejected_mask.append(not allocated_keys.isdisjoint(keys))
            if not rejected_mask[-1]:
                allocated_keys |= keys
        yield batch.select(["claimant"]).filter(rejected_mask)
