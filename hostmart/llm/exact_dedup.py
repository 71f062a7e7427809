"""Exact deduplication of batches against immutable snapshots.

Each batch is stored as a snapshot with one binary fuse filter per bucket of digests. The digests of a new batch are
cogrouped with those filters by bucket, so no filter is broadcast. A row is a duplicate candidate (the `suspect` column)
only if its digest passes a filter or repeats within its batch. Candidates are grouped by their text bytes and joined to
the stored texts with the same digest, so neither a false positive nor a digest collision can drop a document.
Duplicates are aggregated map-side before that comparison, and the result is joined back by digest to avoid shuffling
their text.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)

from hostmart.llm.fuse_filter import FuseFilter, build_filter
from hostmart.llm.tasks import text_digest, utf8
from hostmart.operators.joins import broadcast_if_small
from hostmart.sources.scratch import materialize, new_scratch_path

FILTER_KEYS = 1 << 20


@dataclass(frozen=True)
class Snapshot:
    """An `add_batch` output folder with the tables `rows`, `settled` (resolved candidates) and `filters`.

    The `filters` table is written last.
    """

    spark: SparkSession
    folder: str

    def decisions(self) -> DataFrame:
        """Return each row's digest, identity, head (the identity of its canonical row) and, if retained, document."""
        unique = (
            self.table("rows")
            .filter("NOT suspect")
            .drop("suspect")
            .withColumn("head", col("identity"))
        )
        return unique.unionByName(self.table("settled"))

    def entries(self) -> DataFrame:
        """Return the decisions for canonical rows only."""
        return self.decisions().filter("identity = head")

    def screen(self, digests: DataFrame) -> DataFrame:
        """Probe the filters with distinct `digests` and return those that this snapshot may contain."""
        filters = self.table("filters")
        if (first_filter := filters.select("buckets").first()) is None:
            return digests.select("digest").limit(0)
        by_bucket = _assign_buckets(digests, first_filter.buckets).groupBy("bucket")
        return by_bucket.cogroup(filters.groupBy("bucket")).applyInArrow(
            _probe_bucket_filters, "digest binary"
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def add_batch(
    batch: DataFrame,
    prior_snapshots: Sequence[Snapshot],
    folder: str,
    digest_fn: Callable[[str], Column] = text_digest,
) -> Snapshot:
    """Deduplicate a batch of documents against `prior_snapshots` and write it to `folder` as a new snapshot.

    Texts are compared byte for byte, regardless of length, and null is treated as empty. If a text already exists in a
    snapshot, that row remains canonical. Otherwise the row with the largest doc_id is retained, with null ids ranked
    lowest and exactly one row retained on a tie. Other columns are passed through and may have any name. An empty
    batch produces an empty snapshot.
    """
    spark = batch.sparkSession
    snapshot = Snapshot(spark, folder)
    rows = batch.select(
        digest_fn("text").alias("digest"), struct("*").alias("document")
    )
    digest_counts = materialize(rows.groupBy("digest").count())
    filter_hits = [
        materialize(prior.screen(digest_counts)) for prior in prior_snapshots
    ]
    candidates = materialize(
        _union(
            [digest_counts.filter("count > 1").select("digest"), *filter_hits]
        ).distinct()
    )
    identity = struct(
        "document.doc_id", lit(len(prior_snapshots)).alias("batch"), col("row")
    )
    (
        rows.join(
            broadcast_if_small(candidates.withColumn("suspect", lit(True))),
            "digest",
            "left",
        )
        .withColumn("row", monotonically_increasing_id())
        .select(
            "digest",
            "document",
            identity.alias("identity"),
            col("suspect").isNotNull().alias("suspect"),
        )
        .write.parquet(f"{folder}/rows")
    )
    prior_entries = [
        prior.entries().join(broadcast_if_small(hits), "digest", "left_semi")
        for prior, hits in zip(prior_snapshots, filter_hits)
    ]
    _resolve_duplicate_candidates(
        snapshot.table("rows").filter("suspect"), prior_entries
    ).write.parquet(f"{folder}/settled")
    n_buckets = max(
        spark.sparkContext.defaultParallelism, digest_counts.count() // FILTER_KEYS + 1
    )
    (
        _assign_buckets(snapshot.entries(), n_buckets)
        .drop("digest")
        .groupBy("bucket")
        .applyInArrow(
            _build_bucket_filter,
            "bucket long, seed long, segment_length long, cells binary",
        )
        .withColumn("buckets", lit(n_buckets))
        .write.parquet(f"{folder}/filters")
    )
    return snapshot


def backfill(
    documents: DataFrame, folder: str | None = None, batches: int = 2
) -> list[Snapshot]:
    """Build snapshots for a whole table in descending doc_id ranges, so the largest id of each text is retained."""
    folder = folder or new_scratch_path(documents.sparkSession, "snapshots")
    quantiles = percentile_approx("doc_id", [i / batches for i in range(batches)])
    bounds = (documents.select(quantiles).first()[0] or [])[1:]
    batch_id_col = sum(
        (when(col("doc_id") > bound, 0).otherwise(1) for bound in bounds), lit(0)
    )
    snapshots: list[Snapshot] = []
    for batch_id in range(len(bounds) + 1):
        snapshots.append(
            add_batch(
                documents.filter(batch_id_col == batch_id),
                snapshots,
                f"{folder}/{batch_id}",
            )
        )
    return snapshots


def get_duplicate_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and digest for every row across all batches."""
    decisions = _union(snapshot.decisions() for snapshot in snapshots)
    duplicate_counts = materialize(
        decisions.filter("identity != head").groupBy("head").count()
    )
    return decisions.join(broadcast_if_small(duplicate_counts), "head", "left").select(
        "identity.doc_id",
        col("head.doc_id").alias("keep_id"),
        (coalesce("count", lit(0)) + 1).alias("group_size"),
        expr("identity = head").alias("kept"),
        "digest",
    )


def get_distinct_documents(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return the deduplicated documents with their original columns."""
    return _union(snapshot.entries() for snapshot in snapshots).select("document.*")


def _resolve_duplicate_candidates(
    candidates: DataFrame, prior_entries: Sequence[DataFrame]
) -> DataFrame:
    """Map each candidate to its canonical row. The final join key includes text bytes only for digest collisions."""
    texts = materialize(_get_distinct_texts(candidates, prior_entries))
    collisions = broadcast_if_small(
        materialize(texts.groupBy("digest").count().filter("count > 1"))
    )
    variant = utf8(when(col("count").isNotNull(), col("document.text"))).alias(
        "variant"
    )

    def with_join_key(df: DataFrame, column: str) -> DataFrame:
        return df.join(collisions, "digest", "left").select("digest", variant, column)

    duplicates = (
        with_join_key(candidates, "identity")
        .join(with_join_key(texts, "head"), ["digest", "variant"])
        .filter("identity != head")
    )
    return texts.filter("identity = head").unionByName(
        duplicates.drop("variant"), allowMissingColumns=True
    )


def _get_distinct_texts(
    candidates: DataFrame, prior_entries: Sequence[DataFrame]
) -> DataFrame:
    """Group by text bytes and return digest, head, and the identity and document of this batch's top-ranked row."""
    join_keys = ["digest", "bytes"]
    text = utf8("document.text").alias("bytes")

    def replace_text(value: Column) -> Column:
        return col("document").withField(
            "text", when(col("document.text").isNotNull(), value)
        )

    # The text is already in the grouping key, so clear it in the document to avoid shuffling it twice.
    texts = candidates.groupBy("digest", text).agg(
        F.max("identity").alias("identity"),
        max_by(replace_text(lit("")), "identity").alias("document"),
    )
    canonical_id = col("identity")
    if prior_entries:
        existing = _union(
            df.select("digest", text, col("identity").alias("known"))
            for df in prior_entries
        )
        texts = texts.join(existing, join_keys, "left")
        canonical_id = coalesce("known", canonical_id)
    document = replace_text(
        col("bytes").cast(candidates.schema["document"].dataType["text"].dataType)
    )
    return texts.select(
        "digest", "identity", canonical_id.alias("head"), document.alias("document")
    )


def _assign_buckets(digests: DataFrame, n_buckets: int) -> DataFrame:
    return digests.select("digest", xxhash64("digest").alias("key")).withColumn(
        "bucket", pmod("key", n_buckets)
    )


def _build_bucket_filter(keys: pa.Table) -> pa.Table:
    fuse = build_filter(keys["key"].to_numpy())
    columns = {
        "seed": [fuse.seed],
        "segment_length": [fuse.segment_length],
        "cells": [fuse.cells.tobytes()],
    }
    return pa.table({"bucket": keys["bucket"][:1], **columns})


def _probe_bucket_filters(digests: pa.Table, filters: pa.Table) -> pa.Table:
    hit_mask = np.zeros(len(digests), bool)
    for row in filters.to_pylist():
        fuse = FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["cells"], np.uint8)
        )
        hit_mask |= fuse.may_contain(digests["key"].to_numpy())
    return digests.select(["digest"]).filter(hit_mask)


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
