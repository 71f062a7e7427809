"""Exact substring deduplication: remove every long repeated substring in a corpus using sharded suffix arrays.

A suffix array only finds repeats within its own shard, so the corpus is partitioned by content. Each window's anchor
determines its partition key (`route`), and identical windows have identical anchors. These optimizations miss no
repeats:

- A window with a unique anchor cannot repeat, so it is filtered out.
- An anchor takes its route from one of the text segments that contain it, so adjacent windows are shuffled together
  as one passage. A high-frequency anchor gets its own route.
- Identical texts and identical passages are marked as fully repeated and deduplicated before further processing.
- A skewed route with too many distinct passages is split using longer anchors.

Each shard is then suffix-sorted on disk, and its longest common prefix (LCP) array identifies the repeated windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hostmart.errors import HostmartError
from hostmart.llm.anchors import RUNS_TYPE, anchor_runs
from hostmart.llm.arrays import as_list, flatten_binary_array
from hostmart.llm.induced_sort import MAX_LCP_LENGTH, DiskArrayAllocator, sort_suffixes
from hostmart.llm.spans import SPANS_TYPE, remove_spans
from hostmart.llm.tasks import iter_chunks, map_texts, text_digest, utf8, with_text
from hostmart.operators.joins import broadcast_if_small
from hostmart.sources.filesystem import FileSystem
from hostmart.sources.scratch import materialize, new_scratch_path

WINDOW_BYTES = 400
_SEGMENT_BYTES = 8192
# Shard text encoding: 0 is the end sentinel, 1 terminates a passage, and byte values are offset by 2.
_PASSAGE_SEPARATOR = 1
_BYTE_SYMBOL_OFFSET = 2


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. They do not affect the result."""

    shard_bytes: int = 2 << 20
    max_shards: int = (
        1 << 17
    )  # one task per shard; at this cap shards grow instead, which only costs disk space
    common_anchor_runs: int = 512
    crowded_route_bytes: int = 32 << 20
    queue_folder: str | None = (
        None  # must be mounted on every executor; defaults to a shared checkpoint subfolder
    )

    def shards_for(self, total_bytes: int) -> int:
        return min(total_bytes // self.shard_bytes + 1, self.max_shards)


def remove_repeated_spans(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs at another position, in the same text or another.

    Returns one row per input row: doc_id, n_bytes, spans (the maximal removed ranges) and kept (the remaining bytes;
    a span boundary may split a multi-byte character). All occurrences are removed, including those in duplicate rows,
    so no tie-breaking is needed. Null text is treated as empty, texts shorter than the window are unchanged, and long
    texts are searched in full. Rows with null ids are preserved, other columns are ignored, and empty input produces
    empty output.
    """
    if not 1 <= window <= MAX_LCP_LENGTH:
        raise ValueError(f"the window must have 1 to {MAX_LCP_LENGTH} bytes")
    spark = documents.sparkSession
    disk = DiskArrayAllocator(
        sharding.queue_folder or _create_mounted_scratch_dir(spark)
    )
    texts = documents.select(
        "doc_id", utf8("text").alias("text"), text_digest("text").alias("digest")
    )
    repeated_ranges = _find_repeated_ranges(
        texts.filter(length("text") >= window),
        window,
        (window + 1) // 2,
        sharding,
        disk,
    )
    return texts.join(
        broadcast_if_small(materialize(_merge_overlapping_ranges(repeated_ranges))),
        "digest",
        "left",
    ).select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array().cast(SPANS_TYPE)).alias("spans"),
        remove_spans(spark, col("text"), col("spans")).alias("kept"),
    )


def _find_repeated_ranges(
    df: DataFrame,
    window: int,
    anchor_bytes: int,
    sharding: ShardingConfig,
    disk: DiskArrayAllocator,
) -> DataFrame:
    """Return ranges (digest, start, stop) that together cover all repeated windows in `df` (digest, text)."""
    runs = map_texts(
        df.sparkSession, partial(anchor_runs, window, anchor_bytes), RUNS_TYPE, "text"
    )
    unique_texts = _deduplicate_by_digest(
        df.select("digest", length("text").alias("size"), runs.alias("runs")), "runs"
    )
    candidate_runs = materialize(
        _route_candidate_runs(unique_texts, sharding).join(
            unique_texts.select("node", "digest"), "node"
        )
    )
    passages = with_text(candidate_runs, df).mapInArrow(
        partial(_extract_passages, window),
        "source binary, offset long, route long, text binary",
    )
    passages = materialize(
        passages.withColumns({"digest": text_digest("text"), "size": length("text")})
    )
    unique_passages = _deduplicate_by_digest(passages, "route", "text")
    matches = _find_repeats_in_passages(
        unique_passages, window, anchor_bytes, sharding, disk
    )
    passage_ranges = materialize(
        matches.unionByName(_get_exact_duplicate_ranges(unique_passages))
    )
    source_ranges = passages.join(passage_ranges, "digest").selectExpr(
        "source AS digest", "offset + start AS start", "offset + stop AS stop"
    )
    return source_ranges.unionByName(_get_exact_duplicate_ranges(unique_texts))


def _find_repeats_in_passages(
    passages: DataFrame,
    window: int,
    anchor_bytes: int,
    sharding: ShardingConfig,
    disk: DiskArrayAllocator,
) -> DataFrame:
    route_sizes = passages.groupBy("route").agg(F.sum("size").alias("load"))
    skewed_routes = materialize(
        route_sizes.filter(
            (col("load") > sharding.crowded_route_bytes) & (anchor_bytes < window)
        )
    )
    unskewed_passages = passages.join(
        broadcast_if_small(skewed_routes), "route", "left_anti"
    )
    n_shards = sharding.shards_for(unskewed_passages.agg(F.sum("size")).first()[0] or 0)
    matches = (
        unskewed_passages.select("route", "node", "text")
        .repartition(n_shards, "route")
        .mapInArrow(
            partial(_search_shard, window, disk), "node long, start long, stop long"
        )
        .join(passages.select("node", "digest"), "node")
        .drop("node")
    )
    if skewed_routes.isEmpty():
        return matches
    skewed_passages = passages.join(
        broadcast_if_small(skewed_routes), "route", "left_semi"
    )
    return matches.unionByName(
        _find_repeated_ranges(
            skewed_passages,
            window,
            window - (window - anchor_bytes) // 4,
            sharding,
            disk,
        )
    )


def _deduplicate_by_digest(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per digest with a unique id, size, copy count and `columns`, which must depend only on the text."""
    first_values = (first(name).alias(name) for name in ("size", *columns))
    deduplicated = df.groupBy("digest").agg(count("*").alias("copies"), *first_values)
    return materialize(deduplicated.withColumn("node", monotonically_increasing_id()))


def _get_exact_duplicate_ranges(texts: DataFrame) -> DataFrame:
    return texts.filter("copies > 1").selectExpr(
        "digest", "0L AS start", "CAST(size AS long) AS stop"
    )


def _route_candidate_runs(texts: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Return each text's runs of potentially repeated windows with their routes, sorted by start offset."""
    segment_hash = xxhash64("digest", expr(f"start div {_SEGMENT_BYTES}"))
    runs = texts.select("node", "digest", inline("runs"))
    route = when(count("*") > sharding.common_anchor_runs, col("anchor")).otherwise(
        F.min(segment_hash)
    )
    routes = (
        runs.groupBy("anchor")
        .agg(route.alias("route"), F.sum("occurrences").alias("total"))
        .filter("total > 1")
    )
    return (
        runs.join(broadcast_if_small(materialize(routes.drop("total"))), "anchor")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("start", "windows", "route"))).alias("cuts")
        )
    )


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("digest").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn(
            "opens", coalesce(col("start") > previous_max_stop, lit(True))
        )
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("digest", "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "range"
            )
        )
        .groupBy("digest")
        .agg(sort_array(collect_list("range")).alias("spans"))
    )


def _create_mounted_scratch_dir(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "queues")
    fs = FileSystem(spark, path)
    if urlparse(fs.uri(path)).scheme != "file":
        raise HostmartError(
            "the checkpoint folder is not a mounted one; name a queue_folder for the suffix sort"
        )
    return unquote(urlparse(fs.uri(fs.make_temporary_folder(path, "sort"))).path)


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs with the same route into passages. Each window is fully contained in exactly one passage."""
    for batch in batches:
        for row_slice in iter_chunks(batch["text"]):
            chunk, passages = batch[row_slice], []
            for source_digest, text, runs in zip(
                as_list(chunk["digest"]), as_list(chunk["text"]), chunk["cuts"]
            ):
                starts, window_counts, routes = (
                    field.to_numpy() for field in runs.values.flatten()
                )
                stops = starts + window_counts
                boundaries = (
                    np.flatnonzero(
                        (routes[1:] != routes[:-1]) | (starts[1:] != stops[:-1])
                    )
                    + 1
                )
                for group_start, group_stop in pairwise([0, *boundaries, len(starts)]):
                    stop = int(stops[group_stop - 1])
                    for start in range(starts[group_start], stop, _SEGMENT_BYTES):
                        passage = text[
                            start : min(start + _SEGMENT_BYTES, stop) + window - 1
                        ]
                        passages.append(
                            (source_digest, start, int(routes[group_start]), passage)
                        )
            yield pa.record_batch(
                list(zip(*passages)), ["source", "offset", "route", "text"]
            )


def _search_shard(
    window: int, disk: DiskArrayAllocator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a suffix array over a shard's passages and yield the runs of windows shared by adjacent suffixes."""
    node_ids, sizes = [], []

    def iter_symbols() -> Iterator[np.ndarray]:
        for batch in batches:
            for row_slice in iter_chunks(batch["text"]):
                data, offsets = flatten_binary_array(batch["text"][row_slice])
                node_ids.append(batch["node"][row_slice].to_numpy().copy())
                sizes.append(np.diff(offsets))
                yield np.insert(
                    data + np.int16(_BYTE_SYMBOL_OFFSET),
                    offsets[1:],
                    _PASSAGE_SEPARATOR,
                )
        yield np.zeros(1)

    text = disk.concatenate(iter_symbols(), np.int16)
    if not node_ids:
        return
    suffix_array, lcp = sort_suffixes(text, _BYTE_SYMBOL_OFFSET + 256, window, disk)
    is_repeated = disk.zeros(len(text), bool)
    for block in disk.blocks(len(text)):
        match_ranks = block.start + np.flatnonzero(lcp[block] >= window)
        is_repeated[suffix_array[match_ranks]] = is_repeated[
            suffix_array[match_ranks - 1]
        ] = True
    node_ids, sizes = np.concatenate(node_ids), np.concatenate(sizes)
    passage_ends = np.cumsum(sizes + 1) - 1
    for block in disk.blocks(len(text)):
        positions = block.start + np.flatnonzero(is_repeated[block])
        passage_indices = np.searchsorted(passage_ends, positions)
        in_bounds = positions + window <= passage_ends[passage_indices]
        positions = positions[in_bounds]
        passage_indices = passage_indices[in_bounds]
        is_run_start = np.diff(positions, prepend=-2) > 1
        is_run_end = np.diff(positions, append=len(text) + 1) > 1
        passage_indices = passage_indices[is_run_start]
        passage_starts = passage_ends[passage_indices] - sizes[passage_indices]
        ranges = {
            "node": node_ids[passage_indices],
            "start": positions[is_run_start] - passage_starts,
            "stop": positions[is_run_end] - passage_starts + window,
        }
        yield pa.record_batch(ranges)
