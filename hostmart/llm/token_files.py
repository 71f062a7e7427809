"""Store a corpus as grammar-compressed token IDs with random access.

The output is two Parquet tables, so Spark's output committer makes task retries safe on any file system:

- `shards`: one row per group of consecutive whole documents, with their doc_ids, token counts and a serialized
  `Grammar`. Each shard records its `part` (a range partition of doc_ids) and its `offset` within that partition.
- `parts`: each partition's offset in the global token stream. It is written last and marks the output as complete.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from hostmart.llm.arrays import to_list_array, lengths_to_offsets
from hostmart.llm.grammar import Grammar, compress
from hostmart.llm.tasks import CachedBroadcast, iter_chunks, utf8
from hostmart.llm.tokens import Encoder
from hostmart.operators.joins import broadcast_if_small
from hostmart.operators.numbering import with_global_row_number

SHARD_TOKENS = 1 << 19
_SHARDS_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, grammar binary"
_PARTS_SCHEMA = "part int, part_start long, part_tokens long"
# Shard rows are large, so the Parquet writer must check the row group size after every row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder written by `write_token_files`."""

    spark: SparkSession
    folder: str

    def documents(self, keep_ids: bool = True) -> DataFrame:
        """Decode every document into doc_id, start, n_tokens, ids_crc32 and, if `keep_ids` is set, ids."""
        schema = (
            "part int, doc_id long, start long, n_tokens long, ids_crc32 long"
            + ", ids array<int>" * keep_ids
        )
        return (
            self.shards()
            .mapInArrow(partial(_decode_documents, keep_ids), schema)
            .join(broadcast_if_small(self.parts()), "part")
            .withColumn("start", col("part_start") + col("start"))
            .drop("part", "part_start", "part_tokens")
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Decode only the tokens in [start, stop), returning one (start, ids) row per overlapping shard."""
        overlapping_parts = self.parts().filter(
            f"part_start < {stop:d} AND part_start + part_tokens > {start:d}"
        )
        first_part, last_part = overlapping_parts.agg(
            F.min("part"), F.max("part")
        ).first()
        shard_start = col("part_start") + col("offset")
        return (
            self.shards()
            .filter(col("part").between(first_part, last_part))
            .join(broadcast_if_small(overlapping_parts), "part")
            .select(
                "grammar",
                shard_start.alias("shard_start"),
                greatest(lit(0), start - shard_start).alias("start"),
                least("n_tokens", stop - shard_start).alias("stop"),
            )
            .filter("start < stop")
            .mapInArrow(_decode_ranges, "start long, ids array<int>")
        )

    def shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.folder}/shards")

    def parts(self) -> DataFrame:
        return self.spark.read.schema(_PARTS_SCHEMA).parquet(f"{self.folder}/parts")


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenFiles:
    """Tokenize each document, append `end_id`, and write the token IDs to a new folder in ascending doc_id order.

    Null text is treated as empty, and a document longer than `shard_tokens` gets its own shard. Null doc_ids sort
    last. Rows with duplicate doc_ids are all kept, ordered by text hash. Other columns are ignored. Empty input
    produces a folder that reads back as an empty DataFrame.
    """
    spark = documents.sparkSession
    files = TokenFiles(spark, folder)
    # The input partition ID only breaks ties between identical rows, and lets a skewed key span several partitions.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    (
        documents.select(col("doc_id").cast("long"), utf8("text").alias("text"))
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _compress_partition,
                CachedBroadcast(spark, Encoder(tokenizer_path)),
                end_id,
                shard_tokens,
            ),
            _SHARDS_SCHEMA,
        )
        .write.options(**_SMALL_ROW_GROUP_OPTIONS)
        .parquet(f"{folder}/shards")
    )
    part_sizes = (
        files.shards().groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    )
    part_positions = with_global_row_number(
        part_sizes, ["part"], "position", copies="part_tokens"
    )
    part_positions.selectExpr(
        "part", "position - 1 AS part_start", "part_tokens"
    ).write.parquet(f"{folder}/parts")
    return files


def _compress_partition(
    encoder: CachedBroadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for doc_ids, id_arrays in _iter_shards(
        _encode_documents(encoder, end_id, batches), shard_tokens
    ):
        ids = np.concatenate(id_arrays)
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_tokens": [list(map(len, id_arrays))],
                "grammar": [compress(ids).to_bytes()],
            }
        )
        offset += len(ids)


def _encode_documents(
    encoder: CachedBroadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            ids, offsets = encoder.value.encode(batch["text"][chunk])
            terminated_ids = np.split(
                np.insert(ids, offsets[1:], end_id),
                lengths_to_offsets(np.diff(offsets) + 1)[1:-1],
            )
            yield from zip(batch["doc_id"][chunk].to_pylist(), terminated_ids)


def _iter_shards(
    documents: Iterator[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[tuple[list, list]]:
    doc_ids, id_arrays, n_tokens = [], [], 0
    for doc_id, ids in documents:
        if doc_ids and n_tokens + len(ids) > shard_tokens:
            yield doc_ids, id_arrays
            doc_ids, id_arrays, n_tokens = [], [], 0
        doc_ids.append(doc_id)
        id_arrays.append(ids)
        n_tokens += len(ids)
    if doc_ids:
        yield doc_ids, id_arrays


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            yield shard, Grammar.from_bytes(shard["grammar"])


def _decode_documents(
    keep_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_shard_grammars(batches):
        ids = grammar.decode(0, shard["n_tokens"])
        offsets = lengths_to_offsets(shard["doc_tokens"])
        columns = {
            "part": np.full(len(shard["doc_ids"]), shard["part"], np.int32),
            "doc_id": pa.array(shard["doc_ids"], pa.int64()),
            "start": shard["offset"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": list(map(zlib.crc32, np.split(ids, offsets[1:-1]))),
        }
        yield pa.record_batch(
            columns
            | (
                {"ids": to_list_array(ids.astype(np.int32), offsets)}
                if keep_ids
                else {}
            )
        )


def _decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard_range, grammar in _iter_shard_grammars(batches):
        ids = grammar.decode(shard_range["start"], shard_range["stop"]).astype(np.int32)
        yield pa.record_batch(
            {
                "start": [shard_range["shard_start"] + shard_range["start"]],
                "ids": pa.array([ids]),
            }
        )
