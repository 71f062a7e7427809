"""Helpers for passing texts and fitted models to Python workers.

Spark's default Arrow batch size suits narrow rows. The helpers that send texts to Python set the session's limit to
`BATCH_BYTES`, because both the executor and its Python workers retain the memory allocated for their largest batch.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, sha2, unhex

from hostmart.llm.arrays import lengths_to_offsets, run_offsets
from hostmart.operators.joins import broadcast_if_small
from hostmart.sources.scratch import materialize

BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 512
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class CachedBroadcast:
    """Broadcasts an object from this library. Each Python worker deserializes it once and caches it across tasks."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["loaded"]


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text column, treating null as empty."""
    return unhex(sha2(utf8(text), 256))


def with_text(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join the binary `text` from `documents` onto a materialized `df` by `digest`, deduplicating the texts first."""
    required_digests = broadcast_if_small(materialize(df.select("digest").distinct()))
    texts = documents.select(
        text_digest("text").alias("digest"), utf8("text").alias("text")
    )
    return df.join(
        texts.join(required_digests, "digest", "left_semi").dropDuplicates(["digest"]),
        "digest",
    )


def iter_chunks(*columns: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `CHUNK_BYTES` to keep a task's working arrays small. Texts are never split."""
    row_sizes = _ROW_OVERHEAD_BYTES + np.sum(
        [pc.binary_length(column).to_numpy() for column in columns], axis=0
    )
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(row_sizes)[:-1] // CHUNK_BYTES)
    ):
        yield slice(start, stop)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a batch size limit suited to rows that contain text."""
    df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_texts(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *texts: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of UTF-8 encoded texts, producing one value per row.

    `func` is broadcast, so any state it captures must be bounded in size.
    """
    spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    broadcast_func = CachedBroadcast(spark, func)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_func.value(*(column[row_slice] for column in columns))
                for row_slice in iter_chunks(*columns)
            ]
        )

    # The UDF is deterministic. Marking it nondeterministic only stops the optimizer from re-evaluating it for a filter.
    return arrow_udf(apply, return_type).asNondeterministic()(*map(utf8, texts))
