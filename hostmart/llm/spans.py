"""Helpers for removing byte ranges from texts."""

import json
from collections.abc import Iterable
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import size, to_json, when

from hostmart.llm.arrays import as_list
from hostmart.llm.tasks import map_texts, utf8

SPANS_TYPE = "array<struct<start: long, stop: long>>"


def remove_spans(spark: SparkSession, text: Column, spans: Column) -> Column:
    """Remove sorted, non-overlapping `spans` from the bytes of `text`. Texts without spans are not sent to Python."""
    has_spans = size(spans) > 0
    remaining_bytes = map_texts(
        spark, _remove_spans_batch, "binary", when(has_spans, text), to_json(spans)
    )
    return when(has_spans, remaining_bytes).otherwise(utf8(text))


def parse_spans(spans_as_json: bytes) -> list[tuple[int, int]]:
    """Parse JSON-encoded spans into (start, stop) tuples. Empty input returns an empty list."""
    return (
        [(span["start"], span["stop"]) for span in json.loads(spans_as_json)]
        if spans_as_json
        else []
    )


def cut_out(text: bytes, spans: Iterable[Iterable[int]]) -> bytes:
    """Return `text` with the sorted, non-overlapping (start, stop) spans removed."""
    boundaries = [0, *chain.from_iterable(spans), len(text)]
    return b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(cut_out, as_list(texts), map(parse_spans, as_list(spans))), pa.binary()
    )
