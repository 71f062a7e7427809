"""Split CSV files of any size on record boundaries without shuffling their contents.

A block may start inside a quoted field, which cannot be detected from the block alone. The first pass therefore
scans each block from both initial states: inside and outside quotes. These summaries determine, per file, the offset
of each block's first record and the number of preceding records. The second pass reads the byte ranges between
consecutive offsets. A small file is a single block.
"""

import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    lag,
    last,
    lead,
    row_number,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hostmart.sources.csv_records import ENDS_INSIDE_QUOTES
from hostmart.sources.scratch import materialize
from hostmart.sources.task_files import resolve_filesystem

_SCAN_RESULT_TYPE = pa.struct(
    {"start": pa.int64(), "records": pa.int64(), "ends_inside": pa.int64()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
        "block": pa.int64(),
    }
    | {"outside": _SCAN_RESULT_TYPE, "inside": _SCAN_RESULT_TYPE}
)
_FILE_OPEN_COST_BYTES = 64 * 1024
_ENDS_INSIDE_QUOTES_RE = re.compile(ENDS_INSIDE_QUOTES.encode())


def read_file_splits(
    files_df: DataFrame, folder_uri: str, block_bytes: int
) -> DataFrame:
    """Read the files in a materialized (file_name, path, size) listing as splits for `parse_csv_splits`."""
    cost_bytes = (
        files_df.agg(F.sum(col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        cost_bytes // max(block_bytes, _FILE_OPEN_COST_BYTES),
    )
    blocks_df = (
        files_df.withColumn(
            "block",
            expr(f"explode(sequence(0L, greatest(size - 1, 0L), {block_bytes}L))"),
        )
        .repartition(num_partitions, "path", "block")
        .mapInArrow(
            partial(_scan_blocks, folder_uri, block_bytes),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
    )
    return (
        materialize(_plan_splits(blocks_df))
        .repartition(num_partitions, "path", "start")
        .mapInArrow(
            partial(_read_splits, folder_uri),
            "file_name string, text binary, earlier long, is_broken boolean",
        )
        .select(
            "file_name",
            col("text").cast("string").alias("file_text"),
            "earlier",
            "is_broken",
        )
    )


def _plan_splits(blocks_df: DataFrame) -> DataFrame:
    """Compute record-aligned byte ranges. A file with no records or an unclosed quote gets one empty range."""
    window = Window.partitionBy("file_name").orderBy("path", "block")
    file_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A block either resets the quote state (both scans end in the same state), preserves it or flips it.
    flip = col("outside.ends_inside")
    flip_count = F.sum(flip).over(window)
    flips_before_reset = F.max(
        when(flip == col("inside.ends_inside"), col("flips") - flip).otherwise(0)
    ).over(window)
    scan_result = when(lag("ends_inside").over(window), col("inside")).otherwise(
        col("outside")
    )
    next_start = when(
        lead("path").over(window) == col("path"), lead("start").over(window)
    )
    return (
        blocks_df.withColumn("flips", flip_count)
        .withColumn("ends_inside", (col("flips") - flips_before_reset) % 2 == 1)
        .withColumns({"start": scan_result["start"], "records": scan_result["records"]})
        .withColumn("is_broken", last("ends_inside").over(file_window))
        .withColumns(
            {
                "earlier": F.sum("records").over(window) - col("records"),
                "is_read": ~col("is_broken") & (F.sum("records").over(file_window) > 0),
                "is_first": row_number().over(window) == 1,
            }
        )
        .where("if(is_read, records > 0, is_first)")
        .withColumn("stop", when(col("is_read"), coalesce(next_start, "size")))
        .withColumn("header_path", first("path").over(window))
        .select(
            "file_name", "path", "header_path", "start", "stop", "earlier", "is_broken"
        )
    )


def _scan_blocks(
    folder_uri: str, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_filesystem(folder_uri)
    for batch in batches:
        scan_results = []
        for block in batch.to_pylist():
            end_offset = block["block"] + block_bytes
            with io.BufferedReader(
                filesystem.open_input_file(f"{folder}/{block['path']}")
            ) as stream:
                lines = list(
                    takewhile(
                        lambda line: line[0] < end_offset,
                        _iter_lines(stream, block["block"]),
                    )
                )
            scan_results.append(
                block
                | {
                    "outside": _scan_lines(lines, False),
                    "inside": _scan_lines(lines, True),
                }
            )
        yield pa.RecordBatch.from_pylist(scan_results, _BLOCK_SCHEMA)


def _read_splits(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_filesystem(folder_uri)
    for split in (split for batch in batches for split in batch.to_pylist()):
        text = b""
        if split["earlier"]:
            with io.BufferedReader(
                filesystem.open_input_file(f"{folder}/{split['header_path']}")
            ) as stream:
                text = _read_header(stream)
        if split["stop"]:
            with filesystem.open_input_file(f"{folder}/{split['path']}") as file:
                text += file.read_at(split["stop"] - split["start"], split["start"])
        output_batch = pa.RecordBatch.from_pylist([split | {"text": text}])
        yield output_batch.select(["file_name", "text", "earlier", "is_broken"])


def _iter_lines(stream: io.BufferedReader, start: int) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, line) for each line that begins at or after `start`, skipping the byte order mark."""
    stream.seek(max(start - 1, 0))
    if start:
        stream.readline()
    elif stream.read(len(BOM_UTF8)) != BOM_UTF8:
        stream.seek(0)
    offset = stream.tell()
    for line in stream:
        yield offset, line
        offset += len(line)


def _scan_lines(lines: list[tuple[int, bytes]], in_quotes: bool) -> dict[str, int]:
    record_offsets = []
    for offset, line in lines:
        if not in_quotes and not _is_blank(line):
            record_offsets.append(offset)
        in_quotes = _ends_inside_quotes(line, in_quotes)
    return {
        "start": min(record_offsets, default=0),
        "records": len(record_offsets),
        "ends_inside": int(in_quotes),
    }


def _read_header(stream: io.BufferedReader) -> bytes:
    lines, in_quotes = [], False
    for _, line in _iter_lines(stream, 0):
        lines.append(line)
        if not (in_quotes := _ends_inside_quotes(line, in_quotes)) and not _is_blank(
            line
        ):
            break
    return b"".join(lines)


def _is_blank(line: bytes) -> bool:
    return line in (b"\n", b"\r\n")


def _ends_inside_quotes(line: bytes, in_quotes: bool) -> bool:
    return (
        bool(_ENDS_INSIDE_QUOTES_RE.fullmatch(b'"' * in_quotes + line))
        if b'"' in line
        else in_quotes
    )
