"""List, write and move files on executors using Arrow file systems, since the file count grows with the data."""

import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from hostmart.sources.filesystem import FileSystem

STAGING_DIR = "_drafts"


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def list_files(
    spark: SparkSession, location: str, excluded_names: tuple[str, ...]
) -> DataFrame:
    """List a directory's files, including hidden ones, as (file_name, path, size) with paths relative to `location`.

    Entries in `excluded_names` are skipped. A subdirectory is treated as a multipart file: it yields one row per
    part, with the subdirectory's name as file_name.
    """
    uri = FileSystem(spark, location).uri(location)

    def list_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = resolve_filesystem(uri)
        rows = [
            {
                "file_name": entry.base_name,
                "path": part.path.removeprefix(folder).lstrip("/"),
                "size": part.size,
            }
            for entry in filesystem.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )
            if entry.base_name not in excluded_names
            for part in (
                [entry]
                if entry.is_file
                else filesystem.get_file_info(fs.FileSelector(entry.path))
            )
            if part.is_file
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return spark.range(1, numPartitions=1).mapInArrow(
        list_entries, "file_name string, path string, size long"
    )


def write_files(df: DataFrame, location: str) -> None:
    """Write one file per (path, text) row. Files are staged and renamed when complete, so task retries are safe."""
    uri = FileSystem(df.sparkSession, location).uri(location)

    def write_batch(batch: list[dict]) -> None:
        filesystem, folder = resolve_filesystem(uri)
        filesystem.create_dir(f"{folder}/{STAGING_DIR}")
        for row in batch:
            staging_path = f"{folder}/{STAGING_DIR}/{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                staging_path, compression=None
            ) as stream:
                stream.write(row["text"].encode())
            _move(filesystem, staging_path, f"{folder}/{row['path']}")

    _for_each_batch(df, write_batch)


def move_files(df: DataFrame, location: str, target: str) -> None:
    """Move each relative `path` from `location` to `target`. Missing files are assumed moved by an earlier attempt."""
    source_uri, target_uri = map(
        FileSystem(df.sparkSession, location).uri, (location, target)
    )

    def move_batch(batch: list[dict]) -> None:
        (filesystem, source), (_, destination) = resolve_filesystem(
            source_uri
        ), resolve_filesystem(target_uri)
        for row in batch:
            if (
                filesystem.get_file_info(f"{source}/{row['path']}").type
                != fs.FileType.NotFound
            ):
                _move(
                    filesystem,
                    f"{source}/{row['path']}",
                    f"{destination}/{row['path']}",
                )

    _for_each_batch(df.select("path"), move_batch)


def _move(filesystem: fs.FileSystem, source: str, target: str) -> None:
    filesystem.create_dir(target.rpartition("/")[0])
    filesystem.move(source, target)


def _for_each_batch(df: DataFrame, batch_fn: Callable[[list[dict]], None]) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_fn(batch.to_pylist())
        return iter(())

    df.mapInArrow(process_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
