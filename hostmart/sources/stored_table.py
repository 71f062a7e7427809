"""Versioned Parquet tables with atomic commits.

Each change is written to a new directory and committed by a small versioned manifest listing the table's
directories. A job that fails before committing leaves the previous version intact, readers keep the snapshot
they opened, and a job can read the table that it replaces. No files are overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hostmart.errors import ConcurrentWriteError, TableNotFoundError
from hostmart.sources.filesystem import FileSystem
from hostmart.sources.scratch import COMPRESSION
from hostmart.sources.source_files import create_empty_df


@dataclass(frozen=True)
class _PartitionFiles:
    """Manifest entry for the files that one write added to one partition."""

    write: str
    partition: str
    version: int
    label: str | None

    @property
    def path(self) -> str:
        return f"{self.write}/{self.partition}".rstrip("/")

    @property
    def value(self) -> str:
        return self.partition.partition("=")[2]


class StoredTable:
    """A snapshot of the table at `location` when opened, plus the changes committed through this instance.

    A write may carry a label identifying its input. Labels are committed atomically with the data, so a
    restarted job can check whether its input has already been loaded. `rewritten_at` is the latest version that
    was not append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self._files = FileSystem(spark, location)
        self.location = self._files.qualify(location)
        self.version = self.rewritten_at = 0
        self.label: str | None = None
        self._schema = schema
        self._partition_by = partition_by
        self._folders: list[_PartitionFiles] = []
        self._open_newest_manifest()

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def is_empty(self) -> bool:
        """Whether the table has no data files."""
        return not self._folders

    @property
    def parquet_path(self) -> str:
        """The `spark.read.parquet` path for this version of an unpartitioned table; a glob pattern after appends."""
        paths = ",".join(entry.path for entry in self._folders)
        return (
            f"{self._data}/{paths}"
            if len(self._folders) == 1
            else f"{self._data}/{{{paths}}}"
        )

    def has_write(self, label: str) -> bool:
        """Return whether the table contains a write with this label."""
        return any(entry.label == label for entry in self._folders)

    def read(self, after_version: int = 0) -> DataFrame:
        """Read all rows, or only those written after `after_version`."""
        return self._scan(
            [entry for entry in self._folders if entry.version > after_version]
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists:
            self._publish([], self._schema, None)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return its new contents."""
        self._publish(self._write(df, label), df.schema, label)
        return self.read()

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` and return the new rows, read back from storage."""
        df = self._in_table_schema(df)
        added = self._write(df, label)
        if added or not self.exists:
            self._publish(self._folders + added, df.schema, label)
        return self._scan(added)

    def replace_partitions(
        self,
        df: DataFrame,
        label: str | None = None,
        also: Callable[[str], bool] = lambda _: False,
    ) -> DataFrame:
        """Overwrite the partitions present in `df`, drop others whose value satisfies `also`, and return the table."""
        df = self._in_table_schema(df)
        added = self._write(df, label)
        replaced = {entry.partition for entry in added}
        retained = [
            entry
            for entry in self._folders
            if entry.partition not in replaced and not also(entry.value)
        ]
        if retained + added != self._folders or not self.exists:
            self._publish(retained + added, df.schema, label)
        return self.read()

    def superseded_writes(self) -> list[str]:
        """List the directories that this version no longer references, for a retention job to expire."""
        in_use = {entry.write for entry in self._folders}
        write_dirs = self._files.names(f"{self._data}/write=*")
        next_prefix = self._write_prefix(self.version + 1)
        return [
            f"{self._data}/{name}"
            for name in write_dirs
            if name < next_prefix and name not in in_use
        ]

    @property
    def _data(self) -> str:
        return f"{self.location}/data"

    @property
    def _manifests(self) -> str:
        return f"{self.location}/manifests"

    @staticmethod
    def _write_prefix(version: int) -> str:
        return f"write=v{version:010d}"

    def _in_table_schema(self, df: DataFrame) -> DataFrame:
        return df if self._schema is None else df.to(self._schema)

    def _scan(self, entries: list[_PartitionFiles]) -> DataFrame:
        if self._schema is None:
            raise TableNotFoundError(f"no table has been published at {self.location}")
        if not entries:
            return create_empty_df(self.spark, self._schema)
        reader = self.spark.read.schema(self._schema).option("basePath", self._data)
        return reader.parquet(*(f"{self._data}/{entry.path}" for entry in entries)).to(
            self._schema
        )

    def _write(self, df: DataFrame, label: str | None) -> list[_PartitionFiles]:
        version = self.version + 1
        write_dir = f"{self._write_prefix(version)}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(
            f"{self._data}/{write_dir}",
            partitionBy=self._partition_by,
            compression=COMPRESSION,
        )
        partitions = (
            self._files.names(f"{self._data}/{write_dir}/*=*")
            if self._partition_by
            else [""]
        )
        return [
            _PartitionFiles(write_dir, partition, version, label)
            for partition in partitions
        ]

    def _publish(
        self, entries: list[_PartitionFiles], schema: StructType, label: str | None
    ) -> None:
        manifest = {
            "version": self.version + 1,
            "rewritten_at": (
                self.rewritten_at
                if set(self._folders) <= set(entries)
                else self.version + 1
            ),
            "label": label,
            "partition_by": self._partition_by,
            "schema": schema.toNullable().jsonValue(),
            "folders": [asdict(entry) for entry in entries],
        }
        try:
            self._files.create_text(
                self._manifests,
                f"{manifest['version']:010d}.json",
                json.dumps(manifest),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed after it was opened"
            ) from error
        self._adopt(manifest)

    def _open_newest_manifest(self) -> None:
        if name := self._files.last_name(f"{self._manifests}/*.json"):
            self._adopt(json.loads(self._files.read_text(f"{self._manifests}/{name}")))

    def _adopt(self, manifest: dict) -> None:
        self.version = manifest["version"]
        self.rewritten_at = manifest.get("rewritten_at", 0)
        self.label = manifest["label"]
        self._partition_by = manifest["partition_by"]
        self._schema = StructType.fromJson(manifest["schema"])
        self._folders = [_PartitionFiles(**entry) for entry in manifest["folders"]]
