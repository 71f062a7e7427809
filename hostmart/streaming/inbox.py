"""The landing directory for streaming deliveries, with support for replaying stored deliveries into it."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    parse_url,
    replace,
    substr,
    unix_date,
    url_decode,
)

from hostmart.schema import DELIVERY_SCHEMA, require_columns
from hostmart.sources.filesystem import FileSystem
from hostmart.sources.scratch import COMPRESSION, new_scratch_path
from hostmart.sources.task_files import move_files


@dataclass(frozen=True)
class Inbox:
    """A streaming source of Parquet delivery files, read recursively from `location`. Files land in arrival order.

    If `archive` is set, each batch's files are moved there after commit, so the inbox can feed only one stream.
    """

    spark: SparkSession
    location: str
    archive: str | None = None
    max_files_per_batch: int | None = None

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(DELIVERY_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.location)

    def archive_last_batch(self, checkpoint: str) -> None:
        """Archive the files of the last committed batch. This operation is idempotent.

        Paths come from the checkpoint's source log, which includes empty files. Each batch gets its own directory.
        """
        fs = FileSystem(self.spark, checkpoint)
        if not self.archive or not (
            commits := fs.names(f"{checkpoint}/commits/[0-9]*")
        ):
            return
        batch_id = max(map(int, commits))
        source_log = self.spark.read.schema("path string, batchId long").json(
            f"{checkpoint}/sources/0/{batch_id}{{,.compact}}"
        )
        inbox_path = urlparse(
            FileSystem(self.spark, self.location).uri(self.location)
        ).path
        # The log stores URIs, where "+" is literal. Escape it so url_decode does not turn it into a space.
        file_path = url_decode(
            replace(parse_url("path", lit("PATH")), lit("+"), lit("%2B"))
        )
        relative_path = substr(file_path, lit(len(unquote(inbox_path).rstrip("/")) + 2))
        processed_files = source_log.filter(col("batchId") == batch_id).select(
            relative_path.alias("path")
        )
        move_files(
            processed_files.repartition("path"),
            self.location,
            f"{self.archive}/batch-{batch_id}",
        )

    def replay(self, deliveries: DataFrame, max_batches: int) -> Iterator[str]:
        """Write stored deliveries to the inbox in up to `max_batches` batches, oldest first, yielding each path.

        Each batch covers a date range, so its rows can be copied without sorting.
        """
        require_columns(deliveries, DELIVERY_SCHEMA.names, "the listing delivery")
        deliveries = deliveries.to(DELIVERY_SCHEMA)
        days = sorted(
            day
            for (day,) in deliveries.select(unix_date("delivery_date"))
            .dropna()
            .distinct()
            .collect()
        )
        if not days:
            deliveries.write.parquet(f"{self.location}/empty")
            yield f"{self.location}/empty"
            return
        staging_path = new_scratch_path(self.spark, "waves")
        is_undated = col("delivery_date").isNull()
        for batch_index, day_group in groupby(
            days, lambda day: (day - days[0]) * max_batches // (days[-1] - days[0] + 1)
        ):
            batch_dir, batch_days = f"wave={batch_index:06d}", list(day_group)
            start_date, end_date = (
                date_from_unix_date(lit(day)) for day in (batch_days[0], batch_days[-1])
            )
            batch_df = deliveries.filter(
                col("delivery_date").between(start_date, end_date)
                | (is_undated & lit(batch_index == 0))
            )
            batch_df.write.parquet(
                f"{staging_path}/{batch_dir}", compression=COMPRESSION
            )
            FileSystem(self.spark, staging_path).move(
                f"{staging_path}/{batch_dir}", f"{self.location}/{batch_dir}"
            )
            yield f"{self.location}/{batch_dir}"
