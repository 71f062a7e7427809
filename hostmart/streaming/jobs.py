"""Four Structured Streaming jobs that consume deliveries from an inbox.

No job uses a watermark, so duplicates and late-arriving rows are handled regardless of their delay. Batch writes
are idempotent, so restarting from the checkpoint in the warehouse neither loses nor duplicates rows. By default,
each job processes the available data and returns a terminated query. Set `every` to a trigger interval, such as
"10 minutes", to keep it running.
"""

import dataclasses
import threading
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from hostmart.ingest.listings import load_deliveries
from hostmart.sources.warehouse import Warehouse
from hostmart.streaming import activity, presence, versions
from hostmart.streaming.inbox import Inbox

# Use RocksDB because per-listing state grows too large for the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_listing_load(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Stream deduplicated rows into the raw listing table, keeping first arrivals and quarantining overlong rows."""
    return _start_stream(
        warehouse,
        inbox,
        "listing_load",
        inbox.stream(),
        partial(load_deliveries, warehouse),
        every,
    )


def start_listing_history(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the SCD Type 2 listing history, including late-arriving rows."""
    return _start_stream(
        warehouse,
        inbox,
        "listing_versions",
        versions.select_candidate_versions(inbox.stream()),
        lambda batch_df: versions.merge_versions(
            versions.get_versions_table(warehouse), batch_df
        ),
        every,
    )


def start_area_activity(
    warehouse: Warehouse,
    inbox: Inbox,
    every: str | None = None,
    lga_codes: DataFrame | None = None,
) -> StreamingQuery:
    """Incrementally update monthly totals per neighbourhood. `lga_codes` defaults to the warehouse table."""
    if lga_codes is None:
        lga_codes = warehouse.raw("lga_codes").read()
    return _start_stream(
        warehouse,
        inbox,
        "area_activity",
        inbox.stream(),
        lambda batch_df: activity.add_deliveries(warehouse, batch_df, lga_codes),
        every,
    )


def start_listing_presence(
    warehouse: Warehouse,
    inbox: Inbox,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Incrementally update each listing's continuous presence periods. Batches may arrive out of order.

    State is stored in RocksDB. `state_partitions` defaults to the session's shuffle partition count and cannot
    change after the first run. The input split size is inherited from the caller's session.
    """
    partition_settings = {
        "spark.sql.shuffle.partitions": state_partitions
        or inbox.spark.conf.get("spark.sql.shuffle.partitions"),
        "spark.sql.files.maxPartitionBytes": inbox.spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
    }
    inbox = dataclasses.replace(inbox, spark=inbox.spark.newSession())
    for name, value in (_ROCKSDB_STATE_SETTINGS | partition_settings).items():
        inbox.spark.conf.set(name, value)
    return _start_stream(
        warehouse,
        inbox,
        "listing_presence",
        presence.compute_presence_periods(inbox.stream()),
        lambda batch_df: presence.append_revision(warehouse, batch_df),
        every,
    )


def _start_stream(
    warehouse: Warehouse,
    inbox: Inbox,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    checkpoint = f"{warehouse.location}/checkpoints/{name}"
    archiver = _Archiver(inbox, checkpoint)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        archiver.catch_up()
        write_batch(batch_df)

    writer = (
        stream_df.writeStream.queryName(checkpoint)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    if every:
        inbox.spark.streams.addListener(archiver)
        archiver.catch_up()
        return writer.trigger(processingTime=every).start(checkpointLocation=checkpoint)
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
    query.awaitTermination()
    archiver.catch_up()
    return query


class _Archiver(StreamingQueryListener):
    """Archives each batch's source files after it commits and before the next batch is written."""

    def __init__(self, inbox: Inbox, checkpoint: str) -> None:
        self._inbox = inbox
        self._checkpoint = checkpoint
        self._moving = threading.Lock()
        self._run = None

    def catch_up(self) -> None:
        with self._moving:
            self._inbox.archive_last_batch(self._checkpoint)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._checkpoint and self._run is None:
            self._run = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if event.progress.runId == self._run:
            self.catch_up()

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run:
            self._inbox.spark.streams.removeListener(self)
