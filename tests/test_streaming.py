import time
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hostmart.sources.stored_table import StoredTable
from hostmart.streaming import jobs
from hostmart.streaming.activity import get_activity_table
from hostmart.streaming.inbox import Inbox
from hostmart.streaming.presence import (
    append_revision,
    compute_presence_periods,
    read_presence,
)
from hostmart.streaming.versions import read_versions
from tests.compare import assert_same_rows
from tests.made_up import AUGUST, JULY, make_deliveries

MAY_10 = date(2020, 5, 10)
JUNE_24 = date(2020, 6, 24)
AUGUST_8 = date(2020, 8, 8)
SEPTEMBER_23 = date(2020, 9, 23)

FIRST_DELIVERY = [
    {},
    {"scraped_date": str(AUGUST_8)},
    {"scraped_date": str(SEPTEMBER_23)},
]
# A duplicate key with a different price, and a late-arriving row 45 days from both adjacent scrapes.
SECOND_DELIVERY = [
    {"price": "1", "delivery_date": JULY},
    {"scraped_date": str(JUNE_24), "delivery_date": JULY},
]
DAYS = [MAY_10, JUNE_24, AUGUST_8, SEPTEMBER_23]

STREAMS = {
    "load": (
        jobs.start_listing_load,
        lambda warehouse: warehouse.raw("listing")
        .read()
        .select("scraped_date", "price"),
        [(str(day), "100") for day in DAYS],
    ),
    "history": (
        jobs.start_listing_history,
        lambda warehouse: read_versions(warehouse).select(
            "valid_from", "valid_to", "price"
        ),
        [(start, end, "100") for start, end in zip(DAYS, [*DAYS[1:], None])],
    ),
    "activity": (
        jobs.start_area_activity,
        lambda warehouse: get_activity_table(warehouse)
        .read()
        .select("month_start", "scrapes", "total_revenue"),
        [(day.replace(day=1), 1, 1000) for day in DAYS],
    ),
    "presence": (
        jobs.start_listing_presence,
        read_presence,
        [("1", MAY_10, AUGUST_8, 3), ("1", SEPTEMBER_23, SEPTEMBER_23, 1)],
    ),
}


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, str(tmp_path / "in box+1"), archive=str(tmp_path / "archive"))


@pytest.fixture
def land(spark, inbox):
    delivery_ids = count()
    return (
        lambda rows: make_deliveries(spark, *rows)
        .coalesce(1)
        .write.parquet(f"{inbox.location}/{next(delivery_ids)}")
    )


def list_pending_files(inbox: Inbox) -> list[Path]:
    return list(Path(inbox.location).rglob("*.parquet"))


@pytest.mark.parametrize("name", STREAMS)
def test_restart_after_post_write_failure_is_exactly_once(
    warehouse, inbox, land, monkeypatch, name
):
    start_stream, read_output, expected = STREAMS[name]
    original_publish = StoredTable._publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("stopped on purpose")

    land(FIRST_DELIVERY)
    start_stream(warehouse, inbox).awaitTermination()
    land(SECOND_DELIVERY)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "_publish", publish_then_fail)
        start_stream(warehouse, inbox).awaitTermination()
    start_stream(warehouse, inbox).awaitTermination()
    assert_same_rows(read_output(warehouse), expected)


def test_each_run_reads_only_new_files_and_archives_them(
    warehouse, inbox, land, tmp_path
):
    for rows in (
        FIRST_DELIVERY,
        [],
        SECOND_DELIVERY,
        [{"listing_id": 2, "delivery_date": AUGUST}],
    ):
        land(rows)
        jobs.start_listing_load(warehouse, inbox).awaitTermination()
        assert not list_pending_files(inbox)
    idle_query = jobs.start_listing_load(warehouse, inbox)
    assert sum(progress.numInputRows for progress in idle_query.recentProgress) == 0
    assert warehouse.raw("listing").read().count() == 5
    assert {path.parent.name for path in (tmp_path / "archive").rglob("*.parquet")} == {
        "0",
        "1",
        "2",
        "3",
    }


def test_failure_between_write_and_archive_does_not_duplicate_rows(
    warehouse, inbox, land, monkeypatch
):
    land(FIRST_DELIVERY)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("hostmart.streaming.inbox.move_files", lambda *_: 1 / 0)
        jobs.start_listing_load(warehouse, inbox)
    assert list_pending_files(inbox)
    jobs.start_listing_load(warehouse, inbox)
    assert warehouse.raw("listing").read().count() == 3
    assert not list_pending_files(inbox)


def test_running_stream_archives_without_waiting_for_next_batch(warehouse, inbox, land):
    land(FIRST_DELIVERY)
    query = jobs.start_listing_load(warehouse, inbox, every="1 second")
    deadline = time.monotonic() + 120
    while list_pending_files(inbox) and time.monotonic() < deadline:
        query.awaitTermination(1)
    query.stop()
    assert not list_pending_files(inbox)


def test_compaction_removes_superseded_periods(spark, warehouse):
    for rows in (
        [{}, {"listing_id": 2}],
        FIRST_DELIVERY,
        FIRST_DELIVERY + SECOND_DELIVERY,
    ):
        append_revision(
            warehouse,
            compute_presence_periods(make_deliveries(spark, *rows)),
            compact_every=3,
        )
    assert_same_rows(
        read_presence(warehouse), [*STREAMS["presence"][2], ("2", MAY_10, MAY_10, 1)]
    )
    assert warehouse.table("gold", "listing_presence").read().count() == 3


def test_state_store_uses_rocksdb_and_sets_partitions_without_changing_caller_session(
    spark, warehouse, inbox, land
):
    land(FIRST_DELIVERY)
    query = jobs.start_listing_presence(warehouse, inbox, state_partitions=2)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
