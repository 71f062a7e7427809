"""Tests for the shuffle, sort and I/O footprint of the listing jobs."""

import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from hostmart import session
from hostmart.ingest.listings import load_deliveries
from hostmart.models.bronze import select_dated_rows
from hostmart.models.direct import DirectModels
from hostmart.models.snapshot import listing_snapshot, get_snapshot_table
from hostmart.operators import keys
from hostmart.operators.compact import transform_packed
from hostmart.operators.joins import estimated_bytes
from hostmart.operators.keys import first_per_key, deduplicate_new_keys
from hostmart.registry import discover_queries
from hostmart.schema import LISTING_COLUMNS
from hostmart.sources.source_files import DELIVERIES, read_table
from hostmart.streaming import jobs
from hostmart.streaming.queries import REPLAY_BATCHES, stream_listing_presence
from tests.compare import assert_same_rows, explain_plan, collect_tuples
from tests.made_up import make_deliveries, make_df


@pytest.fixture
def writes(monkeypatch) -> list[tuple[str, str, dict]]:
    """Capture the path, query plan and options of every Parquet write."""
    captured_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        captured_writes.append((path, plan_text(writer._df), options))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return captured_writes


@pytest.fixture
def sorted_rows(monkeypatch) -> list[int]:
    """Capture the input row count of each sort in `deduplicate_new_keys`."""
    row_counts = []

    def record_row_count(df, key, order):
        row_counts.append(df.count())
        return first_per_key(df, key, order)

    monkeypatch.setattr(keys, "first_per_key", record_row_count)
    return row_counts


def plan_text(df) -> str:
    """Return the formatted query plan. Unlike capturing printed output, this is thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_packing_round_trip_preserves_strings(spark):
    # Synthetic strings covering the separator, nulls and invalid UTF-8.
    texts = [b"plain", b"", None, b"\x1f", b"a\x1fb", "é🙂".encode(), b"\xff", b"\xc3"]
    input_rows = [(index, a, b) for index, a in enumerate(texts) for b in texts]
    df = make_df(spark, input_rows, "n int, a binary, b binary").selectExpr(
        "n", "string(a) a", "string(b) b"
    )
    result_df = transform_packed(df, [], lambda packed_df: packed_df.repartition("n"))
    assert result_df.dtypes == df.dtypes
    assert_same_rows(
        result_df.selectExpr("n", "binary(a) a", "binary(b) b"), input_rows
    )


@pytest.mark.parametrize("words", [1, 2**20])
def test_deduplication_is_independent_of_bitmap_size(spark, words):
    df = spark.range(400).selectExpr(
        "nullif(string(id % 370), '3') key", "id", "string(id) a", "string(-id) b"
    )
    existing_df = spark.range(20, 50).selectExpr("string(id) key")
    expected_df = first_per_key(df, ["key"], ["id"]).join(
        existing_df, "key", "left_anti"
    )
    assert_same_rows(
        deduplicate_new_keys(df, existing_df, ["key"], ["id"], words), expected_df
    )


@pytest.mark.parametrize("read", [partial(read_table, name=DELIVERIES)])
def test_parallelism_increases_only_for_large_deliveries(
    spark, medium_dir, monkeypatch, read
):
    def get_partition_settings():
        return [
            isolated_spark.conf.get(f"spark.sql.{name}")
            for name in ("files.maxPartitionBytes", "shuffle.partitions")
        ]

    isolated_spark = spark.newSession()
    initial_settings = get_partition_settings()
    read(isolated_spark, medium_dir)
    assert get_partition_settings() == initial_settings
    monkeypatch.setattr(session, "SPLIT_BYTES", 1024)
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 1024)
    read(isolated_spark, medium_dir)
    assert get_partition_settings()[0] == "1024" and int(
        get_partition_settings()[1]
    ) > int(initial_settings[1])


def test_replay_copies_deliveries_without_sort_or_shuffle(spark, small_dir, writes):
    discover_queries()["stream_listing_presence"](spark, small_dir)
    batch_writes = [
        (plan, options) for path, plan, options in writes if "/waves-" in path
    ]
    assert len(batch_writes) == 3
    assert not any(
        "partitionBy" in options or re.search("Sort|Exchange", plan)
        for plan, options in batch_writes
    )


def test_wide_models_sort_only_rows_with_duplicate_keys(spark, tmp_path, sorted_rows):
    df = make_deliveries(
        spark,
        *({"listing_id": listing_id} for listing_id in range(50)),
        {"listing_id": 7, "price": "1"},
    )
    df.write.parquet(str(tmp_path / f"{DELIVERIES}.parquet"))
    raw_df = DirectModels(spark, str(tmp_path), shared=LISTING_COLUMNS)["raw_listing"]
    assert_same_rows(
        raw_df.select("listing_id", "price"),
        [(str(listing_id), "100") for listing_id in range(50)],
    )
    assert sorted_rows == [2]


def test_duplicate_detection_reads_only_key_columns(spark, warehouse, tmp_path, writes):
    make_deliveries(
        spark, {"host_name": "x" * 256}, {"price": "1"}, {"price": "2"}
    ).write.parquet(str(tmp_path / "rows"))
    load_deliveries(warehouse, spark.read.parquet(str(tmp_path / "rows")))
    (key_count_plan,) = [plan for _, plan, _ in writes if "bit_or" in plan]
    assert re.findall("ReadSchema: (.*)", key_count_plan) == [
        "struct<listing_id:bigint,scraped_date:string>"
    ]
    assert_same_rows(warehouse.raw("listing").read().select("price"), [("1",)])


def test_small_bitmap_shuffles_few_false_positives(spark, sorted_rows):
    df = spark.range(20_000).selectExpr("string(id) key", "id")
    assert (
        deduplicate_new_keys(
            df, df.filter("id < 400"), ["key"], ["id"], words=128
        ).count()
        == 19_600
    )
    assert 400 <= sorted_rows[0] < 600


def test_state_partition_count_scales_with_replay_size(spark, tmp_path, monkeypatch):
    def record_stream(*args, **kwargs):
        streams.append(original_start(*args, **kwargs))
        return streams[-1]

    streams = []
    original_start = jobs.start_listing_presence
    num_splits = spark.sparkContext.defaultParallelism + 2
    make_deliveries(spark, {}).coalesce(1).write.parquet(
        str(tmp_path / f"{DELIVERIES}.parquet")
    )
    source_bytes = estimated_bytes(read_table(spark, str(tmp_path), DELIVERIES))
    monkeypatch.setattr(
        session, "SPLIT_BYTES", source_bytes // (REPLAY_BATCHES * num_splits)
    )
    monkeypatch.setattr(jobs, "start_listing_presence", record_stream)
    scraped_date = date(2020, 5, 10)
    assert_same_rows(
        stream_listing_presence(spark.newSession(), str(tmp_path)),
        [("1", scraped_date, scraped_date, 1)],
    )
    assert streams[0].lastProgress.stateOperators[0].numShufflePartitions >= num_splits
    assert streams[0]._jsq.sparkSession().conf().get(
        "spark.sql.files.maxPartitionBytes"
    ) == str(session.SPLIT_BYTES)


def test_key_hash_fits_40_bits_and_collisions_lose_no_rows(spark):
    df = (
        spark.range(4_000_000)
        .selectExpr("string(id) key", "id")
        .withColumn("hash", keys.key_hash(["key"]))
    )
    assert df.filter(f"hash NOT BETWEEN 0 AND {2**40 - 1}").isEmpty()
    colliding_rows = collect_tuples(
        df.join(df.groupBy("hash").count().filter("count > 1"), "hash").select(
            "key", "id"
        )
    )
    colliding_df = make_df(spark, colliding_rows, "key string, id long")
    assert colliding_rows
    assert_same_rows(
        deduplicate_new_keys(colliding_df, colliding_df.limit(0), ["key"], ["id"]),
        colliding_rows,
    )
