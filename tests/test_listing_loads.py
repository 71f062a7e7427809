import pytest
from pyspark.sql.functions import col

from hostmart.errors import MissingColumnsError
from hostmart.ingest.listings import (
    deduplicate_deliveries,
    load_deliveries,
    read_matching_partitions,
)
from hostmart.ingest.strict import append_files_atomically
from hostmart.sources.source_files import DELIVERIES, read_table
from tests.compare import assert_same_rows, explain_plan
from tests.made_up import JULY, JUNE, make_deliveries

TOO_LONG = "x" * 256


def stored(warehouse, *columns):
    return warehouse.raw("listing").read().select(*columns)


def test_deduplication_keeps_first_record_within_and_across_loads(spark, warehouse):
    first_df = make_deliveries(
        spark, {"price": "3", "source_file": "b.csv"}, {"price": "1"}, {"price": "2"}
    )
    load_deliveries(warehouse, first_df)
    second_df = make_deliveries(
        spark, {"price": "4", "delivery_date": JULY}, {"listing_id": None, "price": ""}
    )
    assert_same_rows(
        load_deliveries(warehouse, second_df).select("listing_id"), [("NaN",)]
    )
    assert_same_rows(
        stored(warehouse, "listing_id", "price"), [("1", "1"), ("NaN", "NaN")]
    )


def test_overlong_row_is_quarantined_once_without_blocking_its_key(spark, warehouse):
    df = make_deliveries(spark, {"host_name": TOO_LONG}, {"host_name": "é" * 255})
    for _ in range(2):
        load_deliveries(warehouse, df.union(df))
    assert_same_rows(stored(warehouse, "host_name"), [("é" * 255,)])
    assert_same_rows(
        warehouse.table("quarantine", "overlong_rows").read().select("host_name"),
        [(TOO_LONG,)],
    )
    assert warehouse.raw("listing").version == 1


def test_incremental_loads_match_full_load(spark, warehouse, odd_dir):
    df = read_table(spark, odd_dir, DELIVERIES)
    for cutoff_date in ("2020-06-30", "2021-01-31", "2021-12-31"):
        load_deliveries(warehouse, df.filter(col("delivery_date") <= cutoff_date))
    assert_same_rows(
        warehouse.raw("listing").read().drop("scrape_month"), deduplicate_deliveries(df)
    )


def test_error_lists_missing_columns(spark, warehouse):
    with pytest.raises(MissingColumnsError, match="host_id, price"):
        load_deliveries(warehouse, make_deliveries(spark, {}).drop("price", "host_id"))


def test_load_prunes_unaffected_month_partitions(spark, warehouse):
    load_deliveries(
        warehouse,
        make_deliveries(
            spark, {}, {"scraped_date": "2020-06-10"}, {"scraped_date": "soon"}
        ),
    )
    candidates_df = read_matching_partitions(
        warehouse.raw("listing"), make_deliveries(spark, {})
    )
    assert "PartitionFilters: [isnotnull(scrape_month" in explain_plan(candidates_df)
    assert_same_rows(candidates_df.select("scraped_date"), [("2020-05-10",)])


def test_keys_in_rejected_file_do_not_block_later_files(spark, warehouse):
    ids_by_file = {"a": [1, 2], "b": [2, 3], "c": [3, 4], "d": [5, 5], "f": [5, 6]}
    rows = [
        {"source_file": name, "listing_id": listing_id}
        for name, ids in ids_by_file.items()
        for listing_id in ids
    ]
    rows += [{"source_file": "e", "listing_id": 6, "price": TOO_LONG}]
    report_df = append_files_atomically(warehouse, make_deliveries(spark, *rows))
    rejected_files = [
        (JUNE, "b", "key_exists"),
        (JUNE, "d", "repeated_key"),
        (JUNE, "e", "too_long"),
    ]
    loaded_files = [(JUNE, name, "loaded") for name in "acf"]
    assert_same_rows(
        report_df.select("delivery_date", "source_file", "status"),
        rejected_files + loaded_files,
    )
    assert_same_rows(
        warehouse.table("quarantine", "refused_files").read(), rejected_files
    )
    expected = [
        (name, str(listing_id)) for name in "acf" for listing_id in ids_by_file[name]
    ]
    assert_same_rows(stored(warehouse, "source_file", "listing_id"), expected)


def test_strict_append_detects_previously_loaded_files_and_keys(spark, warehouse):
    append_files_atomically(warehouse, make_deliveries(spark, {}))
    second_df = make_deliveries(
        spark, {}, {"source_file": "b.csv"}, {"source_file": "c.csv", "listing_id": 2}
    )
    assert_same_rows(
        append_files_atomically(warehouse, second_df).select(
            "source_file", "status", "rows_loaded"
        ),
        [
            ("a.csv", "already_loaded", 0),
            ("b.csv", "key_exists", 0),
            ("c.csv", "loaded", 1),
        ],
    )
    assert_same_rows(stored(warehouse, "listing_id"), [("1",), ("2",)])
