from datetime import date

from pyspark.sql.functions import raise_error

from hostmart.ingest.listings import filter_valid_rows, split_off_latest_delivery
from hostmart.market.panel import merge_into_panel, build_monthly_panel, get_panel_table
from hostmart.sources.source_files import DELIVERIES, read_table
from tests.compare import assert_same_rows
from tests.made_up import make_deliveries


def merge(warehouse, df):
    return merge_into_panel(
        get_panel_table(warehouse), build_monthly_panel(filter_valid_rows(df))
    )


def test_merge_rewrites_only_changed_month_partitions(spark, warehouse):
    merge(warehouse, make_deliveries(spark, {}, {"scraped_date": "2020-06-10"}))
    original_files = set(get_panel_table(warehouse).read().inputFiles())
    delivery_df = make_deliveries(
        spark,
        {"price": "1"},
        {"scraped_date": "2020-05-09"},
        {"scraped_date": "2020-06-11"},
        {"scraped_date": "2020-07-10"},
    )
    assert_same_rows(
        merge(warehouse, delivery_df).select(
            "updated_at", "action", "previous_updated_at"
        ),
        [
            (date(2020, 6, 11), "update", date(2020, 6, 10)),
            (date(2020, 7, 10), "insert", None),
        ],
    )
    unchanged_files = original_files & set(
        get_panel_table(warehouse).read().inputFiles()
    )
    assert (
        unchanged_files
        == {path for path in original_files if "2020-05-01" in path}
        != set()
    )

    assert merge(warehouse, delivery_df).isEmpty()
    assert get_panel_table(warehouse).version == 2


def test_panel_prunes_unused_columns(spark):
    valid_df = filter_valid_rows(make_deliveries(spark, {"host_id": 7, "price": "80"}))
    guarded_df = valid_df.withColumn(
        "property_type", raise_error("property_type was read").cast("string")
    )
    assert_same_rows(
        build_monthly_panel(guarded_df, used=["host_id", "price"]).select(
            "host_id", "price"
        ),
        [("7", 80)],
    )


def test_incremental_merges_match_full_panel_build(spark, warehouse, odd_dir):
    df = read_table(spark, odd_dir, DELIVERIES)
    for delivery_df in split_off_latest_delivery(df):
        merge(warehouse, delivery_df)
    assert_same_rows(
        get_panel_table(warehouse).read(), build_monthly_panel(filter_valid_rows(df))
    )
