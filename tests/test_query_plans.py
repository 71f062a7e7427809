"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from hostmart.ingest.listings import deduplicate_deliveries
from hostmart.ingest.queries import parse_listing_files
from hostmart.market.panel import build_panel_from_sources
from hostmart.market.prices import build_price_rollup
from hostmart.models.catalog import MODELS
from hostmart.models.direct import DirectModels
from hostmart.sources.scratch import materialize
from hostmart.sources.source_files import DELIVERIES, read_table
from tests.compare import explain_plan


@pytest.fixture(scope="module")
def gold(spark, small_dir):
    models = DirectModels(spark, small_dir)
    for name in ("dim_listing", "dim_host", "fact_listing"):
        models[name] = materialize(models[name])
    return models


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", explain_plan(df)))


def test_partial_deduplication_runs_before_single_shuffle(spark, small_dir):
    for df in (
        deduplicate_deliveries(read_table(spark, small_dir, DELIVERIES)),
        build_panel_from_sources(spark, small_dir),
    ):
        assert count_shuffles(df) == 1
        assert re.search(
            r"Exchange .*\n.*WindowGroupLimit .* Partial", explain_plan(df)
        )


def test_csv_parsing_runs_in_jvm_without_shuffle(spark, small_dir):
    assert not re.search(
        "Exchange|Python|Pandas|Arrow",
        explain_plan(parse_listing_files(spark, small_dir)),
    )


def test_lookup_joins_add_no_shuffle(spark, small_dir):
    models = DirectModels(spark, small_dir)
    assert (
        count_shuffles(models["silver_listing"])
        == count_shuffles(models["silver_host"])
        == 1
    )


@pytest.mark.parametrize(
    "name", [name for name, model in MODELS.items() if model.kind == "view"]
)
def test_marts_avoid_single_partition_shuffles_and_cross_joins(gold, name):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", explain_plan(gold[name])
    )


def test_mart_query_prunes_unused_columns(gold):
    revenue_df = gold["mart_listing_neighbourhood"].select(
        "listing_neighbourhood", "total_estimated_revenue"
    )
    plan = explain_plan(revenue_df, "formatted")
    assert not re.search(
        "is_first|review_scores_rating|host_is_superhost|_up_to_value", plan
    )


@pytest.mark.parametrize("name", ["mart_listing_neighbourhood", "mart_property_type"])
def test_mart_scans_each_table_once_and_preaggregates_listings_before_shuffle(
    gold, name
):
    plan = explain_plan(gold[name])
    assert (plan.count("FileScan"), plan.count("Join")) == (2, 1)
    assert re.search(
        r"Exchange hashpartitioning\(host_id.*month_year.*\n.*HashAggregate.*partial_",
        plan,
    )


def test_price_rollup_does_not_expand_input_rows(gold):
    assert "Expand" not in explain_plan(
        build_price_rollup(
            gold["fact_listing"], gold["dim_room_type"], gold["dim_property_type"]
        )
    )


@pytest.mark.parametrize("name", ["mart_listing_neighbourhood", "mart_property_type"])
def test_listing_mart_count_shuffles_only_grouping_keys(gold, name):
    assert not re.search(
        "Join|host_id|price", explain_plan(gold[name].groupBy().count(), "formatted")
    )


@pytest.mark.parametrize("name", ["mart_listing_neighbourhood", "mart_property_type"])
def test_mart_shuffles_integer_sums_and_sorts_by_group(gold, name):
    plan = explain_plan(gold[name], "formatted")
    (host_exchange,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[host_id.*month_year.*count#.*", plan
    )
    assert "isEmpty" not in host_exchange
    assert re.search(r"Sort \[.*month_year.*host_id.*price", explain_plan(gold[name]))
