"""Tests for the models' business rules, each using a minimal synthetic dataset."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from hostmart.analysis import questions
from hostmart.conventions import CORRECTED_CONVENTIONS, LEGACY_CONVENTIONS
from hostmart.ingest.listings import deduplicate_deliveries
from hostmart.models import kpis
from hostmart.models.bronze import bronze_suburb, select_dated_rows
from hostmart.models.catalog import DerivedModels
from hostmart.models.marts import compute_neighbourhood_trends
from hostmart.models.snapshot import (
    listing_snapshot,
    merge_snapshot,
    get_snapshot_table,
)
from hostmart.schema import RAW_SCHEMAS
from tests.compare import assert_same_rows, collect_tuples
from tests.made_up import AUGUST, JULY, make_deliveries, make_df

CODES = [("1", "Northshire"), ("2", "Twinton"), ("3", "TWINTON")]
SUBURBS = [
    ("NORTHSHIRE", "FERNVALE"),
    ("Northshire", "Borderton"),
    ("Faraway", "Borderton"),
]


@pytest.fixture
def models(spark):
    def build_models(*row_overrides, conventions=LEGACY_CONVENTIONS):
        raw_tables = {
            "raw_listing": deduplicate_deliveries(
                make_deliveries(spark, *row_overrides)
            ),
            "raw_lga_codes": make_df(spark, CODES, RAW_SCHEMAS["lga_codes"]),
            "raw_lga_suburbs": make_df(spark, SUBURBS, RAW_SCHEMAS["lga_suburbs"]),
        }
        return DerivedModels(raw_tables, conventions)

    return build_models


def single_listing_hosts(scraped_date: str, start_id: int, count: int) -> list[dict]:
    return [
        {"scraped_date": scraped_date, "listing_id": i, "host_id": i}
        for i in range(start_id, start_id + count)
    ]


@pytest.mark.parametrize(
    ("conventions", "first", "eleventh"),
    [(LEGACY_CONVENTIONS, "11111", "11111"), (CORRECTED_CONVENTIONS, "00001", "00011")],
)
def test_suburb_ids_collide_unless_zero_padded(spark, conventions, first, eleventh):
    suburbs_df = make_df(
        spark, [("L", name) for name in "kjihgfedcba"], RAW_SCHEMAS["lga_suburbs"]
    )
    suburb_ids = dict(
        collect_tuples(
            bronze_suburb(suburbs_df, conventions).select("suburb_name", "suburb_id")
        )
    )
    assert (suburb_ids["a"], suburb_ids["k"]) == (first, eleventh)


@pytest.mark.parametrize(
    ("conventions", "score"), [(LEGACY_CONVENTIONS, 9), (CORRECTED_CONVENTIONS, 8)]
)
def test_value_score_source_column_depends_on_conventions(models, conventions, score):
    silver_df = models({"review_scores_value": "8.0"}, conventions=conventions)[
        "silver_listing"
    ]
    assert silver_df.first().review_scores_value == score


def test_suburb_in_two_lgas_fans_out_host_rows(models):
    null_host_fields = dict.fromkeys(
        ["host_name", "host_since", "host_is_superhost", "host_neighbourhood"]
    )
    hosts_df = models(
        {"host_neighbourhood": "borderton"}, {"listing_id": 2, **null_host_fields}
    )["silver_host"]
    expected = [
        ("10", "Testa", "03/04/2015", "f", "1", "northshire"),
        ("10", "Testa", "03/04/2015", "f", None, "faraway"),
        ("10", "unknown", "01/01/2000", "f", None, "unknown"),
    ]
    assert_same_rows(hosts_df, expected)


def test_property_type_case_variants_fan_out_fact_rows(models):
    tables = models(
        {"property_type": "House"}, {"listing_id": 2, "property_type": "house"}
    )
    assert_same_rows(tables["dim_property_type"], [(1, "house"), (2, "house")])
    assert tables["fact_listing"].count() == 4


@pytest.mark.parametrize(
    ("conventions", "expected"),
    [
        (LEGACY_CONVENTIONS, (4, 100.0, Decimal(150), Decimal(1))),
        (CORRECTED_CONVENTIONS, (2, 200.0, Decimal(200), Decimal("0.5"))),
    ],
)
def test_only_legacy_conventions_weight_listings_by_host_row_count(
    models, conventions, expected
):
    other_area_rows = [
        {"listing_id": n, "listing_neighbourhood": "Other", "host_is_superhost": "t"}
        for n in (2, 3)
    ]
    tables = models(
        {},
        *other_area_rows,
        {"listing_id": 4, "host_id": 11, "price": "300"},
        conventions=conventions,
    )
    mart_df = tables["mart_listing_neighbourhood"].filter("lga_code = '1'")
    assert collect_tuples(
        mart_df.select("active_listings", "median_price", "avg_price", "superhost_rate")
    ) == [expected]


@pytest.mark.parametrize(
    ("conventions", "expected"),
    [
        (
            LEGACY_CONVENTIONS,
            [("01/2021", None, 0), ("05/2020", 7, 0), ("12/2020", 1, 300)],
        ),
        (
            CORRECTED_CONVENTIONS,
            [("05/2020", None, None), ("12/2020", None, None), ("01/2021", 4, 75.0)],
        ),
    ],
)
def test_month_ordering_and_percent_change_depend_on_conventions(
    models, conventions, expected
):
    rows = [
        {"host_id": 99},
        *single_listing_hosts("2020-12-10", 0, 4),
        *single_listing_hosts("2021-01-10", 4, 7),
    ]
    mart_df = models(*rows, conventions=conventions)["mart_listing_neighbourhood"]
    assert (
        collect_tuples(
            mart_df.select(
                "month_year", "prev_active_listings", "pct_change_active_listings"
            )
        )
        == expected
    )


def test_lga_name_with_two_codes_fans_out_to_four_mart_rows(models):
    mart_df = models({"listing_neighbourhood": "Twinton"})["mart_listing_neighbourhood"]
    assert_same_rows(
        mart_df.select("lga_code", "prev_active_listings"),
        [("2", None), ("2", 1), ("3", None), ("3", 1)],
    )


def test_corrected_mart_has_area_month_grain_and_counts_distinct_superhosts(models):
    superhost_row = {"listing_neighbourhood": "Twinton", "host_is_superhost": "t"}
    may_rows = [superhost_row | {"listing_id": listing_id} for listing_id in (1, 2, 3)]
    june_rows = [superhost_row | {"scraped_date": "2020-06-10"}]
    regular_host_row = {
        "listing_neighbourhood": "Twinton",
        "listing_id": 4,
        "host_id": 11,
    }
    mart_df = models(
        *may_rows, regular_host_row, *june_rows, conventions=CORRECTED_CONVENTIONS
    )["mart_listing_neighbourhood"]
    assert collect_tuples(
        mart_df.select(
            "lga_code", "month_year", "superhost_rate", "pct_change_active_listings"
        )
    ) == [
        ("2", "05/2020", Decimal("0.5"), None),
        ("2", "06/2020", 1, -75.0),
    ]


def test_revenue_queries_handle_weighted_sums_exceeding_64_bits(
    spark, models, monkeypatch
):
    weight = 2**62
    weights_df = make_df(
        spark,
        [("10", weight, weight), ("11", 1, 0)],
        "host_id string, weight long, superhost_weight long",
    )
    monkeypatch.setattr(kpis, "host_weights", lambda _: weights_df)
    small_area_row = {"listing_neighbourhood": "Small", "listing_id": 9, "host_id": 11}
    tables = models(
        *({"listing_id": n, "price": str(100 * n)} for n in (1, 2, 3, 4)),
        small_area_row,
    )
    listings_df = tables["dim_listing"]
    hosts_df = tables["dim_host"]
    medians_ddl = ", ".join(
        f"{name} int" for name in questions.CENSUS_CORRELATIONS.values()
    )
    lgas_df = make_df(
        spark,
        [("northshire", 2, 1, 2, 1), ("small", 1, 2, 1, 2)],
        f"lga_name string, {medians_ddl}",
    )
    trends_df = compute_neighbourhood_trends(listings_df, hosts_df)

    revenue_df = questions.top_bottom_areas(trends_df, lgas_df).select(
        "lga_name", "total_revenue"
    )
    assert collect_tuples(revenue_df) == [
        ("northshire", 10_000 * weight),
        ("small", 1000),
    ]
    assert_same_rows(
        questions.revenue_correlations(trends_df, lgas_df, questions.AGE_CORRELATION),
        [(1.0,)],
    )
    assert_same_rows(
        questions.revenue_correlations(trends_df, lgas_df), [(1.0, -1.0, 1.0, -1.0)]
    )
    assert collect_tuples(questions.best_listing_mix(trends_df, listings_df, 1)) == [
        ("northshire", "flat", "whole place", 2, 40)
    ]

    mart_df = tables["mart_listing_neighbourhood"].filter("lga_code = '1'")
    assert collect_tuples(
        mart_df.select("median_price", "avg_price", "avg_review_score")
    ) == [(250.0, 250, 9)]
    with pytest.raises(ArithmeticException):
        mart_df.select("active_listings").collect()


def test_area_without_active_listings_ranks_first(models):
    tables = models(
        {},
        {"listing_id": 2, "listing_neighbourhood": "Sleepy", "has_availability": "f"},
    )
    mix_df = questions.best_listing_mix(
        tables["mart_listing_neighbourhood"], tables["dim_listing"], count=1
    )
    assert collect_tuples(mix_df) == [("sleepy", "flat", "whole place", 2, 0)]


def test_host_without_lga_codes_is_classified_as_distributed(models):
    listings_df = models(
        *({"listing_id": n, "listing_neighbourhood": "Nowhere"} for n in (1, 2))
    )["dim_listing"]
    assert collect_tuples(questions.host_concentration(listings_df)) == [
        ("Distributed across multiple LGAs", 1, 2)
    ]


@pytest.mark.parametrize(
    ("conventions", "seen_once"), [(LEGACY_CONVENTIONS, 1), (CORRECTED_CONVENTIONS, 2)]
)
def test_reporting_period_depends_on_month_ordering(
    spark, models, conventions, seen_once
):
    listings_df = models({}, {"listing_id": 2, "scraped_date": "2021-01-10"})[
        "dim_listing"
    ]
    lgas_df = make_df(
        spark, [("1", 80)], "lga_code string, median_mortgage_repay_monthly int"
    )
    top_area_df = questions.mortgage_coverage_top_area(
        listings_df, lgas_df, conventions=conventions
    )
    assert collect_tuples(top_area_df) == [
        ("northshire", "1", seen_once, seen_once, 100)
    ]


def test_incremental_merges_match_full_snapshot_build(spark, warehouse):
    source_df = select_dated_rows(
        deduplicate_deliveries(
            make_deliveries(
                spark,
                {},
                {"listing_id": 2},
                {"scraped_date": "2020-06-20", "delivery_date": JULY},
                {"scraped_date": "2020-06-10", "delivery_date": JULY},
                {"scraped_date": "2020-06-15", "delivery_date": AUGUST},
                {"scraped_date": "2020-07-10", "delivery_date": AUGUST},
            )
        )
    )
    for month in (6, 7, 7, 8, 6):
        snapshot_df = merge_snapshot(
            get_snapshot_table(warehouse),
            source_df.filter(f"month(delivery_date) = {month}"),
        )
    dates = [
        date(2020, 5, 10),
        date(2020, 6, 10),
        date(2020, 6, 20),
        date(2020, 7, 10),
        None,
    ]
    expected_periods = [("1", start, end) for start, end in zip(dates, dates[1:])] + [
        ("2", dates[0], None)
    ]
    assert_same_rows(
        snapshot_df.select("listing_id", "valid_from", "valid_to"), expected_periods
    )
    assert_same_rows(snapshot_df, listing_snapshot(source_df))
