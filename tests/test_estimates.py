"""Validate estimates against exact values, brute-force fits and held-out months."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql.functions import col, lit, when

from hostmart.estimates import queries, sketches
from hostmart.estimates.delisting import score_latest_labelled_month
from hostmart.estimates.price_index import compute_like_for_like_index
from hostmart.estimates.price_model import FEATURES, predict_latest_prices
from hostmart.estimates.regression import TERMS, fit_revenue_regression
from hostmart.estimates.segments import FEATURE_TRANSFORMS, segment_listings
from hostmart.market.panel import get_latest_month, build_panel_from_sources
from hostmart.sources.scratch import materialize
from hostmart.sources.source_files import DELIVERIES, read_table
from tests.compare import assert_same_rows, run_reference_sql, collect_tuples
from tests.made_up import make_df

MAY, JUNE, JULY, AUGUST = (date(2020, month, 1) for month in range(5, 9))


@pytest.fixture(scope="module")
def panel(spark, medium_dir):
    return materialize(build_panel_from_sources(spark, medium_dir, lga_codes=True))


@pytest.fixture(scope="module")
def months(medium_dir) -> pd.DataFrame:
    return load_reference_panel(medium_dir)


@pytest.fixture
def made_up_panel(spark, panel):
    def make_panel(*overrides):
        defaults = {
            "month_start": MAY,
            "room_type": "room",
            "is_active": True,
            "price": Decimal(100),
        }
        defaults |= {"accommodates": 2, "stays": 3, "number_of_reviews": 4}
        rows = [
            defaults | {"listing_id": str(index)} | override
            for index, override in enumerate(overrides)
        ]
        return make_df(
            spark, [tuple(map(row.get, panel.columns)) for row in rows], panel.schema
        )

    return make_panel


def load_reference_panel(data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(run_reference_sql(data_dir, "listing_months")).astype(
        {"price": float, "revenue": float}
    )


def test_approx_distinct_counts_are_within_tolerance_in_every_scope(spark, medium_dir):
    deliveries = pd.read_parquet(
        f"{medium_dir}/{DELIVERIES}.parquet", dtype_backend="numpy_nullable"
    )
    deliveries["area"] = (
        deliveries["listing_neighbourhood"].fillna("").str.lower().replace("", "nan")
    )
    scopes = {
        "area_delivery": ["area", "delivery_date"],
        "area": ["area"],
        "delivery": ["delivery_date"],
        "all": [],
    }
    expected = {}
    for scope, keys in scopes.items():
        for values, group in deliveries.groupby(keys) if keys else [((), deliveries)]:
            key_values = dict(zip(keys, values))
            counts = (
                len(group),
                group["host_id"].nunique(),
                group["listing_id"].nunique(),
            )
            expected[scope, key_values.get("area"), key_values.get("delivery_date")] = (
                counts
            )
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(queries.approx_distinct_hosts(spark, medium_dir))
    }
    assert {key: counts[0] for key, counts in actual.items()} == {
        key: counts[0] for key, counts in expected.items()
    }
    exact, estimated = (
        np.array([counts[key][1:] for key in expected]) for counts in (expected, actual)
    )
    error = abs(estimated - exact)
    assert (error <= np.maximum(0.05 * exact, 2)).mean() >= 0.95
    assert (error <= np.maximum(0.15 * exact, 5)).all()


def test_duplicate_rows_do_not_affect_distinct_counts(spark, medium_dir):
    deliveries = read_table(spark, medium_dir, DELIVERIES)
    baseline, duplicated = (
        sketches.estimate_distinct_hosts_and_listings(df)
        for df in (deliveries, deliveries.union(deliveries).repartition(5))
    )
    assert_same_rows(baseline.drop("row_count"), duplicated.drop("row_count"))


def test_price_quantiles_are_observed_prices_within_rank_tolerance(
    spark, medium_dir, months
):
    priced = months[months["is_active"] & months["price"].notna()]
    groups = dict(iter(priced.groupby(["area", "month_start"])["price"]))
    groups |= {
        (None, month): prices
        for month, prices in priced.groupby("month_start")["price"]
    }
    actual = collect_tuples(queries.approx_price_quantiles(spark, medium_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(prices) for key, prices in groups.items()
    }
    for area, month, size, *estimates in actual:
        prices = groups[area, month].to_numpy()
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), map(float, estimates)):
            assert estimate in prices
            assert (prices <= estimate).sum() >= (quantile - 0.005) * size - 1
            assert (prices < estimate).sum() <= (quantile + 0.005) * size + 1


def test_price_index_matches_least_squares_fit(spark, small_dir):
    priced = load_reference_panel(small_dir).query("is_active and price > 0")
    expected = []
    for room_type, group in priced.groupby("room_type"):
        month_dummies = pd.get_dummies(group["month_start"], dtype=float)
        design = np.hstack(
            [
                month_dummies.iloc[:, 1:],
                pd.get_dummies(group["listing_id"], dtype=float),
            ]
        )
        pseudoinverse = np.linalg.pinv(design, rcond=1e-10)
        effects = pseudoinverse @ np.log(group["price"].to_numpy())
        is_identifiable = np.isclose(np.diag(pseudoinverse @ design), 1)
        levels = [
            100.0,
            *(
                100 * math.exp(e) if identifiable else None
                for e, identifiable in zip(effects, is_identifiable)
            ),
        ]
        expected += [
            (room_type, month, int(n), level)
            for (month, n), level in zip(month_dummies.sum().items(), levels)
        ]
    assert_same_rows(queries.like_for_like_price_index(spark, small_dir), expected)


def test_price_index_is_null_for_months_not_linked_to_base_month(made_up_panel):
    prices = [
        ("a", MAY, 100),
        ("a", JUNE, 110),
        ("once", JUNE, 9000),
        ("b", JULY, 50),
        ("b", AUGUST, 60),
    ]
    panel_df = made_up_panel(
        *(
            {"listing_id": i, "month_start": m, "price": Decimal(p)}
            for i, m, p in prices
        )
    )
    expected = [(MAY, 1, 100.0), (JUNE, 2, 110.0), (JULY, 1, None), (AUGUST, 1, None)]
    assert_same_rows(compute_like_for_like_index(panel_df).drop("room_type"), expected)


def test_regression_matches_least_squares_fit(spark, medium_dir, months):
    active = months[months["is_active"]].assign(
        lga_code_2016=lambda df: "LGA" + df["lga_code"], intercept=1
    )
    samples = active.merge(pd.read_parquet(f"{medium_dir}/census_g02.parquet")).dropna(
        subset=[*TERMS, "revenue"]
    )
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(
        samples[list(TERMS)].to_numpy(float), samples["revenue"].to_numpy()
    )
    r_squared = float(1 - residual_ss / (samples["revenue"].var(ddof=0) * len(samples)))
    expected = [
        (term, coefficient, len(samples), r_squared)
        for term, coefficient in zip(TERMS, coefficients.tolist())
    ]
    assert_same_rows(queries.revenue_census_regression(spark, medium_dir), expected)


def test_degenerate_regressions_return_nulls(spark, medium_dir, panel):
    census = read_table(spark, medium_dir, "census_g02")
    collinear_fit = fit_revenue_regression(
        panel,
        census.withColumn("median_rent_weekly", col("median_age_persons") * 2 + 1),
    )
    assert set(collect_tuples(collinear_fit.select("coefficient", "r_squared"))) == {
        (None, None)
    }
    constant_target_fit = fit_revenue_regression(
        panel.withColumn("revenue", lit(Decimal(7))), census
    )
    assert_same_rows(
        constant_target_fit.select("coefficient", "r_squared"),
        [(7.0, None)] + [(0.0, None)] * 5,
    )


def test_price_model_outperforms_room_type_mean_baseline(spark, medium_dir, months):
    is_latest = months["month_start"] == months["month_start"].max()
    predictions = (
        queries.price_model(spark, medium_dir)
        .select("listing_id", "predicted_price")
        .toPandas()
    )
    held_out = months[is_latest].merge(predictions, validate="1:1")
    assert len(held_out) == is_latest.sum() == len(predictions)
    assert held_out["predicted_price"].between(0.01, 1e8).all()
    assert (
        held_out.groupby(list(FEATURES), dropna=False)["predicted_price"]
        .nunique()
        .max()
        == 1
    )
    mean_log_prices = (
        np.log(months["price"][~is_latest]).groupby(months["room_type"]).mean()
    )
    model_rmse, baseline_rmse = (
        math.sqrt(((np.log(held_out["price"]) - log_prediction) ** 2).mean())
        for log_prediction in (
            np.log(held_out["predicted_price"]),
            held_out["room_type"].map(mean_log_prices),
        )
    )
    assert model_rmse <= 0.85 * baseline_rmse


def test_latest_prices_do_not_leak_into_price_model(panel):
    inflated_price = when(
        col("month_start") == get_latest_month(panel), 9999
    ).otherwise(col("price"))
    baseline, perturbed = (
        dict(
            collect_tuples(
                predict_latest_prices(df).select("listing_id", "predicted_price")
            )
        )
        for df in (panel, panel.withColumn("price", inflated_price))
    )
    assert perturbed == pytest.approx(baseline, rel=1e-6)


def test_price_model_handles_little_or_no_training_data(made_up_panel):
    unseen = {
        "month_start": JUNE,
        "room_type": "new",
        "accommodates": None,
        "price": None,
    }
    assert predict_latest_prices(made_up_panel(unseen)).first().predicted_price is None
    assert predict_latest_prices(
        made_up_panel({}, unseen)
    ).first().predicted_price == pytest.approx(100)
    expensive = {"price": Decimal(400), "accommodates": 2**31 - 1}
    assert (
        100
        <= predict_latest_prices(made_up_panel({}, expensive, unseen))
        .first()
        .predicted_price
        <= 400
    )


def test_delisting_scores_meet_auc_and_calibration_thresholds(
    spark, medium_dir, months
):
    *_, scoring_month, latest_month = sorted(set(months["month_start"]))
    scored_ids, latest_ids = (
        set(months["listing_id"][months["month_start"] == month])
        for month in (scoring_month, latest_month)
    )
    scores = queries.delisting_model(spark, medium_dir).toPandas()
    is_delisted = scores["gone"]
    assert sorted(zip(scores["listing_id"], is_delisted)) == sorted(
        (i, i not in latest_ids) for i in scored_ids
    )
    roc_auc = (
        scores["probability"].rank()[is_delisted].mean() - (is_delisted.sum() + 1) / 2
    ) / (~is_delisted).sum()
    assert roc_auc >= 0.63
    assert abs(scores["probability"].mean() - is_delisted.mean()) <= 0.04


def test_latest_month_does_not_leak_into_delisting_model(panel):
    filtered_df = panel.where(
        (col("month_start") < get_latest_month(panel)) | ~col("is_active")
    )
    baseline, perturbed = (
        dict(
            collect_tuples(
                score_latest_labelled_month(df).select("listing_id", "probability")
            )
        )
        for df in (panel, filtered_df)
    )
    assert perturbed == pytest.approx(baseline, rel=1e-6)


def test_delisting_model_handles_little_or_no_training_data(made_up_panel):
    listing_history = [
        {"listing_id": "a", "month_start": month} for month in (MAY, JUNE, JULY)
    ]
    assert collect_tuples(
        score_latest_labelled_month(made_up_panel(*listing_history[1:]))
    ) == [("a", JUNE, False, None)]
    assert collect_tuples(
        score_latest_labelled_month(made_up_panel(*listing_history))
    ) == [("a", JUNE, False, 0.0)]


def test_segments_are_compact(spark, medium_dir, months):
    latest_active = months[
        (months["month_start"] == months["month_start"].max()) & months["is_active"]
    ]
    listings = (
        queries.listing_segments(spark, medium_dir).toPandas().astype({"price": float})
    )
    assert sorted(listings["listing_id"]) == sorted(
        latest_active["listing_id"][
            (latest_active[list(FEATURE_TRANSFORMS)] >= 0).all(axis=1)
        ]
    )
    points = np.column_stack(
        [
            np.log(listings["price"]),
            listings["accommodates"],
            listings["stays"],
            np.log1p(listings["number_of_reviews"]),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(listings["segment"]) == set(range(5))
    centroids = np.array(
        [points[listings["segment"] == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segment = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segment == listings["segment"]).mean() >= 0.9
    assert ((points - centroids[listings["segment"]]) ** 2).sum() <= 0.55 * (
        points**2
    ).sum()


@pytest.mark.parametrize("different", [1, 3, 5, 6])
def test_segment_count_matches_distinct_points_up_to_k(made_up_panel, different):
    panel_df = made_up_panel(
        *[{"stays": 0}] * 300, *({"stays": stays} for stays in range(different))
    )
    assignments = set(
        collect_tuples(segment_listings(panel_df).select("stays", "segment"))
    )
    assert len(assignments) == different
    assert {segment for _, segment in assignments} == set(range(min(different, 5)))


def test_empty_kmeans_clusters_are_reseeded(made_up_panel, monkeypatch):
    monkeypatch.setattr(
        KMeansModel,
        "clusterCenters",
        lambda _: [np.zeros(4), np.zeros(4), np.full(4, 99.0)],
    )
    segments_df = segment_listings(
        made_up_panel(*({"stays": stays} for stays in range(20)))
    )
    assert {
        segment for (segment,) in collect_tuples(segments_df.select("segment"))
    } == set(range(5))
