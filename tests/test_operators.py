"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_list,
    desc,
    desc_nulls_first,
    spark_partition_id,
    struct,
)

from hostmart.operators import components
from hostmart.operators.claims import find_rejected_claimants
from hostmart.operators.components import connected_components
from hostmart.operators.joins import join_skewed_totals, broadcast_if_small
from hostmart.operators.numbering import top_with_ties, with_global_row_number
from hostmart.operators.quantiles import group_histogram, quantile
from hostmart.operators.spelling import find_closest_matches
from tests.brute_force import nearest_word
from tests.compare import assert_same_rows, explain_plan, settings, collect_tuples
from tests.made_up import make_df

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_broadcasts_only_tables_within_size_limit(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert "BroadcastHashJoin" in explain_plan(
            df.join(broadcast_if_small(lookup_df), "id")
        )
        assert "Broadcast" not in explain_plan(
            df.join(broadcast_if_small(lookup_df, limit_bytes=10), "id")
        )


@pytest.mark.parametrize("max_hot_keys", [0, 1, 100])
def test_skew_join_result_is_independent_of_hot_key_limit(spark, max_hot_keys):
    keys = ["hot"] * 50 + ["warm"] * 9 + ["hot#1", "cold", "unlisted", None]
    key_counts = Counter(key for key in keys if key not in ("unlisted", None))
    df = make_df(spark, list(enumerate(keys)), "id int, key string")
    totals_df = make_df(spark, [*key_counts.items(), (None, 99)], "key string, n int")
    joined_df = join_skewed_totals(
        df, totals_df, "key", "n", "id", hot_key_rows=5, max_hot_keys=max_hot_keys
    )
    assert_same_rows(
        joined_df,
        [(row_id, key, key_counts.get(key)) for row_id, key in enumerate(keys)],
    )


def test_skew_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS key"
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        joined_df = join_skewed_totals(
            df, df.groupBy("key").count(), "key", "count", "id"
        )
        partition_sizes = (
            joined_df.filter("count > 0")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 1.1 * 90_000 / 8


def test_global_row_numbers_continue_across_range_partitions(spark):
    rng = random.Random(2)
    value_counts = [
        (value, rng.randint(1, 4)) for value in rng.sample(range(10_000), 500)
    ]
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        df = make_df(spark, value_counts, "value int, copies int")
        numbered_rows = collect_tuples(
            with_global_row_number(df, [desc("value")], "position", copies="copies")
        )
    expected = [
        (value, n, 1 + sum(m for other, m in value_counts if other > value))
        for value, n in value_counts
    ]
    assert_same_rows(numbered_rows, expected)


def test_top_n_includes_ties_and_respects_null_ordering(spark):
    df = make_df(spark, [(None,), (5,), (5,), (3,), (1,)], "value int")
    assert_same_rows(
        top_with_ties(df, "value", desc_nulls_first("value"), 2), [(None,), (5,), (5,)]
    )
    assert_same_rows(
        top_with_ties(df, "value", asc_nulls_last("value"), 2), [(1,), (3,)]
    )


def test_histogram_quantiles_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        group: [rng.randint(-20, 20) for _ in range(rng.randint(1, 60))]
        for group in range(30)
    }
    counts = [
        (g, Decimal(value), n)
        for g, values in groups.items()
        for value, n in Counter(values).items()
    ]
    histogram_df = make_df(
        spark,
        [*counts, (0, None, 1000), (99, None, 1)],
        "g int, value decimal(10,2), n bigint",
    )
    probabilities = ["0", "0.25", "0.5", "0.9", "1"]
    quantiles_df = group_histogram(histogram_df, ["g"], "value", "n").agg(
        *(
            quantile("value", probability).cast("double")
            for probability in probabilities
        )
    )
    expected = [
        (g, *np.quantile(values, list(map(float, probabilities))).tolist())
        for g, values in groups.items()
    ]
    assert_same_rows(quantiles_df, [*expected, (99, *[None] * len(probabilities))])


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    chain_edges = [(f"chain{i}", f"chain{i + 1}") for i in range(150)]
    star_edges = [(f"star{i}", "star") for i in range(30)]
    edges_df = make_df(
        spark,
        [*chain_edges, *star_edges, ("x", "y"), ("y", "x"), ("alone", "alone")],
        "a string, b string",
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_list("node"))
    )
    expected = [
        sorted({node for edge in edges for node in edge})
        for edges in (chain_edges, star_edges, [("x", "y")])
    ]
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == expected


def test_key_conflicts_resolve_in_claimant_order_with_bounded_iterations(
    spark, monkeypatch
):
    rng = random.Random(4)
    keys_by_claimant = {
        claimant: set(rng.sample(range(70), rng.randint(1, 3)))
        for claimant in range(50)
    }
    keys_by_claimant |= {
        100 + i: {100 + i, 101 + i, 500 + i, 501 + i} for i in range(200)
    }
    keys_by_claimant |= {
        1000 + i: {1000, 2000 + i, *([0, 1] if i < 2 else [])} for i in range(300)
    }
    calls = []
    original_fn = components._lowest_neighbours
    monkeypatch.setattr(
        components,
        "_lowest_neighbours",
        lambda *args, **kwargs: calls.append(1) or original_fn(*args, **kwargs),
    )
    claimed_keys, expected_rejected = set(), []
    for claimant, keys in keys_by_claimant.items():
        if claimed_keys & keys:
            expected_rejected.append((claimant,))
        else:
            claimed_keys |= keys
    df = make_df(
        spark,
        [
            (claimant, key)
            for claimant, keys in keys_by_claimant.items()
            for key in keys
        ],
        "c int, k int",
    )
    claims_df = df.select(struct("c").alias("claimant"), struct("k").alias("key"))
    assert_same_rows(
        find_rejected_claimants(claims_df).select("claimant.c"), expected_rejected
    )
    assert len(calls) < 20


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_fuzzy_matching_agrees_with_brute_force(spark, max_distance):
    rng = random.Random(5)
    names, words = (
        {"".join(rng.choices("abé 🙂", k=rng.randrange(10))) for _ in range(n)}
        for n in (300, 80)
    )
    matches_df = find_closest_matches(
        make_df(spark, [(name,) for name in names], "name string"),
        make_df(spark, [(word,) for word in words], "word string"),
        max_distance,
    )
    expected = [(name, *nearest_word(name, words, max_distance)) for name in names]
    assert_same_rows(matches_df, [row for row in expected if row[1] is not None])
