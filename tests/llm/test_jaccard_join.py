import math
import random

import numpy as np
import pyarrow as pa

from hostmart.llm import jaccard_join
from hostmart.llm.arrays import flatten_binary_array
from hostmart.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from hostmart.llm.minhash import (
    VALUE_TYPE,
    SimilarityConfig,
    prune_candidate_pairs,
    compute_signatures,
)
from hostmart.operators import joins
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    replace_words,
    random_text,
)


def make_similar_documents():
    rng = random.Random(5)
    chain_words = random_text("chain", 400).split()
    texts = [
        *(
            replace_words(
                random_text("family", 150), *rng.sample(range(150), rng.randint(0, 3))
            )
            for _ in range(60)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(f"{random_text(n, 15)} {random_text('boilerplate', 80)}" for n in range(20)),
        *(random_text("at the threshold", n_words) for n_words in (104, 84)),
        *(random_text("just below", n_words) for n_words in (104, 83)),
        *("two words", "TWO, words!", "two", "?!", "!?"),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_pruning_and_lsh_banding_have_low_false_negative_rate_at_threshold():
    config = SimilarityConfig()
    prune_probability = sum(
        math.comb(n_compared, m) * 0.8**m * 0.2 ** (n_compared - m)
        for n_compared in range(32, config.values + 1, 32)
        for m in range(config.fewest_matches(n_compared))
    )
    assert prune_probability + (1 - 0.8**config.band_values) ** config.bands < 1e-5


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs():
    texts = [
        random_text(seed, n_words) for seed in range(100) for n_words in (204, 164, 84)
    ]
    signatures = (
        flatten_binary_array(compute_signatures(SimilarityConfig(), pa.array(texts)))[0]
        .view(VALUE_TYPE)
        .reshape(len(texts), -1)
    )
    base_indices = np.arange(0, 300, 3)
    assert (
        abs((signatures[base_indices] == signatures[base_indices + 1]).mean() - 0.8)
        < 0.02
    )
    assert prune_candidate_pairs(
        SimilarityConfig(), signatures, base_indices, base_indices + 1
    ).all()
    assert not prune_candidate_pairs(
        SimilarityConfig(), signatures, base_indices, base_indices + 2
    ).any()


def test_clusters_and_link_counts_match_brute_force_across_many_tiles(spark):
    rows = EDGE_CASE_ROWS + make_similar_documents()
    assert as_multiset(
        cluster_near_duplicates(documents(spark, rows), block_texts=7)
    ) == as_multiset(brute_force.similarity_classes(rows))


def test_keeps_one_row_per_cluster_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(
        joins, "estimated_bytes", lambda _: joins.BROADCAST_LIMIT_BYTES + 1
    )
    rows = [
        *EDGE_CASE_ROWS,
        *make_similar_documents(),
        (99, replace_words(random_text("long", 200_000), 70_000)),
        (98, random_text("no id", 89)),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df, block_texts=7)
    clusters = as_multiset(
        (cluster_id, size)
        for _, cluster_id, size, _ in brute_force.similarity_classes(rows)
    )
    expected_ids = [
        (cluster_id,)
        for (cluster_id, size), n_members in clusters.items()
        for _ in range(n_members // size)
    ]
    assert deduped_df.columns == docs_df.columns
    assert as_multiset(deduped_df) <= as_multiset(docs_df)
    assert as_multiset(deduped_df.select("doc_id")) == as_multiset(expected_ids)


def test_deduplicates_large_cluster_with_linear_work(spark, monkeypatch):
    tile_dfs, original_tiles = [], jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    near_duplicates = [
        (n, f"{random_text('flood', 100)} ending{n}") for n in range(600)
    ]
    assert as_multiset(
        drop_near_duplicates(documents(spark, near_duplicates), block_texts=5).select(
            "doc_id"
        )
    ) == as_multiset([(0,)])
    assert sum(df.count() for df in tile_dfs) < 10 * len(near_duplicates)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
