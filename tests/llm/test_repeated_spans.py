import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hostmart.llm import queries
from hostmart.llm.induced_sort import DiskArrayAllocator, sort_suffixes
from hostmart.llm.repeated_spans import ShardingConfig, remove_repeated_spans
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    replace_words,
    random_text,
)


def run_span_removal(spark, rows, *options):
    deduplicated_df = remove_repeated_spans(documents(spark, rows), *options)
    return as_multiset(
        deduplicated_df.select("doc_id", "n_bytes", F.size("spans"), "kept")
    )


def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path):
    @settings(max_examples=200, deadline=None, database=None)
    @given(
        st.lists(
            st.tuples(st.integers(1, 3), st.sampled_from([1, 1, 1, 9])),
            min_size=1,
            max_size=30,
        ),
        st.integers(1, 4),
        st.sampled_from([1, 5, 400]),
        st.sampled_from([2, 7, 1000]),
    )
    def check(runs, repeats, max_lcp, block_size):
        pattern = [symbol for symbol, length in runs for _ in range(length)]
        text = [*pattern * repeats, *pattern[1:], 0]
        expected = sorted(range(len(text)), key=lambda start: text[start:])
        expected_lcp = [
            len(os.path.commonprefix([text[a:], text[b:]]))
            for a, b in zip(expected, expected[1:])
        ]
        suffix_array, lcp = sort_suffixes(
            np.array(text), 4, max_lcp, DiskArrayAllocator(str(tmp_path), block_size)
        )
        assert suffix_array.tolist() == expected
        assert lcp.tolist() == [0, *np.minimum(expected_lcp, max_lcp)]

    check()
    assert not list(tmp_path.iterdir())


def test_suffix_sort_peak_heap_is_below_input_size(tmp_path):
    allocator = DiskArrayAllocator(str(tmp_path), block=2048)
    half = np.random.default_rng(1).integers(1, 20, 150_000)
    text = allocator.concatenate([half, half, np.zeros(1)], np.int16)
    tracemalloc.start()
    _, lcp = sort_suffixes(text, 20, 400, allocator)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (lcp == 400).sum() == len(half) - 399
    assert peak_bytes < text.nbytes


def test_edge_cases_and_boundary_lengths_match_brute_force(spark):
    shared_text = random_text("shared", 400)
    split_text = random_text("halves", 100)
    texts = [
        *(
            f"{n}{random_text(size, 200)[:size]}{n}"
            for size in (399, 400, 401)
            for n in (1, 2)
        ),
        *(f"{random_text(n, 30)} {shared_text[n * 50 :]}" for n in range(10, 20)),
        *(
            replace_words(random_text("near", 600), *positions)
            for positions in [(), (100, 150, 400)]
        ),
        *(split_text[:200], split_text[200:400], split_text[:400]),
        f"{random_text('twice', 100)} and {random_text('twice', 100)}",
        *("y" * 400, "z" * 401, "ab" * 201),
        # The two final characters share their first UTF-8 byte, so the repeated span ends mid-character.
        *(random_text("cut", 100) + last_char for last_char in "éè"),
        random_text("long", 200_000)[700_000:701_000],
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    assert run_span_removal(spark, rows) == as_multiset(
        brute_force.without_repeats(rows, 400)
    )


def test_small_shards_and_skewed_routes_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (
            n,
            "".join(rng.choices("ab", k=n % 50))
            + "the same passage" * (n % 2)
            + random_text(n, 2),
        )
        for n in range(200)
    ]
    sharding = ShardingConfig(
        shard_bytes=3000,
        common_anchor_runs=20,
        crowded_route_bytes=600,
        queue_folder=str(tmp_path),
    )
    assert run_span_removal(spark, rows, 12, sharding) == as_multiset(
        brute_force.without_repeats(rows, 12)
    )


def test_shard_count_is_capped_at_max_shards():
    sharding = ShardingConfig(shard_bytes=100, max_shards=5)
    assert [sharding.shards_for(size) for size in (0, 99, 250, 499, 10**14)] == [
        1,
        1,
        3,
        5,
        5,
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_span_removal(spark, []) == as_multiset([])


def test_rejects_zero_length_window(spark):
    with pytest.raises(ValueError):
        remove_repeated_spans(documents(spark, []), window=0)


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            n_spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, retained_bytes in brute_force.without_repeats(
            rows, 400
        )
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert as_multiset(queries.repeated_spans(spark, small_dir)) == as_multiset(
        expected
    )
