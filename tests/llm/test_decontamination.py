import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hostmart.llm.arrays import lengths_to_offsets
from hostmart.llm.automaton import SuffixAutomaton
from hostmart.llm.decontamination import decontaminate, find_contamination
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, as_multiset, documents, random_text


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(2)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12)),
    st.lists(st.lists(st.integers(-1, 3), max_size=25)),
)
def test_suffix_automaton_finds_longest_match_at_each_position(items, texts):
    substrings = {
        tuple(item[i:j])
        for item in items
        for j in range(len(item) + 1)
        for i in range(j)
    } | {()}
    expected = [
        max(
            stop - start
            for start in range(stop + 1)
            if tuple(text[start:stop]) in substrings
        )
        for text in texts
        for stop in range(1, len(text) + 1)
    ]
    symbols = np.array([symbol for text in texts for symbol in text], np.int64)
    _, match_lengths = SuffixAutomaton(items, alphabet=4).match(
        symbols, lengths_to_offsets(list(map(len, texts)))
    )
    assert match_lengths.tolist() == expected


@pytest.mark.parametrize("automaton_bytes", [500, 1 << 20])
def test_contamination_matches_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rng = random.Random(3)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice([" ", "_", ", "])
            for _ in range(n_words)
        )

    items = [(n, generate_text(rng.randint(3, 9))) for n in range(25)]
    items += [
        (2, generate_text(8)),
        (30, None),
        (31, "?"),
        (None, "ONE"),
        (32, random_text("long", 50)),
        items[0],
    ]
    rows = EDGE_CASE_ROWS + [(n, generate_text(n % 40)) for n in range(100, 200)]
    actual = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        5,
        automaton_bytes=automaton_bytes,
    )
    actual = actual.select(
        "document.doc_id", "n_words", "n_hit", "items", "longest_match"
    ).collect()
    expected = [
        (doc_id, *brute_force.contamination(text, items, 5)) for doc_id, text in rows
    ]
    assert as_multiset(
        (*row[:3], tuple(row["items"])) for row in actual
    ) == as_multiset(expected)
    assert max(row.longest_match for row in actual) == 50


def test_drops_heavily_contaminated_documents_and_removes_spans_from_others(spark):
    item = random_text("item", 13)
    filler = random_text("filler", 247)
    rows = [
        (1, f"{filler} {item}"),
        (2, f"Größe {filler} ({item.upper()})."),
        (3, random_text("item", 12)),
        (4, None),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(-1))
    clean_df = decontaminate(
        docs_df, benchmark(spark, [(1, item)]), length_column="n_chars"
    )
    expected_text = f"Größe {filler} ()."
    assert clean_df.dtypes == docs_df.dtypes
    assert as_multiset(clean_df.select("doc_id", "text", "n_chars")) == as_multiset(
        [(2, expected_text, len(expected_text)), (*rows[2], -1), (*rows[3], -1)]
    )


def test_handles_empty_benchmark_or_corpus(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert as_multiset(decontaminate(docs_df, benchmark(spark, []))) == as_multiset(
        docs_df
    )
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "word")])
        ).collect()
        == []
    )
