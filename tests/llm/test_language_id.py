import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hostmart.llm import queries
from hostmart.llm.language_id import fit_language_model
from tests.llm.made_up import EDGE_CASE_ROWS, as_multiset, documents, random_text

TRAINING_ROWS = [
    ("latin", random_text(1, 300)),
    ("latin", "ab"),
    ("greek", "οδός και δρόμος " * 5),
    (None, "zzz"),
    ("none", None),
]


def labelled(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled(spark, TRAINING_ROWS), order=3)


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def get_context_byte_pairs(text):
        padded = b"\xff" * order + text.encode()
        return [
            ([padded[i - n : i] for n in range(order, -1, -1)], padded[i])
            for i in range(order, len(padded))
        ]

    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_implementation(model):
    texts = ["", "a", random_text(1, 20), random_text(2, 40), "δρόμος 東京", "ab"]
    samples = {
        lang: [text for label, text in TRAINING_ROWS if label == lang]
        for lang in ("greek", "latin")
    }
    expected = [
        [
            reference_code_length(training_texts, text, 3)
            for training_texts in samples.values()
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_partitioned_model_matches_unpartitioned_model(spark, model):
    partitioned_model = fit_language_model(
        labelled(spark, TRAINING_ROWS), order=3, max_nodes=1500
    )
    texts = pa.array(
        ["", "ab", random_text(1, 300), random_text(2, 300), "δρόμος 東京"]
    )
    assert partitioned_model.code_lengths(texts) == pytest.approx(
        model.code_lengths(texts)
    )
    assert len(partitioned_model.bounds) > 3
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (50, "οδός και")])
    actual, expected = (
        lang_model.identify(docs_df).sort("doc_id", "bits").collect()
        for lang_model in (partitioned_model, model)
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]


def test_partitioned_model_probabilities_sum_to_one(spark):
    partitioned_model = fit_language_model(
        labelled(spark, TRAINING_ROWS), order=3, max_nodes=400
    )
    for context in (b"", b"ab", b"\x01\x02\x03", random_text(1, 5).encode()):
        bits = partitioned_model.code_lengths(
            pa.array([context, *(context + bytes([byte]) for byte in range(256))])
        )
        assert np.exp2(bits[0] - bits[1:]).sum(axis=0) == pytest.approx([1, 1])


def test_identify_handles_edge_cases_and_scores_full_text(spark, model):
    rows = [*EDGE_CASE_ROWS, (50, random_text(3, 300) + " οδός και δρόμος" * 3000)]
    actual = model.identify(documents(spark, rows)).collect()
    assert as_multiset(row[:1] for row in actual) == as_multiset(
        row[:1] for row in rows
    )
    assert as_multiset(row for row in actual if row.lang_pred == "und") == as_multiset(
        (i, "und", 0, None) for i in (1, 2, 3, 4, None)
    )
    assert {row.lang_pred for row in actual if row.doc_id in (7, 8, -(2**62))} == {
        "latin"
    }
    assert [row.lang_pred for row in actual if row.doc_id == 50] == ["greek"]
    assert model.identify(documents(spark, [])).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    docs_df = documents(spark, [(1, "text")])
    assert fit_language_model(labelled(spark, [("b", "text"), ("a", "text")])).identify(
        docs_df
    ).first()[1:3] == ("a", 0.5)
    assert fit_language_model(labelled(spark, [])).identify(docs_df).first()[1:3] == (
        "und",
        0,
    )


def test_held_out_accuracy(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) > 250
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
