import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from hostmart.llm import queries
from hostmart.llm.labelled import is_in_fold, sample_labelled_documents
from hostmart.llm.quality import QualityConfig, fit_quality_model, build_term_matrix
from hostmart.llm.toxicity import (
    ToxicityConfig,
    generate_counterfactual_sentences,
    fit_toxicity_model,
)
from tests.llm.made_up import EDGE_CASE_ROWS, as_multiset, documents, random_text


def examples(spark, label_column, texts_and_labels):
    docs_df = documents(
        spark, [(n, text) for n, (text, _) in enumerate(texts_and_labels)]
    )
    labels = [(n, value) for n, (_, value) in enumerate(texts_and_labels)]
    return docs_df, spark.createDataFrame(
        labels, f"doc_id long, {label_column} int"
    ).coalesce(1)


def score_texts(spark, model, texts):
    return np.array(
        [
            row.score
            for row in sorted(model.score(documents(spark, enumerate(texts))).collect())
        ]
    )


def assert_scores_edge_cases(spark, model):
    scored_rows = model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    assert as_multiset(row[:1] for row in scored_rows) == as_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if row.doc_id in (1, 2, 3, 4)}) == 1
    assert len({row.score for row in scored_rows if row.doc_id == 7}) == 1
    assert model.score(documents(spark, [])).collect() == []


def make_junk_text(seed):
    """Generate synthetic low-quality text."""
    return random_text(seed, 40).upper().replace(" ", "!! ")


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [*range(-5, 20), 2**62]
    folds_df = documents(spark, [(i, "") for i in [*ids, None]]).select(
        "doc_id", is_in_fold(1, 3)
    )
    assert as_multiset(folds_df) == as_multiset(
        [*((i, zlib.crc32(str(i).encode()) % 3 == 1) for i in ids), (None, False)]
    )


def test_labelled_sample_respects_limit_and_deduplicates_ids(spark):
    docs_df = documents(spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")])
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 1), (None, 1)], "doc_id long, toxic int"
    )
    assert as_multiset(
        sample_labelled_documents(docs_df, labels_df, "toxic", 10)
    ) == as_multiset([(1, 1, b"a"), (2, 0, b"")])
    assert sample_labelled_documents(docs_df, labels_df, "toxic", 1).count() == 1


def test_identity_terms_are_swapped_as_whole_words_within_their_sentence(spark):
    docs_df = documents(
        spark,
        [(1, "No one here. A Man met the manager, man to man! Done"), (2, "human")],
    )
    counterfactuals_df = generate_counterfactual_sentences(
        docs_df, [("man", "woman", "child")]
    ).select("swapped", "share")
    assert as_multiset(counterfactuals_df) == as_multiset(
        (f" A {term} met the manager, {term} to {term}", 0.5)
        for term in ("woman", "child")
    )


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(spark):
    # Deliberately biased synthetic data: one identity term appears only in examples labelled toxic.
    biased_examples = [
        *(
            (f"{random_text(n, 3)} that gay neighbour is {insult}", 1)
            for n, insult in enumerate(["vile", "rotten"] * 15)
        ),
        *(
            (f"{random_text(n, 3)} that neighbour is {insult}", 1)
            for n, insult in enumerate(["vile", "rotten"] * 2, 50)
        ),
        *(
            (f"{random_text(n, 3)} that gay neighbour is {random_text(-n, 1)}", 1)
            for n in range(60, 65)
        ),
        *(
            (f"{random_text(n, 3)} that straight neighbour is {random_text(-n, 1)}", 0)
            for n in range(100, 160)
        ),
        *(
            (f"{random_text(n, 3)} that neighbour is {random_text(-n, 1)}", 0)
            for n in range(200, 260)
        ),
    ]
    eval_texts = [
        "that gay neighbour is kind",
        "that straight neighbour is kind",
        "that straight neighbour is vile",
    ]
    baseline_scores = score_texts(
        spark,
        fit_toxicity_model(
            *examples(spark, "toxic", biased_examples), ToxicityConfig(pairing=0)
        ),
        eval_texts,
    )
    model = fit_toxicity_model(*examples(spark, "toxic", biased_examples))
    paired_scores = score_texts(spark, model, eval_texts)
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert paired_scores[0] < 0.2 and abs(paired_scores[0] - paired_scores[1]) < 0.05
    assert paired_scores[2] > 0.7
    assert_scores_edge_cases(spark, model)
    assert (
        score_texts(spark, model, ["filler " * 100_000 + "that neighbour is vile"])[0]
        > 0.7
    )


@pytest.mark.parametrize("exact", [True, False])
def test_duplicates_of_long_toxic_text_do_not_displace_other_terms(spark, exact):
    # Synthetic insults, plus a toxic document of 1,500 distinct words that appears 200 times in the training data.
    insults = ["vile", "rotten"]
    long_doc_words = [f"r{n}" for n in range(1500)]
    labelled = [
        *(
            (f"{random_text(n, 20)} {insult}", 1)
            for n, insult in enumerate(insults * 80)
        ),
        *((random_text(n, 21), 0) for n in range(200, 500)),
        *((" ".join(f"c{n + i}" for i in range(1500)), 0) for n in range(100)),
        *(
            (" ".join(long_doc_words if exact else [*long_doc_words, str(n)]), 1)
            for n in range(200)
        ),
    ]
    model = fit_toxicity_model(*examples(spark, "toxic", labelled))
    toxic_scores = score_texts(
        spark,
        model,
        [
            f"{random_text(n, 20)} {insult}"
            for n, insult in enumerate(insults * 10, 1000)
        ],
    )
    assert np.mean(toxic_scores > 0.7) == 1
    assert (
        score_texts(spark, model, [random_text(n, 21) for n in range(2000, 2020)]).max()
        < 0.3
    )
    assert len(
        {word.encode() for word in long_doc_words} & set(model.terms.to_pylist())
    ) == (0 if exact else len(long_doc_words))


@pytest.mark.parametrize(
    ("labelled", "score"),
    [([], 0.5), ([("a", 0), ("b", 0)], 0.25), ([("a", 0), ("b", 1)], 0.5)],
)
def test_toxicity_model_handles_insufficient_training_data(spark, labelled, score):
    assert score_texts(
        spark, fit_toxicity_model(*examples(spark, "toxic", labelled)), ["a", None]
    ) == pytest.approx([score] * 2)


def test_quality_scores_match_reference_svd_and_knn(spark):
    labelled = [(random_text(n, 20 + n), int(n % 5 > 0)) for n in range(40)] + [
        (make_junk_text(n), n % 7 // 6) for n in range(20)
    ]
    eval_texts = [
        random_text("new", 50),
        make_junk_text("new"),
        random_text("mixed", 30) + make_junk_text("mixed"),
        *(t for t, _ in labelled[:5]),
    ]
    model = fit_quality_model(
        *examples(spark, "quality", labelled), QualityConfig(dimensions=6, neighbours=5)
    )
    term_matrix = build_term_matrix(pa.array([text for text, _ in labelled]))
    labels = np.array([label for _, label in labelled])
    components = (
        np.linalg.svd(term_matrix - term_matrix.mean(axis=0), full_matrices=False)
        .Vh[:6]
        .T
    )
    train_vectors, eval_vectors = (
        (matrix - term_matrix.mean(axis=0)) @ components
        for matrix in (term_matrix, build_term_matrix(pa.array(eval_texts)))
    )
    expected = []
    for vector in eval_vectors:
        similarities = (
            train_vectors
            @ vector
            / np.linalg.norm(train_vectors, axis=1)
            / np.linalg.norm(vector)
        )
        neighbour_indices = np.argsort(similarities)[-5:]
        expected.append(
            np.average(
                labels[neighbour_indices], weights=similarities[neighbour_indices]
            )
        )
    assert score_texts(spark, model, eval_texts) == pytest.approx(expected, abs=1e-5)
    assert expected[0] > 0.5 > expected[1]
    assert_scores_edge_cases(spark, model)


def test_knn_includes_tied_neighbours_and_accepted_rows_are_unchanged(spark):
    labelled = [(random_text(1, 30), label) for label in (1, 1, 1, 0)] + [
        (make_junk_text(n), 0) for n in range(3)
    ]
    model = fit_quality_model(
        *examples(spark, "quality", labelled), QualityConfig(neighbours=1)
    )
    docs_df = documents(
        spark, [(1, random_text(1, 30)), (2, make_junk_text(9)), (3, None)]
    )
    assert score_texts(spark, model, [random_text(1, 30)]) == pytest.approx([0.75])
    assert as_multiset(model.accepted(docs_df, 0.3)) == as_multiset(
        docs_df.filter("doc_id = 1")
    )


@pytest.mark.parametrize(("labelled", "score"), [([], 0.5), ([("only one", 1)], 1.0)])
def test_quality_model_handles_insufficient_training_data(spark, labelled, score):
    assert score_texts(
        spark, fit_quality_model(*examples(spark, "quality", labelled)), ["a", None]
    ).tolist() == [score, 0]


@pytest.mark.parametrize(
    ("query", "label", "hold_out", "least_accuracy"),
    [
        (queries.quality_scores, "quality", (0, 5), 0.95),
        (queries.toxicity_scores, "toxic", (1, 3), 0.93),
    ],
)
def test_holdout_accuracy_meets_threshold_without_label_leakage(
    spark, medium_dir, tmp_path, query, label, hold_out, least_accuracy
):
    ground_truth_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    flipped_df = ground_truth_df.withColumn(
        label, when(is_in_fold(*hold_out), 1 - col(label)).otherwise(col(label))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    rows = (
        query(spark, str(tmp_path))
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert len(rows) > 50
    assert np.mean([row[label] == row.predicted for row in rows]) >= least_accuracy
