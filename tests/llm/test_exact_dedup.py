import numpy as np
import pytest
from pyspark.sql.functions import col, length

from hostmart.llm.exact_dedup import (
    Snapshot,
    add_batch,
    backfill,
    get_distinct_documents,
    get_duplicate_groups,
)
from hostmart.llm.fuse_filter import build_filter
from hostmart.llm.tasks import text_digest
from tests.llm.made_up import EDGE_CASE_ROWS, as_multiset, documents


def collect_duplicate_groups(snapshots):
    return as_multiset(get_duplicate_groups(snapshots).drop("digest"))


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 3000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 50_000)
    fuse_filter = build_filter(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() < 0.006
    assert size < 100_000 or fuse_filter.cells.nbytes < 1.2 * size


def test_deduplicates_edge_case_rows_keeping_largest_id_per_text(spark):
    rows = (
        EDGE_CASE_ROWS
        + [(n, "flood") for n in range(20, 60)]
        + [(60, "Flood"), (61, "flood ")]
    )
    docs_df = documents(spark, rows)
    snapshots, expected = backfill(docs_df, batches=3), []
    for text in {text or "" for _, text in rows}:
        ids = sorted(
            (doc_id for doc_id, doc_text in rows if (doc_text or "") == text),
            key=lambda i: (i is not None, i),
        )
        expected += [
            (doc_id, ids[-1], len(ids), n == len(ids))
            for n, doc_id in enumerate(ids, 1)
        ]
    assert len(snapshots) == 3
    assert collect_duplicate_groups(snapshots) == as_multiset(expected)
    deduped_df = get_distinct_documents(snapshots)
    assert deduped_df.columns == docs_df.columns
    assert as_multiset(deduped_df) <= as_multiset(docs_df)
    assert as_multiset(deduped_df.select("doc_id")) == as_multiset(
        row[:1] for row in expected if row[3]
    )


def test_hash_collisions_preserve_distinct_texts_and_existing_rows_take_precedence(
    spark, tmp_path
):
    def hash_by_length(column):
        return length(column).cast("string").cast("binary")

    add_batch(
        documents(spark, [(1, "aa"), (2, "bb"), (3, "aa")]),
        [],
        str(tmp_path / "0"),
        hash_by_length,
    )
    first_snapshot = Snapshot(spark, str(tmp_path / "0"))
    batch_df = documents(spark, [(4, "bb"), (5, "cc"), (6, "cc"), (7, "new")])
    second_snapshot = add_batch(
        batch_df, [first_snapshot], str(tmp_path / "1"), hash_by_length
    )
    canonical_ids = {1: 3, 2: 2, 3: 3, 4: 2, 5: 6, 6: 6, 7: 7}
    assert collect_duplicate_groups([first_snapshot, second_snapshot]) == as_multiset(
        (i, canonical_id, 1 if i == 7 else 2, i == canonical_id)
        for i, canonical_id in canonical_ids.items()
    )


@pytest.mark.parametrize("texts", [(None, ""), ("", None)])
def test_retained_rows_preserve_original_values(spark, tmp_path, texts):
    docs_df = documents(spark, enumerate([*texts, "Grüße", "Grüße"])).withColumn(
        "source", col("doc_id") * 10
    )
    deduped_df = get_distinct_documents([add_batch(docs_df, [], str(tmp_path / "0"))])
    assert deduped_df.dtypes == docs_df.dtypes
    assert as_multiset(deduped_df) == as_multiset(docs_df.filter("doc_id IN (1, 3)"))


def test_snapshot_filters_out_nearly_all_unseen_digests(spark, tmp_path):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    snapshot = add_batch(docs_df.filter("doc_id < 5000"), [], str(tmp_path / "0"))
    assert (
        5000
        <= snapshot.screen(docs_df.select(text_digest("text").alias("digest"))).count()
        < 5120
    )


def test_empty_backfill_returns_no_rows_and_does_not_affect_later_batches(
    spark, tmp_path
):
    snapshots = backfill(documents(spark, []))
    assert collect_duplicate_groups(snapshots) == as_multiset([])
    next_snapshot = add_batch(
        documents(spark, [(1, "a")]), snapshots, str(tmp_path / "later")
    )
    assert collect_duplicate_groups([*snapshots, next_snapshot]) == as_multiset(
        [(1, 1, 1, True)]
    )
