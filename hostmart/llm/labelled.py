"""Sampling and fold assignment for labelled classifier training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from hostmart.llm.tasks import utf8
from hostmart.sources.scratch import materialize


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of doc_id (as a string) modulo `n_folds` equals `fold`. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return a materialized sample of up to `max_examples` rows (doc_id, text, label), selected by doc_id hash.

    Null labels and labels with no matching document are dropped. Duplicate IDs resolve to the highest label and the
    first text in byte order.
    """
    sampled_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((F.max(label_col) > 0).cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_texts = documents.select("doc_id", utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        labelled_texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )
