"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory with the `labels` and `benchmark` tables, and
processes the full output of the previous stage. All stages but the last preserve their input columns, regardless of
name. Empty input produces empty output, and texts of any length are evaluated without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from hostmart.llm import queries as settings
from hostmart.llm.decontamination import decontaminate
from hostmart.llm.exact_dedup import backfill, get_distinct_documents
from hostmart.llm.jaccard_join import drop_near_duplicates
from hostmart.llm.labelled import is_in_fold
from hostmart.llm.packing import pack_examples
from hostmart.llm.quality import fit_quality_model
from hostmart.llm.tokens import resolve_tokenizer_path
from hostmart.sources.scratch import materialize
from hostmart.sources.source_files import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null and empty texts. Duplicates get the same score."""
    train_labels = read_table(spark, sf_dir, "labels").filter(
        ~is_in_fold(*settings.QUALITY_HOLD_OUT)
    )
    return fit_quality_model(docs, train_labels).accepted(
        docs, settings.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest doc_id. Null and empty texts are treated as equal."""
    return get_distinct_documents(backfill(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest doc_id per near-duplicate cluster. Texts without words only match exactly."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents; remove benchmark passages from the rest and update their n_chars."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), length_column="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, returning one row per piece. A null text yields only the end token id."""
    tokenizer_path = resolve_tokenizer_path(settings.TRAINING_TOKENIZER)
    pieces = pack_examples(
        docs, tokenizer_path, settings.PACKING_END_ID, settings.PACKING_LIMITS
    )
    return pieces.select(*settings.PIECE_COLUMNS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
