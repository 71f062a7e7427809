"""Queries that run the corpus operators with production settings over the full tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, length, lower, sha2, size

from hostmart.llm.decontamination import find_contamination
from hostmart.llm.exact_dedup import backfill, get_duplicate_groups
from hostmart.llm.jaccard_join import cluster_near_duplicates
from hostmart.llm.labelled import is_in_fold
from hostmart.llm.language_id import fit_language_model
from hostmart.llm.packing import SequenceLimits, pack_examples
from hostmart.llm.quality import fit_quality_model
from hostmart.llm.repeated_spans import remove_repeated_spans
from hostmart.llm.token_counts import count_tokens
from hostmart.llm.token_files import write_token_files
from hostmart.llm.tokens import resolve_tokenizer_path
from hostmart.llm.toxicity import fit_toxicity_model
from hostmart.sources.scratch import new_scratch_path
from hostmart.sources.source_files import read_table

CONTEXT_TOKENS = 2048
TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
PACKING_LIMITS = SequenceLimits(
    tokens=CONTEXT_TOKENS, segments=64, loss_tokens=CONTEXT_TOKENS
)
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "loss_tokens",
)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
# Folds held out from training for evaluation, as (remainder, divisor).
QUALITY_HOLD_OUT = (0, 5)
TOXICITY_HOLD_OUT = LANGUAGE_HOLD_OUT = (1, 3)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each document, which of its exact duplicates is retained."""
    groups = get_duplicate_groups(backfill(read_table(spark, folder, "documents")))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and summarize the result for each document."""
    return remove_repeated_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and summarize the matching items."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).select(
        "document.doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the two thirds that are not held out."""
    documents = read_table(spark, folder, "documents")
    is_held_out = is_in_fold(*LANGUAGE_HOLD_OUT)
    predictions = fit_language_model(documents.filter(~is_held_out)).identify(documents)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels that are not held out."""
    documents = read_table(spark, folder, "documents")
    is_held_out = is_in_fold(*TOXICITY_HOLD_OUT)
    model = fit_toxicity_model(
        documents, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return _with_prediction(model.score(documents), is_held_out, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels that are not held out."""
    documents = read_table(spark, folder, "documents")
    is_held_out = is_in_fold(*QUALITY_HOLD_OUT)
    model = fit_quality_model(
        documents, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return _with_prediction(model.score(documents), is_held_out, QUALITY_THRESHOLD)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into training sequences and return the position of each piece."""
    documents = read_table(spark, folder, "documents")
    pieces = pack_examples(
        documents,
        resolve_tokenizer_path(TRAINING_TOKENIZER),
        PACKING_END_ID,
        PACKING_LIMITS,
    )
    return pieces.select(*PIECE_COLUMNS)


def grammar_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as compressed token ids, then read back each document's location and checksum."""
    documents = read_table(spark, folder, "documents")
    output_path = new_scratch_path(spark, "tokens")
    return write_token_files(
        documents, output_path, resolve_tokenizer_path(TRAINING_TOKENIZER), end_id=0
    ).documents(keep_ids=False)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def _with_prediction(
    scores: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
