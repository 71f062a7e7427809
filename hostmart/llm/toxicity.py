"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression on a text's words, word stems and length. In addition to the classification loss,
training penalises any change in the logit when an identity term in a labelled sentence is replaced with another from
the same group. The penalty is 2 log cosh(change / 2), a smooth absolute value. Up to a constant, this equals the
logistic loss of the pair's feature difference included once with each label, so Spark's built-in distributed solver
minimises both terms jointly.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    try_divide,
)
from pyspark.sql.types import StructType

from hostmart.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    to_struct_array,
)
from hostmart.llm.labelled import sample_labelled_documents
from hostmart.llm.tasks import map_texts, text_digest
from hostmart.llm.words import Words, find_words
from hostmart.sources.scratch import materialize, new_scratch_path

# Demographic identity terms. Terms in the same group are interchangeable within a sentence.
IDENTITY_TERMS = (
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    ("blind", "deaf", "disabled", "elderly", "young"),
)
_STEM_BYTES = 6
_SIZE_THRESHOLDS = (
    16,
    64,
    256,
    1024,
    4096,
)  # Word counts; longer texts are more likely to contain a term by chance
_MIN_TERM_SCORE = (
    6.0  # Minimum log-likelihood ratio for a term to be selected as a feature
)
_SENTENCE_END_PATTERN = r"[.!?\n]+"
# The intercept is an explicit feature so it cancels in pair differences. A large value makes its L1 penalty negligible.
_INTERCEPT_VALUE = 10.0


@dataclass(frozen=True)
class ToxicityConfig:
    """Training parameters. `max_examples` caps the labelled sample from which the vocabulary is built."""

    max_examples: int = 50_000
    sparsity: float = 0.1  # L1 penalty, in units of one example's loss
    pairing: float = (
        2.0  # Weight of a sentence's counterfactual pairs, in the same units
    )
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted weights for each term, each length threshold and the intercept. Stems have a trailing hyphen."""

    terms: pa.Array
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id and score for each row, where score is the probability that the text as a whole is toxic.

        Null or empty text is scored as text with no known terms. Identical texts get identical scores. Duplicate
        rows and null doc_ids are preserved, other columns are ignored, and empty input produces empty output.
        """
        score = map_texts(documents.sparkSession, self._probabilities, "double", "text")
        return documents.select("doc_id", score.alias("score"))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                1
                + np.tanh(
                    _build_feature_matrix(self.terms, texts).dot(self.weights) / 2
                )
            )
            / 2
        )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit the classifier on the documents that have a row in `labels` (doc_id, toxic).

    If either class is missing, the model always predicts the smoothed toxic rate, which is 0.5 with no examples.
    """
    spark = documents.sparkSession
    sample = sample_labelled_documents(documents, labels, "toxic", config.max_examples)
    n_examples, n_toxic = sample.agg(count("*"), count_if(col("label") == 1)).first()
    if n_toxic in (0, n_examples):
        log_odds = np.log((n_toxic + 1) / (n_examples - n_toxic + 1))
        weights = np.append(
            np.zeros(len(_SIZE_THRESHOLDS)), log_odds / _INTERCEPT_VALUE
        )
        return ToxicityModel(pa.array([], pa.binary()), weights)
    terms = _select_discriminative_terms(sample)

    def compute_features(texts: pa.Array) -> pa.Array:
        return _build_feature_matrix(terms, texts).vectors()

    def compute_feature_diffs(sentences: pa.Array, swapped: pa.Array) -> pa.Array:
        return (
            _build_feature_matrix(terms, sentences)
            .minus(_build_feature_matrix(terms, swapped))
            .vectors()
        )

    vector_type = VectorUDT.sqlType().simpleString()
    labelled_df = sample.withColumn(
        "features", map_texts(spark, compute_features, vector_type, "text")
    )
    pairs_df = (
        materialize(generate_counterfactual_sentences(sample, config.identity_terms))
        .withColumn(
            "features",
            map_texts(spark, compute_feature_diffs, vector_type, "sentence", "swapped"),
        )
        .groupBy("features")
        .agg((F.sum("share") * config.pairing).alias("weight"))
        .withColumn("label", explode(lit([0.0, 1.0])))
    )
    training_df = labelled_df.selectExpr(
        "features", "1D AS weight", "double(label) AS label"
    ).unionByName(pairs_df)
    # The solver ignores constant features. An all-zero row has constant loss and makes the intercept feature vary.
    zero_vector = struct(
        lit(0), lit(len(terms) + len(_SIZE_THRESHOLDS) + 1), array(), array()
    ).cast(vector_type)
    zero_row_df = spark.range(1, numPartitions=1).select(
        zero_vector, lit(1.0), lit(0.0)
    )
    return ToxicityModel(
        terms, _fit_coefficients(training_df.union(zero_row_df), config.sparsity)
    )


def generate_counterfactual_sentences(
    texts: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return (sentence, swapped, share) per sentence, identity term and replacement. Each term's shares sum to 1."""
    substitutions = [
        (term, re.escape(term), replacement, 1 / (len(group) - 1))
        for group in identity_terms
        for term in group
        for replacement in group
        if replacement != term
    ]
    substitutions_df = texts.sparkSession.createDataFrame(
        substitutions, "term string, pattern string, other string, share double"
    )
    identity_pattern = rf"\b({'|'.join(re.escape(term) for group in identity_terms for term in group)})\b"
    matched_terms = array_distinct(
        regexp_extract_all(lower("sentence"), lit(identity_pattern))
    )
    swapped = regexp_replace(
        "sentence", format_string(r"(?i)\b%s\b", "pattern"), col("other")
    )
    # Regex matching is slow on long texts, so prefilter to texts containing an identity term as a whole word.
    terms = pa.array(
        sorted({term for group in identity_terms for term in group}), pa.binary()
    )

    def count_mentions(chunk: pa.Array) -> pa.Array:
        words = find_words(chunk)
        is_term = pc.is_in(words.vocabulary, terms).to_numpy(zero_copy_only=False)
        return pa.array(row_sums(is_term[words.codes], words.offsets))

    return (
        texts.filter(map_texts(texts.sparkSession, count_mentions, "long", "text") > 0)
        .select(
            explode(split(col("text").cast("string"), _SENTENCE_END_PATTERN)).alias(
                "sentence"
            )
        )
        .select("sentence", explode(matched_terms).alias("term"))
        .join(broadcast(substitutions_df), "term")
        .select("sentence", swapped.alias("swapped"), "share")
    )


def _select_discriminative_terms(sample: DataFrame) -> pa.Array:
    """Select terms that are significantly overrepresented in toxic examples, relative to all terms in the sample.

    Exact duplicates add no evidence, so texts are deduplicated within each label.
    """
    texts = sample.withColumn("digest", text_digest("text")).dropDuplicates(
        ["digest", "label"]
    )
    term_counts = materialize(
        texts.select(
            "label",
            map_texts(
                sample.sparkSession, _extract_distinct_terms, "array<binary>", "text"
            ).alias("terms"),
        )
        .select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), count("*").alias("examples"))
    )
    base_rate = term_counts.agg(F.sum("toxic") / F.sum("examples")).first()[0] or 0.0
    n_toxic = col("toxic")
    n_examples = col("examples")
    log_likelihood_ratio = sum(
        coalesce(
            observed * log(try_divide(observed, n_examples * expected_rate)), lit(0.0)
        )
        for observed, expected_rate in (
            (n_toxic, base_rate),
            (n_examples - n_toxic, 1 - base_rate),
        )
    )
    selected_terms = term_counts.filter(
        (n_toxic > n_examples * base_rate)
        & (n_toxic > 1)
        & (log_likelihood_ratio >= _MIN_TERM_SCORE)
    )
    return (
        selected_terms.select("term")
        .toArrow()["term"]
        .combine_chunks()
        .cast(pa.binary())
        .sort()
    )


def _fit_coefficients(training_df: DataFrame, l1_penalty: float) -> np.ndarray:
    spark = training_df.sparkSession
    path = new_scratch_path(training_df.sparkSession, "examples")
    training_df.write.parquet(path)
    schema = (
        StructType()
        .add("label", "double")
        .add("weight", "double")
        .add("features", VectorUDT())
    )
    staged_df = (
        spark.read.schema(schema)
        .parquet(path)
        .coalesce(spark.sparkContext.defaultParallelism)
    )
    estimator = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        elasticNetParam=1.0,
        regParam=l1_penalty / staged_df.agg(F.sum("weight")).first()[0],
        maxIter=100,
    )
    return estimator.fit(staged_df).coefficients.toArray()


def _extract_terms(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return a chunk's distinct words followed by their stems, and each occurrence's word and stem indices."""
    stems = pc.binary_replace_slice(
        words.vocabulary, _STEM_BYTES, np.iinfo(np.int32).max, "-"
    )
    return pa.concat_arrays([words.vocabulary, stems]), np.stack(
        [words.codes, words.codes + len(stems)]
    )


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    words = find_words(texts)
    terms, term_indices = _extract_terms(words)
    encoded = terms.dictionary_encode()
    keys = np.sort(
        offsets_to_row_indices(words.offsets) << 32
        | encoded.indices.to_numpy()[term_indices],
        axis=None,
    )
    rows, codes = np.divmod(keys[run_offsets(keys)[:-1]], 1 << 32)
    return to_list_array(
        encoded.dictionary.take(codes), np.searchsorted(rows, np.arange(len(texts) + 1))
    )


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix stored as the sorted row-major indices of its nonzero cells and their values."""

    height: int
    width: int
    cells: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        rows, columns = np.divmod(self.cells, self.width)
        return np.bincount(rows, self.values * weights[columns], self.height)

    def minus(self, other: "_SparseMatrix") -> "_SparseMatrix":
        cells, inverse = np.unique(
            np.append(self.cells, other.cells), return_inverse=True
        )
        values = np.bincount(inverse, np.append(self.values, -other.values))
        return _SparseMatrix(
            self.height, self.width, cells[values != 0], values[values != 0]
        )

    def vectors(self) -> pa.Array:
        """Convert the rows to MLlib's sparse vector storage format."""
        rows, columns = np.divmod(self.cells, self.width)
        offsets = np.searchsorted(rows, np.arange(self.height + 1))
        return to_struct_array(
            type=np.zeros(self.height, np.int8),
            size=np.full(self.height, self.width, np.int32),
            indices=to_list_array(columns.astype(np.int32), offsets),
            values=to_list_array(self.values, offsets),
        )


def _build_feature_matrix(vocabulary: pa.Array, texts: pa.Array) -> _SparseMatrix:
    """Build one feature row per text: square roots of term counts, length threshold indicators and the intercept."""
    words = find_words(texts)
    n_features = len(vocabulary) + len(_SIZE_THRESHOLDS) + 1
    terms, term_indices = _extract_terms(words)
    columns = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[term_indices]
    cells, counts = np.unique(
        (offsets_to_row_indices(words.offsets) * n_features + columns)[columns >= 0],
        return_counts=True,
    )
    extra_features = np.column_stack(
        [
            np.diff(words.offsets)[:, None] >= _SIZE_THRESHOLDS,
            np.full(len(texts), _INTERCEPT_VALUE),
        ]
    )
    rows, extra_columns = extra_features.nonzero()
    cells = np.append(cells, rows * n_features + len(vocabulary) + extra_columns)
    order = np.argsort(cells)
    return _SparseMatrix(
        len(texts),
        n_features,
        cells[order],
        np.append(np.sqrt(counts), extra_features[rows, extra_columns])[order],
    )
