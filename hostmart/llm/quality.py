"""A k-nearest-neighbour quality classifier in a latent semantic space (Deerwester et al., 1990).

Each text is represented as a bag of hashed terms. The latent space is spanned by the leading singular vectors of the
labelled sample's term matrix, whose Gram matrix is summed across tasks. The sample's embeddings are broadcast and
multiplied with the document embeddings in blocks. Each document's nearest neighbours then vote, weighted by cosine
similarity. Scoring takes a single scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame

from hostmart.llm.arrays import (
    flatten_binary_array,
    to_list_array,
    offsets_to_row_indices,
    splitmix64,
)
from hostmart.llm.labelled import sample_labelled_documents
from hostmart.llm.tasks import iter_chunks, map_batches, map_texts
from hostmart.llm.words import find_words

# Number of term matrix columns in each feature group.
_WORD_FEATURES = 512
_SHAPE_FEATURES = 64
_BYTE_FEATURES = 128
_SIZE_FEATURES = 16
_REPEAT_FEATURES = 2
TERM_FEATURES = (
    _WORD_FEATURES
    + _SHAPE_FEATURES
    + _BYTE_FEATURES
    + _SIZE_FEATURES
    + 2 * _REPEAT_FEATURES
)
_SIZE_WEIGHT = 0.2
_MIN_COSINE_SIMILARITY = 1e-4
_BLOCK_ROWS = 128


@dataclass(frozen=True)
class QualityConfig:
    """Classifier hyperparameters. `max_examples` caps the labelled sample and therefore the broadcast size."""

    max_examples: int = 16_384
    dimensions: int = 48
    neighbours: int = 9


@dataclass(frozen=True)
class LatentSpace:
    """The mean of the labelled term vectors and their principal components, one per column."""

    centre: np.ndarray
    directions: np.ndarray

    def embed(self, term_matrix: np.ndarray) -> np.ndarray:
        """Project each row of a term matrix to a unit vector. Rows at the mean map to a near-zero vector."""
        vectors = (term_matrix - self.centre) @ self.directions
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-nearest-neighbour classifier that stores the labelled examples as unit vectors."""

    space: LatentSpace
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's doc_id and score, the similarity-weighted fraction of its neighbours labelled as good.

        Examples tied with the k-th neighbour also vote. If no example has a positive cosine similarity, the score
        falls back to the overall fraction of good examples, or 0.5 if there are no examples. Texts without words,
        including null and empty ones, score 0. Long texts are not truncated. Duplicate rows and null ids are
        preserved, and other columns are ignored.
        """
        return documents.select("doc_id", self._score_of(documents).alias("score"))

    def accepted(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least `threshold`, keeping all columns."""
        return documents.filter(self._score_of(documents) >= threshold)

    def _score_of(self, documents: DataFrame) -> Column:
        return map_texts(documents.sparkSession, self._scores, "double", "text")

    def _scores(self, texts: pa.Array) -> pa.Array:
        term_matrix = build_term_matrix(texts)
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        vectors = self.space.embed(term_matrix)
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(texts) if k else 0, _BLOCK_ROWS):
            # Round to float32 so that ties do not depend on how the matrix product is split into blocks.
            similarities = (
                vectors[start : start + _BLOCK_ROWS] @ self.examples.T
            ).astype(np.float32)
            kth_similarity = np.partition(similarities, -k, axis=1)[:, -k]
            row_indices, neighbour_indices = np.nonzero(
                similarities
                >= np.maximum(kth_similarity, _MIN_COSINE_SIMILARITY)[:, None]
            )
            weights = similarities[row_indices, neighbour_indices]
            total_weight = np.bincount(row_indices, weights)
            positive_weight = np.bincount(
                row_indices, weights * self.labels[neighbour_indices]
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + len(total_weight)],
                where=total_weight > 0,
            )
        return pa.array(scores * term_matrix[:, :_WORD_FEATURES].any(axis=1))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig()
) -> QualityModel:
    """Fit the classifier on the documents that have a row in `labels` (doc_id, quality)."""
    spark = documents.sparkSession
    sample = sample_labelled_documents(
        documents, labels, "quality", config.max_examples
    )
    sample = sample.coalesce(spark.sparkContext.defaultParallelism)
    space = _fit_latent_space(sample, config.dimensions)
    embedding_dim = space.directions.shape[1]

    def embed_texts(texts: pa.Array) -> pa.Array:
        return to_list_array(
            space.embed(build_term_matrix(texts)).ravel(),
            np.arange(len(texts) + 1) * embedding_dim,
        )

    embeddings_df = sample.select(
        "doc_id",
        "label",
        map_texts(spark, embed_texts, "array<double>", "text").alias("vector"),
    )
    examples = embeddings_df.toArrow().sort_by("doc_id")
    embeddings = (
        examples["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), embedding_dim)
    )
    return QualityModel(
        space, embeddings, examples["label"].to_numpy(), config.neighbours
    )


def build_term_matrix(texts: pa.Array) -> np.ndarray:
    """Build one row per text, holding the square roots of its relative term frequencies within each feature group.

    The groups are words, word shapes (length and case), separator bytes, text length, consecutive word repeats and
    repeated word trigrams. All but the first capture signals of low-quality text that a bag of words misses.
    """
    words, (data, offsets) = find_words(texts), flatten_binary_array(texts)
    word_rows = offsets_to_row_indices(words.offsets)
    hashes = words.hashes()

    def build_features(
        term_rows: np.ndarray, terms: np.ndarray, n_features: int
    ) -> np.ndarray:
        counts = np.bincount(
            term_rows * n_features + terms.astype(np.int64),
            minlength=len(texts) * n_features,
        )
        counts = counts.reshape(len(texts), n_features)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    length_buckets = np.minimum(words.stops - words.starts, _SHAPE_FEATURES // 4) - 1
    shapes = 4 * length_buckets + 2 * is_upper[words.starts] + is_upper[words.stops - 1]
    separator_indices = np.flatnonzero(~words.inside)
    size_buckets = np.minimum(
        np.log2(np.diff(words.offsets) + 1) // 2, _SIZE_FEATURES - 1
    )
    bigram_ends = np.flatnonzero(word_rows[1:] == word_rows[:-1]) + 1
    trigrams = (
        splitmix64(splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
        >> 24
    )
    trigrams = np.sort(
        (word_rows[2:] << 40 | trigrams.astype(np.int64))[
            word_rows[2:] == word_rows[:-2]
        ]
    )
    return np.hstack(
        [
            build_features(word_rows, hashes % _WORD_FEATURES, _WORD_FEATURES),
            build_features(word_rows, shapes, _SHAPE_FEATURES),
            build_features(
                offsets_to_row_indices(np.searchsorted(separator_indices, offsets)),
                data[separator_indices],
                _BYTE_FEATURES,
            ),
            build_features(np.arange(len(texts)), size_buckets, _SIZE_FEATURES)
            * _SIZE_WEIGHT,
            build_features(
                word_rows[bigram_ends],
                hashes[bigram_ends] == hashes[bigram_ends - 1],
                _REPEAT_FEATURES,
            ),
            build_features(
                trigrams >> 40, np.diff(trigrams, prepend=-1) == 0, _REPEAT_FEATURES
            ),
        ]
    )


def _fit_latent_space(sample: DataFrame, dimensions: int) -> LatentSpace:
    gram_df = (
        map_batches(
            sample.select("text"),
            _compute_partial_gram_matrix,
            "term long, products array<double>",
        )
        .groupBy("term")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector("products"))).alias(
                "products"
            )
        )
    )
    gram = np.zeros((TERM_FEATURES + 1, TERM_FEATURES + 1))
    for term, products in gram_df.collect():
        gram[term] = products
    mean = gram[-1, :-1] / max(gram[-1, -1], 1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram[:-1, :-1] - np.outer(gram[-1, :-1], mean)
    )
    return LatentSpace(mean, eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:])


def _compute_partial_gram_matrix(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's Gram matrix. An appended column of ones also yields the term sums and row count."""
    size = TERM_FEATURES + 1
    gram = np.zeros((size, size))
    for batch in batches:
        for row_slice in iter_chunks(batch["text"]):
            term_matrix = np.pad(
                build_term_matrix(batch["text"][row_slice]),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            gram += term_matrix.T @ term_matrix
    yield pa.record_batch(
        {
            "term": np.arange(size),
            "products": to_list_array(gram.ravel(), np.arange(size + 1) * size),
        }
    )
