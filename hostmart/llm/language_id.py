"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Teahan, 2000).

Each language has a tree of byte contexts. A byte is encoded in the longest context it was observed in, after escaping
from all longer contexts (method C with symbol exclusion). Counts are frozen after training, so a text has an exact
code length in each language. The language with the shortest code length is predicted.

Counts are never pruned. The trees are stored in a table and broadcast in shards of about `MODEL_NODES` nodes. Each
shard encodes the bytes whose reversed context is in its range, so a text's code length is the sum over all shards.

A byte n-gram is packed into one integer: a leading 1 bit followed by its bytes. Texts are left-padded with a byte that
never occurs in UTF-8.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    explode,
    expr,
    get,
    lit,
    shiftright,
    struct,
    when,
    zip_with,
)

from hostmart.llm.arrays import (
    RaggedArray,
    flatten_binary_array,
    to_list_array,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    to_struct_array,
)
from hostmart.llm.tasks import iter_chunks, map_batches, map_texts, text_digest, utf8
from hostmart.operators.numbering import with_global_row_number
from hostmart.sources.scratch import materialize

UNDETERMINED = "und"
CONTEXT_BYTES = 4
MODEL_NODES = 1 << 21
_MAX_CONTEXT_BYTES = 6
_MAX_BUFFERED_NGRAMS = 1 << 20


class ContextTree:
    """Frozen n-gram counts for one language. The n-grams must be sorted ascending and include all their suffixes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._order = order
        self._strings = ngrams
        self._counts = counts
        child_offsets = run_offsets(ngrams >> 8)
        self._contexts = ngrams[child_offsets[:-1]] >> 8
        self._escapes = np.diff(child_offsets)
        self._totals = row_sums(counts, child_offsets) + self._escapes
        backoff_counts = np.zeros_like(counts)
        for length in range(1, order + 1):
            level_indices = np.flatnonzero(
                self._contexts[offsets_to_row_indices(child_offsets)] >> 8 * length == 1
            )
            backoff_counts[level_indices] = counts[
                np.searchsorted(ngrams, _get_suffix(ngrams[level_indices], length))
            ]
        self._excluded = row_sums(backoff_counts, child_offsets)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding `order` bytes."""
        bits = np.zeros(len(ngrams))
        excluded_counts = np.zeros(len(ngrams), np.int64)
        is_pending = np.ones(len(ngrams), bool)
        for length in range(self._order, -1, -1):
            rows = np.flatnonzero(is_pending)
            suffixes = _get_suffix(ngrams[rows], length + 1)
            context_indices, context_found = _find(self._contexts, suffixes >> 8)
            rows = rows[context_found]
            context_indices = context_indices[context_found]
            node_indices, ngram_found = _find(self._strings, suffixes[context_found])
            weight = np.where(
                ngram_found, self._counts[node_indices], self._escapes[context_indices]
            )
            bits[rows] += np.log2(
                (self._totals[context_indices] - excluded_counts[rows]) / weight
            )
            excluded_counts[rows], is_pending[rows] = (
                self._excluded[context_indices],
                ~ngram_found,
            )
        bits[is_pending] += np.log2(max(256 - self._escapes[0], 1))
        return bits


@dataclass(frozen=True)
class _ModelShard:
    """One context tree per language, sorted by language name, covering reversed contexts in [start, stop)."""

    order: int
    trees: dict[str, ContextTree]
    start: int
    stop: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        ngrams, offsets = _strings(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        inverse_indices = encoded.indices.to_numpy().astype(np.int64)
        reversed_contexts = np.zeros_like(unique_ngrams)
        for lag in range(1, self.order + 1):
            reversed_contexts = reversed_contexts << 8 | unique_ngrams >> 8 * lag & 0xFF
        in_shard = (self.start <= reversed_contexts) & (reversed_contexts < self.stop)
        bits, columns = np.zeros(len(unique_ngrams)), []
        for tree in self.trees.values():
            bits[in_shard] = tree.code_lengths(unique_ngrams[in_shard])
            columns.append(row_sums(bits[inverse_indices], offsets, np.float64))
        return np.stack(columns, axis=1)

    def listed_lengths(self, texts: pa.Array) -> pa.Array:
        return to_list_array(
            self.code_lengths(texts).ravel(),
            np.arange(len(texts) + 1) * len(self.trees),
        )

    def best(self, texts: pa.Array) -> pa.Array:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        return to_struct_array(
            lang_pred=pa.array(list(self.trees)).take(bits.argmin(axis=1)),
            score=posterior,
            bits=min_bits,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model: the materialized nodes (lang, string, count) of all trees and the reversed-context shard bounds."""

    order: int
    languages: list[str]
    nodes: DataFrame
    bounds: list[int]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        return sum(shard.code_lengths(texts) for shard in self._parts())

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, lang_pred, score (posterior under a uniform prior) and bits (code length) for each row.

        Null texts and texts without letters get `und`, score 0 and null bits, as do all texts if the model has no
        languages. Full texts are scored, and ties go to the language that sorts first. Duplicate rows and null IDs
        are preserved, other columns are ignored, and empty input gives empty output.
        """
        schema = "struct<lang_pred: string, score: double, bits: double>"
        prediction = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(schema)
        has_letter = col("text").rlike(r"\p{L}")
        if len(self.bounds) > 2:
            keyed_documents = documents.select(
                "doc_id",
                text_digest("text").alias("digest"),
                has_letter.alias("has_letter"),
            )
            documents = keyed_documents.join(self._best_over_parts(documents), "digest")
            prediction = when(col("has_letter"), col("best").cast(schema)).otherwise(
                prediction
            )
        elif self.languages:
            best_match = map_texts(
                documents.sparkSession, next(self._parts()).best, schema, "text"
            )
            prediction = when(has_letter, best_match).otherwise(prediction)
        return documents.select("doc_id", prediction.alias("prediction")).select(
            "doc_id", "prediction.*"
        )

    def _parts(self) -> Iterator[_ModelShard]:
        """Yield model shards. A short context is replicated to each shard with a longer one that can escape to it."""
        min_context = _reversed_context(self.order, 0)
        max_context = _reversed_context(self.order, 0xFF)
        for start, stop in pairwise(self.bounds):
            shard_nodes = (
                self.nodes.filter((min_context < stop) & (max_context >= start))
                .toArrow()
                .sort_by("string")
            )
            trees = {}
            for language in self.languages:
                language_nodes = shard_nodes.filter(
                    pc.equal(shard_nodes["lang"], language)
                )
                trees[language] = ContextTree(
                    language_nodes["string"].to_numpy(),
                    language_nodes["count"].to_numpy(),
                    self.order,
                )
            yield _ModelShard(self.order, trees, start, stop)

    def _best_over_parts(self, documents: DataFrame) -> DataFrame:
        """Return the digest and `best` prediction for each distinct text, summing code lengths one shard per pass."""
        totals = None
        for shard in self._parts():
            bits = map_texts(
                documents.sparkSession, shard.listed_lengths, "array<double>", "text"
            )
            scored_texts = documents.select(
                text_digest("text").alias("digest"), bits.alias("bits")
            ).dropDuplicates(["digest"])
            if totals is not None:
                scored_texts = scored_texts.join(
                    totals.withColumnRenamed("bits", "earlier"), "digest"
                )
                scored_texts = scored_texts.select(
                    "digest",
                    zip_with("earlier", "bits", lambda a, b: a + b).alias("bits"),
                )
            totals = materialize(scored_texts)
        min_bits = col("least")
        language = get(
            lit(self.languages), (array_position("bits", min_bits) - 1).cast("int")
        )
        posterior = 1 / aggregate(
            "bits", lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
        )
        best_match = struct(language, posterior, min_bits).alias("best")
        return totals.withColumn("least", array_min("bits")).select(
            "digest", best_match
        )


def fit_language_model(
    documents: DataFrame, order: int = CONTEXT_BYTES, max_nodes: int = MODEL_NODES
) -> LanguageModel:
    """Fit a PPM model by counting the byte n-grams of all rows with a non-null `lang`.

    `max_nodes` controls how much of the model is broadcast at once and does not affect results. A larger model
    requires one pass over the documents per shard.
    """
    if not 0 <= order <= _MAX_CONTEXT_BYTES:
        raise ValueError(f"the order must be from 0 to {_MAX_CONTEXT_BYTES}")
    texts = documents.filter(col("lang").isNotNull()).select(
        "lang", utf8("text").alias("text")
    )
    max_order_counts = map_batches(
        texts, partial(_count_ngrams, order), "lang string, string long, count long"
    )
    suffixes = [
        expr(f"string & {(1 << 8 * length) - 1}L | {1 << 8 * length}L")
        for length in range(1, order + 2)
    ]
    nodes = materialize(
        max_order_counts.groupBy("lang", "string")
        .agg(F.sum("count").alias("count"))
        .withColumn("string", explode(array(*suffixes)))
        .groupBy("lang", "string")
        .agg(F.sum("count").alias("count"))
    )
    node_counts = dict(nodes.groupBy("lang").count().collect())
    split_points = (
        _compute_shard_boundaries(nodes, order, max_nodes)[1:]
        if sum(node_counts.values()) > max_nodes
        else []
    )
    return LanguageModel(
        order, sorted(node_counts), nodes, [0, *split_points, 1 << 8 * order]
    )


def _compute_shard_boundaries(
    nodes: DataFrame, order: int, max_nodes: int
) -> list[int]:
    node_counts = nodes.groupBy(_reversed_context(order, 0).alias("context")).count()
    numbered_contexts = with_global_row_number(
        node_counts, ["context"], "position", "count"
    )
    shard_starts = numbered_contexts.groupBy(
        expr(f"(position - 1) div {max_nodes}")
    ).agg(F.min("context").alias("start"))
    return sorted(row.start for row in shard_starts.collect())


def _reversed_context(order: int, pad_byte: int) -> Column:
    """Return a node's context in reverse byte order, padded to `order` bytes with `pad_byte`."""
    context = lit(0).cast("long")
    for lag in range(1, order + 1):
        prefix = shiftright("string", 8 * lag)
        context = context * 256 + when(prefix > 1, prefix % 256).otherwise(pad_byte)
    return context


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a task, flushing when the buffer exceeds its limit or the input ends."""
    buffer: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            language, (ngrams, counts) = buffer.popitem()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "string": ngrams,
                    "count": counts,
                }
            )

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            partial_counts = [buffer[language]] if language in buffer else []
            partial_counts += (
                np.unique(_strings(texts[rows], order)[0], return_counts=True)
                for rows in iter_chunks(texts)
            )
            ngrams, counts = map(np.concatenate, zip(*partial_counts))
            ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
            buffer[language] = ngrams, np.bincount(inverse_indices, counts).astype(
                np.int64
            )
        if sum(len(ngrams) for ngrams, _ in buffer.values()) > _MAX_BUFFERED_NGRAMS:
            yield from flush()
    yield from flush()


def _strings(texts: pa.Array, order: int) -> RaggedArray:
    """Return one packed n-gram per byte, consisting of that byte and the preceding `order` bytes."""
    data, offsets = flatten_binary_array(texts)
    byte_windows = np.ndarray(len(data), ">i8", np.pad(data, (7, 1)), strides=1)
    ngrams = byte_windows.astype(np.int64)
    for position in range(order):
        ngrams[offsets[:-1][np.diff(offsets) > position] + position] |= -1 << 8 * (
            position + 1
        )
    return _get_suffix(ngrams, order + 1), offsets


def _get_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    marker_bit = 1 << 8 * length
    return ngrams & marker_bit - 1 | marker_bit


def _find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == targets
