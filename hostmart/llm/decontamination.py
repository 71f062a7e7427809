"""Detect and remove benchmark contamination in training documents.

The words of all benchmark items are indexed in a suffix automaton, which is broadcast so that documents can be scanned
without a shuffle. A benchmark larger than `AUTOMATON_BYTES` is split across several automata. Each takes a separate
pass over the documents and merges its matches with those of the previous pass.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    col,
    expr,
    greatest,
    lit,
    struct,
    to_json,
    when,
)

from hostmart.llm.arrays import (
    as_list,
    flatten_binary_array,
    to_list_array,
    expand_ranges,
    row_sums,
    to_struct_array,
    find_true_runs,
)
from hostmart.llm.automaton import SuffixAutomaton
from hostmart.llm.spans import SPANS_TYPE, cut_out, parse_spans
from hostmart.llm.tasks import map_texts, utf8
from hostmart.llm.words import Words, find_words
from hostmart.operators.numbering import with_global_row_number
from hostmart.sources.scratch import materialize

WINDOW_WORDS = 13
COVERAGE_LIMIT = Fraction(1, 20)
AUTOMATON_BYTES = 4 << 20
_MATCH_SCHEMA = f"n_words long, n_hit long, longest_match long, items array<string>, spans {SPANS_TYPE}, rest binary"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage_limit: Fraction = COVERAGE_LIMIT,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Match every row of `documents` against the items (item_id, text) of `benchmark`.

    A word is a hit if it is part of a match of at least `window` words, or of a full match of a shorter item.

    Returns one row per input row, with these columns:
        document: The input row, nested in a struct to avoid column name collisions.
        n_words: The number of words in the text.
        n_hit: The number of hits.
        longest_match: The length of the longest match, in words.
        items: The distinct ids of the matched items, as sorted strings.
        spans: The byte range of each run of hits.
        rest: The text with the spans removed, or null if there are none.
        contaminated: Whether there are hits and they make up at least `coverage_limit` of the words.

    Null and empty texts have no words in either input, and long texts are not truncated. Items with a null id produce
    hits but are not listed. Duplicate rows and rows with a null doc_id are preserved. An empty benchmark matches
    nothing.
    """
    spark = documents.sparkSession
    matches = documents.select(
        struct("*").alias("document"),
        lit(0).alias("longest_match"),
        array().cast("array<string>").alias("items"),
        lit(None).cast(SPANS_TYPE).alias("spans"),
    )
    for chunk_index, items in enumerate(_split_benchmark(benchmark, automaton_bytes)):
        scan = map_texts(
            spark,
            _BenchmarkIndex(items, window).scan,
            _MATCH_SCHEMA,
            "document.text",
            to_json("spans"),
        )
        matches = (materialize(matches) if chunk_index else matches).withColumn(
            "new", scan
        )
        matches = matches.select(
            "document",
            "new.n_words",
            "new.n_hit",
            greatest("longest_match", "new.longest_match").alias("longest_match"),
            array_sort(array_union("items", "new.items")).alias("items"),
            "new.spans",
            col("new.rest").cast("string").alias("rest"),
        )
    meets_threshold = (
        col("n_hit") * coverage_limit.denominator
        >= col("n_words") * coverage_limit.numerator
    )
    return matches.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage_limit: Fraction = COVERAGE_LIMIT,
    length_column: str | None = None,
) -> DataFrame:
    """Drop contaminated rows and remove matched spans from the rest. Rows without hits are unchanged.

    If `documents` has `length_column`, it is updated with the new character count of each modified text.
    """
    retained = find_contamination(documents, benchmark, window, coverage_limit).filter(
        "NOT contaminated"
    )
    cleaned = col("document").withField("text", col("rest"))
    if length_column in documents.columns:
        cleaned = cleaned.withField(
            length_column,
            F.length("rest").cast(documents.schema[length_column].dataType),
        )
    document = when(col("n_hit") > 0, cleaned).otherwise(col("document"))
    return retained.select(document.alias("document")).select("document.*")


def _split_benchmark(benchmark: DataFrame, chunk_bytes: int) -> Iterator[list[Row]]:
    """Yield the distinct items in chunks that exceed `chunk_bytes` by at most one item. Yields at least one chunk."""
    items = benchmark.select(
        col("item_id").cast("string"), utf8("text").alias("text")
    ).distinct()
    indexed = with_global_row_number(
        items.withColumn("size", F.length("text") + 1),
        ["item_id", "text"],
        "position",
        "size",
    )
    chunks = materialize(
        indexed.withColumn("portion", expr(f"position div {chunk_bytes}"))
    )
    for chunk_id in sorted(
        row.portion for row in chunks.select("portion").distinct().collect()
    ) or [0]:
        yield chunks.filter(col("portion") == chunk_id).select(
            "item_id", "text"
        ).collect()


class _BenchmarkIndex:
    """A suffix automaton over benchmark items, with an inverted index from n-grams (state and length) to items."""

    def __init__(self, items: Sequence[Row], window: int) -> None:
        words = find_words(pa.array([item.text for item in items], pa.binary()))
        sequences = (
            codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])
        )
        self._ids = pa.array([item.item_id for item in items], pa.string())
        self._vocabulary = words.vocabulary
        self._automaton = SuffixAutomaton(sequences, len(words.vocabulary))
        self._windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        states, _ = self._automaton.match(words.codes, words.offsets)
        n_words = np.diff(words.offsets)
        for length in set(np.minimum(n_words, window).tolist()) - {0}:
            item_indices = np.flatnonzero(np.minimum(n_words, window) == length)
            n_windows = n_words[item_indices] - length + 1
            ends = expand_ranges(words.offsets[item_indices] + length - 1, n_windows)
            pairs = [
                self._automaton.suffix_states(states[ends], length),
                np.repeat(item_indices, n_windows),
            ]
            self._windows[length] = tuple(np.unique(pairs, axis=1).copy())

    def scan(self, texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        words = find_words(texts)
        text_starts = flatten_binary_array(texts)[1]
        symbols = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        states, lengths = self._automaton.match(symbols, words.offsets)
        hit_mask = _mask_words_in_spans(words, text_starts, previous_spans)
        matches = [np.zeros((2, 0), np.int64)]
        for length, (window_states, item_indices) in self._windows.items():
            ends = np.flatnonzero(lengths >= length)
            suffix_states = self._automaton.suffix_states(states[ends], length)
            is_window = np.isin(suffix_states, window_states)
            ends = ends[is_window]
            suffix_states = suffix_states[is_window]
            for shift in range(length):
                hit_mask[ends - shift] = True
            rows, hit_states = np.unique(
                [np.searchsorted(words.offsets, ends, "right") - 1, suffix_states],
                axis=1,
            )
            lo = np.searchsorted(window_states, hit_states)
            hi = np.searchsorted(window_states, hit_states, "right")
            matches.append(
                np.stack(
                    [np.repeat(rows, hi - lo), item_indices[expand_ranges(lo, hi - lo)]]
                )
            )
        rows, items = np.unique(np.concatenate(matches, axis=1), axis=1)
        item_ids = self._ids.take(items)
        rows = rows[item_ids.is_valid().to_numpy(zero_copy_only=False)]
        n_words = np.diff(words.offsets)
        spans = _hits_to_byte_spans(words, text_starts, hit_mask)
        cleaned_texts = (
            (
                cut_out(texts[row].as_py(), map(dict.values, row_spans))
                if row_spans
                else None
            )
            for row, row_spans in enumerate(spans.to_pylist())
        )
        return to_struct_array(
            n_words=n_words,
            n_hit=row_sums(hit_mask, words.offsets),
            longest_match=np.maximum.reduceat(np.append(lengths, 0), words.offsets[:-1])
            * (n_words > 0),
            items=to_list_array(
                item_ids.drop_null(), np.searchsorted(rows, np.arange(len(texts) + 1))
            ),
            spans=spans,
            rest=pa.array(cleaned_texts, pa.binary()),
        )


def _mask_words_in_spans(
    words: Words, text_starts: np.ndarray, spans: pa.Array
) -> np.ndarray:
    mask = np.zeros(len(words.codes), bool)
    for text_start, spans_json in zip(text_starts, as_list(spans)):
        for span in parse_spans(spans_json):
            mask[slice(*np.searchsorted(words.starts, text_start + np.array(span)))] = (
                True
            )
    return mask


def _hits_to_byte_spans(
    words: Words, text_starts: np.ndarray, hit_mask: np.ndarray
) -> pa.Array:
    run_starts, run_stops = find_true_runs(hit_mask, words.offsets)
    base = text_starts[np.searchsorted(words.offsets, run_starts, "right") - 1]
    spans = to_struct_array(
        start=words.starts[run_starts] - base, stop=words.stops[run_stops - 1] - base
    )
    return to_list_array(spans, np.searchsorted(run_starts, words.offsets))
