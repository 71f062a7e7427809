"""Word shingling, MinHash signatures, and task-local pruning and verification of candidate pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hostmart.llm.arrays import (
    RaggedArray,
    to_binary_array,
    lengths_to_offsets,
    expand_ranges,
    row_sums,
    splitmix64,
)
from hostmart.llm.words import find_words

VALUE_TYPE = np.dtype("<u2")
_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, LSH and pruning parameters for near-duplicate detection.

    With the defaults, banding and pruning have a combined false negative rate below 1 in 100,000 for pairs exactly
    at the threshold, and a much lower rate for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    values_per_step: int = 32
    tolerance: float = 1e-6

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def fewest_matches(self, n_compared: int) -> int:
        """Return the minimum matches out of `n_compared` for which P(similarity >= threshold) is at least `tolerance`.

        Under a uniform prior, m matches give a Beta(m + 1, n_compared - m + 1) posterior. Its tail above the threshold
        equals the probability of at most m successes in n_compared + 1 trials with success probability `threshold`.
        """
        trials, p = n_compared + 1, self.threshold
        posteriors = accumulate(
            math.comb(trials, m) * p**m * (1 - p) ** (trials - m) for m in range(trials)
        )
        return next(
            (
                m
                for m, posterior in enumerate(posteriors)
                if posterior >= self.tolerance
            ),
            n_compared,
        )


def compute_signatures(config: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature, keeping 16 bits per value. Texts without words get an empty signature."""
    words = find_words(texts)
    shingles, offsets = _build_shingles(
        words.hashes(), words.offsets, config.shingle_words
    )
    hashes = (
        splitmix64(shingles @ generate_odd_multipliers(config.shingle_words)).astype(
            np.uint32
        )
        | 1
    )
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]
    multipliers = generate_odd_multipliers(config.values).astype(np.uint32)
    min_hashes = np.stack(
        [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    sizes = has_words * config.values * VALUE_TYPE.itemsize
    return to_binary_array(
        (min_hashes >> 1).astype(VALUE_TYPE).ravel().view(np.uint8),
        lengths_to_offsets(sizes),
    )


def prune_candidate_pairs(
    config: SimilarityConfig,
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return a mask of the signature pairs that pass Bayesian pruning (Satuluri and Parthasarathy, 2012).

    Signatures are compared incrementally, and a pair is dropped as soon as it has too few matches.
    """
    step_size = config.values_per_step
    steps = [
        (
            signatures[:, start : start + step_size].copy(),
            config.fewest_matches(min(start + step_size, config.values)),
        )
        for start in range(0, config.values, step_size)
    ]
    keep_mask = np.zeros(len(left), bool)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        active_pairs = np.arange(start, min(start + _PAIR_BATCH_SIZE, len(left)))
        matches = 0
        for chunk, min_matches in steps:
            matches = matches + (
                chunk.take(left[active_pairs], axis=0)
                == chunk.take(right[active_pairs], axis=0)
            ).sum(axis=1)
            active_pairs = active_pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        keep_mask[active_pairs] = True
    return keep_mask


def verify_candidate_pairs(
    config: SimilarityConfig, texts: pa.Array, candidates: np.ndarray
) -> np.ndarray:
    """Filter a candidate matrix to pairs whose exact Jaccard similarity meets the threshold, without using hashes."""
    shingle_sets = _build_shingle_sets(texts, config.shingle_words)
    sizes = np.array(list(map(len, shingle_sets)))
    doc_freqs = np.bincount(np.concatenate(shingle_sets))
    # XOR with the majority shingles preserves pairwise symmetric differences and reduces near-duplicates to small deltas.
    majority_shingles = np.flatnonzero(2 * doc_freqs > len(shingle_sets))
    deltas = [
        np.setxor1d(shingles, majority_shingles, assume_unique=True)
        for shingles in shingle_sets
    ]
    flat_deltas = np.concatenate(deltas)
    delta_sizes = np.array(list(map(len, deltas)))
    offsets = lengths_to_offsets(delta_sizes)
    threshold = Fraction(config.threshold).limit_denominator()
    is_similar = np.zeros_like(candidates)
    in_delta = np.zeros(len(doc_freqs), bool)
    for row in np.flatnonzero(candidates.any(axis=1)):
        candidate_rows = np.flatnonzero(candidates[row])
        in_delta[deltas[row]] = True
        overlap = row_sums(
            in_delta[
                flat_deltas[
                    expand_ranges(offsets[candidate_rows], delta_sizes[candidate_rows])
                ]
            ],
            lengths_to_offsets(delta_sizes[candidate_rows]),
        )
        in_delta[deltas[row]] = False
        diff_sizes = delta_sizes[row] + delta_sizes[candidate_rows] - 2 * overlap
        total_sizes = sizes[row] + sizes[candidate_rows]
        is_similar[row, candidate_rows] = (
            total_sizes - diff_sizes
        ) * threshold.denominator >= (total_sizes + diff_sizes) * threshold.numerator
    return is_similar


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd 64-bit integers."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15) | 1


def _build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    words = find_words(texts)
    shingles, offsets = _build_shingles(words.codes + 1, words.offsets, shingle_size)
    packed_shingles = to_binary_array(
        shingles.ravel().view(np.uint8),
        np.arange(len(shingles) + 1) * shingle_size * shingles.itemsize,
    )
    return list(
        map(
            np.unique,
            np.split(
                packed_shingles.dictionary_encode().indices.to_numpy(), offsets[1:-1]
            ),
        )
    )


def _build_shingles(
    words: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> RaggedArray:
    """Return one row per window of `shingle_size` words. Shorter texts with any words yield one zero-padded row."""
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    padded = np.insert(words, np.repeat(offsets[1:], shingle_size), 0)
    return sliding_window_view(padded, shingle_size)[
        expand_ranges(lengths_to_offsets(n_words + shingle_size)[:-1], n_shingles)
    ], lengths_to_offsets(n_shingles)
