"""Minimizers (Schleimer et al., 2003; Roberts et al., 2004): identical text windows produce identical anchors."""

import numpy as np
import pyarrow as pa

from hostmart.llm.arrays import (
    flatten_binary_array,
    to_list_array,
    run_offsets,
    to_struct_array,
)

RUNS_TYPE = "array<struct<anchor: long, start: int, windows: int, occurrences: int>>"
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = (1 << 32) - 1
_WINDOW_BATCH_SIZE = 1 << 15


def anchor_runs(window: int, anchor_bytes: int, texts: pa.Array) -> pa.Array:
    """Run-length encode each text's sliding windows by anchor. Texts must be at least `window` bytes long.

    A window's anchor is the minimum hash over its substrings of length `anchor_bytes`. `occurrences` counts the
    distinct anchor positions selected in a run, so that repeats within a single run can also be detected.
    """
    data, offsets = flatten_binary_array(texts)
    change_points, minimizer_hashes = _select_minimizers(data, window, anchor_bytes)
    window_stops = offsets[1:] - window + 1
    boundaries = np.union1d(change_points, np.concatenate([offsets[:-1], window_stops]))
    row_indices = np.searchsorted(offsets, boundaries, "right") - 1
    valid_indices = np.flatnonzero(boundaries < window_stops[row_indices])
    starts = boundaries[valid_indices]
    stops = boundaries[valid_indices + 1]
    row_indices = row_indices[valid_indices]
    anchors = minimizer_hashes[np.searchsorted(change_points, starts, "right") - 1]
    run_boundaries = np.union1d(run_offsets(anchors), run_offsets(row_indices))
    first = run_boundaries[:-1]
    last = run_boundaries[1:] - 1
    runs = to_struct_array(
        anchor=anchors[first].view(np.int64),
        start=(starts[first] - offsets[row_indices[first]]).astype(np.int32),
        windows=(stops[last] - starts[first]).astype(np.int32),
        occurrences=np.diff(run_boundaries).astype(np.int32),
    )
    return to_list_array(
        runs, np.searchsorted(row_indices[first], np.arange(len(texts) + 1))
    )


def _select_minimizers(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the minimizer position changes, and the minimizer hash at each.

    Ties are broken by the leftmost position.
    """
    batch_bytes = _WINDOW_BATCH_SIZE + window - 1
    num_candidates = window - anchor_bytes + 1
    powers, inverses = (
        np.cumprod(np.full(batch_bytes, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    batch_results = []
    for start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        batch = data[start : start + batch_bytes]
        sums = np.cumulative_sum(batch * powers[: len(batch)], include_initial=True)
        hashes = (
            (sums[anchor_bytes:] - sums[:-anchor_bytes])
            * inverses[: len(sums) - anchor_bytes]
            * _HASH_BASE
        )
        minima = hashes >> 32 << 32 | np.arange(
            start, start + len(hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, num_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        change_points = run_offsets(minima)[:-1]
        positions = (minima[change_points] & _POSITION_MASK).astype(np.int64)
        batch_results.append(
            (start + change_points, positions, hashes[positions - start])
        )
    change_points, positions, hashes = map(np.concatenate, zip(*batch_results))
    run_starts = run_offsets(positions)[:-1]
    return change_points[run_starts], hashes[run_starts]
