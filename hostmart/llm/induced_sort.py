"""External-memory suffix array and longest common prefix (LCP) array construction by induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009) using priority queues that store each suffix with its LCP value
(Bingmann, Fischer and Osipov, 2013). Every array that grows with the text is memory-mapped and processed in blocks,
so heap usage is independent of shard size.

A suffix is S-type if it is smaller than the next suffix and L-type otherwise. An LMS (leftmost S-type) suffix, also
called a valley, is an S-type suffix that follows an L-type one. Given the sorted LMS suffixes, one pass induces the
L-type suffixes and a second pass induces the S-type suffixes.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from hostmart.llm.arrays import run_offsets, stable_sort

MAX_LCP_LENGTH = np.iinfo(np.int16).max - 2
_UNROLLED_TUPLES = 2048
SortedSuffixes = tuple[
    np.ndarray, np.ndarray
]  # (suffix positions, LCP of each suffix with its predecessor)


@dataclass(frozen=True)
class DiskArrayAllocator:
    """Allocates arrays backed by anonymous temporary files, freed when no longer referenced or on process exit."""

    folder: str
    block: int = 1 << 15

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=max(length, 1)))[
                :length
            ]

    def concatenate(self, chunks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        with tempfile.TemporaryFile(dir=self.folder) as file:
            for chunk in chunks:
                file.write(chunk.astype(dtype))
            file.flush()
            return (
                np.asarray(np.memmap(file, dtype, "r"))
                if file.tell()
                else np.zeros(0, dtype)
            )

    def blocks(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


def sort_suffixes(
    text: np.ndarray, alphabet: int, limit: int, allocator: DiskArrayAllocator
) -> SortedSuffixes:
    """Return the suffix array and LCP array of `text`, with LCP values capped at `limit`.

    The text must have at least two symbols and end with a unique 0 sentinel.
    """
    level = _RecursionLevel(text, alphabet, allocator)
    reduced_text, n_ranks = level.name_valleys()
    if n_ranks < len(reduced_text):
        sorted_lms = sort_suffixes(reduced_text, n_ranks, limit, allocator)
    else:
        sorted_lms = allocator.zeros(
            len(reduced_text), reduced_text.dtype
        ), allocator.zeros(len(reduced_text), np.int16)
        for block in allocator.blocks(len(reduced_text)):
            sorted_lms[0][reduced_text[block]] = np.arange(block.start, block.stop)
    return level.induce(level.expand(sorted_lms, limit), limit)


class SuffixQueue:
    """A disk-backed monotone priority queue of (suffix, LCP) tuples, ordered by key and FIFO within a key.

    The number of tuples per key is known in advance, so a push writes directly to the tuple's final position.
    `key_fn` maps suffixes to keys. Only even keys are induced.
    """

    def __init__(
        self,
        capacities: np.ndarray,
        key_fn: Callable,
        limit: int,
        index_type: type,
        allocator: DiskArrayAllocator,
    ) -> None:
        self._tails = allocator.zeros(len(capacities) + 1, index_type)
        np.cumsum(capacities, out=self._tails[1:], dtype=index_type)
        self._suffixes = allocator.zeros(self._tails[-1] + 1, index_type)
        self.common = allocator.zeros(self._tails[-1] + 1, np.int16)
        self._suffixes.fill(-1)
        self._head = 0
        self._block = allocator.block
        self._keys_of = key_fn
        self._limit = limit

    def push(
        self, keys: np.ndarray, group_offsets: np.ndarray, suffixes: np.ndarray
    ) -> np.ndarray:
        """Enqueue suffixes grouped by key and return the positions in `common` to write their LCP values to."""
        sizes = group_offsets[1:] - group_offsets[:-1]
        tails = self._tails[keys]
        positions = (tails - group_offsets[:-1]).repeat(sizes) + np.arange(
            len(suffixes)
        )
        self._tails[keys] = tails + sizes
        self._suffixes[positions] = suffixes
        return positions

    def drain(self) -> Iterator[SortedSuffixes]:
        """Pop blocks of tuples in order. Callers must push a block's induced suffixes before requesting the next."""
        while self._suffixes[self._head] >= 0:
            n_ready = (
                self._suffixes[self._head : self._head + self._block] < 0
            ).argmax() or self._block
            n_ready *= self._unroll_runs(n_ready)
            popped = slice(self._head, self._head + n_ready)
            self._head += n_ready
            yield self._suffixes[popped].astype(np.int64), self.common[popped]

    def backwards(self) -> SortedSuffixes:
        """Return all processed tuples in reverse order."""
        return self._suffixes[-2::-1], self.common[:0:-1]

    def _unroll_runs(self, n_ready: int) -> int:
        """Precompute induction rounds for runs of a repeated symbol and return the number of rounds.

        If all ready tuples lie in runs of the same symbol, each round induces the next under the same key. Writing
        these rounds in advance avoids popping a long run one tuple at a time.
        """
        head = self._head
        n_rounds = min(_UNROLLED_TUPLES, self._block) // n_ready
        suffixes = self._suffixes[head : head + n_ready]
        lcp = self.common[head : head + n_ready]
        key = self._keys_of(suffixes[0])
        if (
            n_rounds < 2
            or key & 1
            or key != self._keys_of(suffixes[0] - 1)
            or key != self._keys_of(suffixes[-1])
        ):
            return 1
        steps = np.arange(min(n_rounds, suffixes.min() + 1))[:, None]
        n_rounds = (self._keys_of(suffixes - steps) == key).all(axis=1).argmin() or len(
            steps
        )
        self._suffixes[head : head + n_ready * n_rounds] = (
            suffixes - steps[:n_rounds]
        ).ravel()
        self.common[head : head + n_ready * n_rounds] = np.minimum(
            lcp + steps[:n_rounds], self._limit
        ).ravel()
        return n_rounds


class _RecursionLevel:
    """One SA-IS recursion level. `_kinds` holds each suffix's bucket ID: twice its first symbol, plus 1 if S-type."""

    def __init__(
        self, text: np.ndarray, alphabet: int, allocator: DiskArrayAllocator
    ) -> None:
        self._text, self._disk = text, allocator
        self._index_type = np.int32 if len(text) < 1 << 30 else np.int64
        self._kinds = allocator.zeros(
            len(text), np.int16 if alphabet < 1 << 14 else self._index_type
        )
        self._kind_counts = allocator.zeros(2 * alphabet, self._index_type)
        self._kinds[-1] = 1
        for block in reversed(allocator.blocks(len(text) - 1)):
            symbols = text[block.start : block.stop + 1].astype(np.int64)
            diffs = np.append(
                np.diff(symbols), 1 if self._kinds[block.stop] & 1 else -1
            )
            change_indices = np.flatnonzero(diffs)
            self._kinds[block] = (
                2 * symbols
                + (diffs[change_indices] > 0).repeat(
                    np.diff(change_indices, prepend=-1)
                )
            )[:-1]
        self._count(
            self._kind_counts,
            (self._kinds[block] for block in allocator.blocks(len(text))),
        )
        positions = (
            np.arange(block.start, block.stop) for block in allocator.blocks(len(text))
        )
        self._valleys = allocator.concatenate(
            map(self._only_valleys, positions), self._index_type
        )

    def name_valleys(self) -> tuple[np.ndarray, int]:
        """Return the reduced text (the rank of each LMS substring) and the number of distinct ranks."""
        allocator = self._disk
        lms_positions = self._valleys
        partially_sorted, _ = self.induce(
            (
                (lms_positions[block], None)
                for block in allocator.blocks(len(lms_positions))
            ),
            limit=0,
        )
        # LMS positions are never adjacent, so position // 2 is a unique index.
        lms_index_lookup = allocator.zeros(len(self._text) // 2 + 1, self._index_type)
        for block in allocator.blocks(len(lms_positions)):
            lms_index_lookup[lms_positions[block] >> 1] = np.arange(
                block.start, block.stop
            )
        reduced_text = allocator.zeros(len(lms_positions), self._index_type)
        last_rank = 0
        previous = partially_sorted[0]
        for block in allocator.blocks(len(partially_sorted) - 1):
            if len(
                lms_suffixes := self._only_valleys(
                    partially_sorted[1:][block].astype(np.int64)
                )
            ):
                lms_indices = lms_index_lookup[lms_suffixes >> 1]
                lengths = lms_positions[lms_indices + 1] - lms_suffixes + 1
                lcp = _compute_common_prefix_lengths(
                    self._kinds,
                    np.append(previous, lms_suffixes[:-1]),
                    lms_suffixes,
                    lengths,
                )
                reduced_text[lms_indices] = ranks = last_rank + np.cumsum(lcp < lengths)
                last_rank = int(ranks[-1])
                previous = lms_suffixes[-1]
        return reduced_text, last_rank + 1

    def expand(
        self, reduced_suffixes: SortedSuffixes, limit: int
    ) -> Iterator[SortedSuffixes]:
        """Map the reduced text's suffix and LCP arrays back to LMS positions and LCP values in this level's text."""
        previous = 0
        for block in self._disk.blocks(len(self._valleys)):
            lms_indices = reduced_suffixes[0][block].astype(np.int64)
            reduced_lcp = reduced_suffixes[1][block]
            lms_suffixes = self._valleys[lms_indices].astype(np.int64)
            min_lcp = np.minimum(
                self._valleys[lms_indices + reduced_lcp] - lms_suffixes, limit
            )
            predecessors = np.append(previous, lms_suffixes[:-1])
            previous = lms_suffixes[-1]
            yield lms_suffixes, min_lcp + _compute_common_prefix_lengths(
                self._text,
                predecessors + min_lcp,
                lms_suffixes + min_lcp,
                limit - min_lcp,
            )

    def induce(
        self, lms_blocks: Iterable[SortedSuffixes], limit: int
    ) -> SortedSuffixes:
        """Induce the order of all suffixes from blocks of LMS suffixes. A limit of 0 skips LCP computation."""
        allocator, bucket_ids = self._disk, self._kinds
        capacities = allocator.zeros(len(self._kind_counts), self._index_type)
        capacities[::2] = self._kind_counts[::2]
        self._count(
            capacities,
            (
                bucket_ids[self._valleys[block]]
                for block in allocator.blocks(len(self._valleys))
            ),
        )
        suffixes, lcp = self._sweep(lms_blocks, capacities, limit, downwards=False)

        def select_l_type(block: slice) -> SortedSuffixes:
            indices = np.flatnonzero(~bucket_ids[suffixes[block]] & 1)
            return suffixes[block][indices], lcp[block][indices]

        return self._sweep(
            map(select_l_type, allocator.blocks(len(suffixes))),
            self._kind_counts[::-1],
            limit,
            downwards=True,
        )

    def _sweep(
        self,
        seeds: Iterable[SortedSuffixes],
        capacities: np.ndarray,
        limit: int,
        downwards: bool,
    ) -> SortedSuffixes:
        """Run one induction pass: pop suffixes in order and push the suffix starting one position earlier.

        Position 0 wraps around to the sentinel. Seeds have odd keys, and suffixes induced by this pass have even keys.
        """

        def get_keys(suffixes: np.ndarray) -> np.ndarray:
            return (
                len(capacities) - 1 - self._kinds[suffixes]
                if downwards
                else self._kinds[suffixes]
            )

        queue = SuffixQueue(capacities, get_keys, limit, self._index_type, self._disk)
        lcp_tracker = _LcpTracker(
            self._text,
            self._kinds,
            self._disk.zeros(len(capacities), self._index_type),
            limit,
        )
        for suffixes, lcp in seeds:
            keys, group_offsets, order = _group_by_key(get_keys(suffixes))
            positions = queue.push(keys, group_offsets, suffixes[order])
            if limit:
                queue.common[positions] = lcp[order]
        for suffixes, lcp in queue.drain():
            preceding = suffixes - 1
            preceding[preceding < 0] = len(self._text) - 1
            keys = get_keys(preceding)
            sources = ((keys & 1) == 0).nonzero()[0]
            keys, group_offsets, order = _group_by_key(keys[sources])
            sources = sources[order]
            positions = queue.push(keys, group_offsets, preceding[sources])
            for induced_lcp in (
                lcp_tracker.advance(suffixes, lcp, sources, keys, group_offsets)
                if limit
                else ()
            ):
                queue.common[positions] = induced_lcp
        return queue.backwards()

    def _only_valleys(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes[
            np.flatnonzero(
                (self._kinds[suffixes] & 1) > (self._kinds[suffixes - 1] & 1)
            )
        ]

    def _count(self, counts: np.ndarray, blocks: Iterable[np.ndarray]) -> None:
        for bucket_ids in blocks:
            np.add.at(counts, bucket_ids, self._index_type(1))


class _LcpTracker:
    """Induces LCP values during one induction pass (Fischer, 2011).

    The LCP of two suffixes pushed consecutively to the same key is one more than the LCP of their source suffixes,
    which is the range minimum of the values popped between those sources.
    """

    def __init__(
        self,
        text: np.ndarray,
        bucket_ids: np.ndarray,
        last_source: np.ndarray,
        limit: int,
    ) -> None:
        self._text = text
        self._kinds = bucket_ids
        self._limit = limit
        self._last_source = (
            last_source  # Per key, the index of the last pop that pushed to it
        )
        self._last_at_most = np.zeros(
            limit + 1, np.int64
        )  # Per value, the index of the last pop with LCP <= value
        self._popped, self._previous = 0, -1

    def advance(
        self,
        suffixes: np.ndarray,
        lcp: np.ndarray,
        sources: np.ndarray,
        keys: np.ndarray,
        group_offsets: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Consume popped tuples and yield LCP values for the suffixes induced by `sources`, grouped by key.

        A push may overlap the popped block, so updated values are yielded until writing them back reaches a
        fixed point.
        """
        same_key = self._mend_key_changes(suffixes, lcp)
        range_minima = np.empty(len(sources), np.int16)
        group_starts = group_offsets[:-1]
        prior_minima = self._last_at_most.searchsorted(self._last_source[keys], "right")
        converged = False
        while not converged:
            lcp_snapshot = np.concatenate((lcp, lcp[:1]))
            range_minima[1:] = np.minimum.reduceat(lcp_snapshot, sources + 1)[:-1]
            range_minima[group_starts] = np.minimum(
                prior_minima, np.minimum.accumulate(lcp_snapshot)[sources[group_starts]]
            )
            yield np.minimum(range_minima + 1, self._limit)
            np.copyto(lcp, lcp_snapshot[:-1], where=~same_key)
            converged = np.array_equal(lcp, lcp_snapshot[:-1])
        self._last_source[keys] = self._popped + sources[group_offsets[1:] - 1]
        np.maximum.at(
            self._last_at_most, lcp, np.arange(self._popped, self._popped + len(lcp))
        )
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        self._popped, self._previous = self._popped + len(suffixes), suffixes[-1]

    def _mend_key_changes(self, suffixes: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Correct LCP values at key boundaries in place and return a mask of the non-boundary tuples.

        The first suffix of a key shares at most a run of one repeated symbol with its predecessor.
        """
        with_previous = np.concatenate(([self._previous], suffixes))
        bucket_ids = self._kinds[with_previous]
        bucket_xor = bucket_ids[1:] ^ bucket_ids[:-1]
        lcp *= bucket_xor == 0
        if len(type_boundaries := (bucket_xor == 1).nonzero()[0]):
            limits = np.full(len(type_boundaries), self._limit - 1)
            lcp[type_boundaries] = 1 + _compute_common_prefix_lengths(
                self._text,
                with_previous[type_boundaries] + 1,
                suffixes[type_boundaries] + 1,
                limits,
            )
        return bucket_xor == 0


def _group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their group offsets, and the stable sort indices that form the groups."""
    keys, order = stable_sort(keys)
    group_offsets = run_offsets(keys)
    return keys[group_offsets[:-1]], group_offsets, order


def _compute_common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, capped at that pair's limit."""
    lcp = np.zeros(len(left), np.int64)
    active_pairs = limits.nonzero()[0]
    depth = 0
    while len(
        active_pairs := active_pairs[
            text[depth:][left[active_pairs]] == text[depth:][right[active_pairs]]
        ]
    ):
        depth += 1
        lcp[active_pairs] = depth
        active_pairs = active_pairs[limits[active_pairs] > depth]
    return lcp
