"""Re-Pair grammar compression (Larsson and Moffat, 1999) for one shard of token ids.

Each pass counts adjacent pairs and replaces, in one batch, every occurrence whose pair is more frequent than the two
pairs it overlaps. Passes repeat until no frequent pairs remain.
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

from hostmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    stable_sort,
)

MIN_USES = 4  # a rule is stored as three numbers, so fewer uses save no space
_HEADER_FORMAT = "<4sI"  # magic bytes, number of terminals
_SECTION_FORMAT = "<IB"  # number of values, bit width
_MAGIC_BYTES = b"RPG1"


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below `terminals` are token ids; `terminals + i` expands to `left[i]`, `right[i]`."""

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray  # expanded length of each rule, in tokens
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in [start, stop), using the stored lengths to skip rules outside that range."""
        sizes = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(sizes[self.sequence])
        if not 0 <= start <= stop <= offsets[-1]:
            raise IndexError(f"[{start}, {stop}) is not within {offsets[-1]} ids")
        lo = np.searchsorted(offsets, start, "right") - 1
        hi = np.searchsorted(offsets, stop)
        symbols = self.sequence[lo:hi]
        positions = offsets[lo:hi] - start
        token_ids = np.empty(stop - start, "<u4")
        while len(symbols) and len(token_ids):
            # A nonterminal is overwritten in a later iteration, once its first token id within the range is known.
            token_ids[np.maximum(positions, 0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            rules = symbols[nonterminal_indices] - self.terminals
            positions = positions[nonterminal_indices]
            left, right = self.left[rules], self.right[rules]
            right_starts = positions + sizes[left]
            left_needed = right_starts > 0
            right_needed = right_starts < len(token_ids)
            symbols = np.concatenate([left[left_needed], right[right_needed]])
            positions = np.concatenate(
                [positions[left_needed], right_starts[right_needed]]
            )
        return token_ids

    def to_bytes(self) -> bytes:
        """Serialise as a header followed by the four arrays, each bit-packed to the width of its largest value."""
        sections = map(_pack_bits, (self.left, self.right, self.lengths, self.sequence))
        return struct.pack(_HEADER_FORMAT, _MAGIC_BYTES, self.terminals) + b"".join(
            sections
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        magic, terminals = struct.unpack_from(_HEADER_FORMAT, data)
        if magic != _MAGIC_BYTES:
            raise ValueError("not a stored grammar")
        sections = []
        offset = struct.calcsize(_HEADER_FORMAT)
        while offset < len(data):
            values, offset = _unpack_bits(data, offset)
            sections.append(values)
        return cls(terminals, *sections)


def compress(token_ids: np.ndarray, min_uses: int = MIN_USES) -> Grammar:
    """Compress `token_ids` into a grammar in which each rule replaces at least `min_uses` occurrences of a pair."""
    sequence = token_ids.astype(np.int32)
    terminals = int(sequence.max(initial=0)) + 1
    sizes = np.ones(terminals, np.int64)
    left_symbols = [sequence[:0]]
    right_symbols = [sequence[:0]]
    # An infrequent pair never becomes frequent, so only recount positions that were frequent or have changed.
    needs_recount = np.ones(len(sequence), bool)
    while len(positions := np.flatnonzero(needs_recount[:-1])):
        positions, pair_ids, counts = _find_frequent_pairs(
            sequence, positions, len(sizes), min_uses
        )
        is_selected = _resolve_overlapping_pairs(
            positions, pair_ids, counts, len(sequence)
        )
        needs_recount = np.zeros(len(sequence), bool)
        needs_recount[positions] = ~is_selected
        is_selected &= (np.bincount(pair_ids, is_selected) >= min_uses)[pair_ids]
        selected_indices = np.flatnonzero(is_selected)
        positions = positions[selected_indices]
        rule_offsets = run_offsets(pair_ids[selected_indices])
        left_symbols.append(sequence[positions[rule_offsets[:-1]]])
        right_symbols.append(sequence[positions[rule_offsets[:-1]] + 1])
        sequence[positions], sequence[positions + 1] = (
            len(sizes) + offsets_to_row_indices(rule_offsets),
            -1,
        )
        sizes = np.concatenate(
            [sizes, sizes[left_symbols[-1]] + sizes[right_symbols[-1]]]
        )
        needs_recount[positions] = needs_recount[positions - 1] = True
        keep_mask = sequence >= 0
        sequence = sequence[keep_mask]
        needs_recount = needs_recount[keep_mask]
    return Grammar(
        terminals,
        np.concatenate(left_symbols),
        np.concatenate(right_symbols),
        sizes[terminals:],
        sequence,
    )


def _find_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of frequent pairs (grouped by pair), the pair id at each position and each pair's count."""
    keys, order = stable_sort(
        sequence[positions].astype(np.int64) * n_symbols + sequence[1:][positions]
    )
    counts = np.diff(run_offsets(keys))
    frequent = counts >= min_uses
    return (
        positions[order[np.repeat(frequent, counts)]],
        offsets_to_row_indices(lengths_to_offsets(counts[frequent])),
        counts[frequent],
    )


def _resolve_overlapping_pairs(
    positions: np.ndarray, pair_ids: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the pair occurrences that outrank both overlapping neighbours by count.

    Ties are broken by a hash of the pair id. Within a run of one symbol, the pairs at odd positions are selected.
    """
    pair_ranks = np.empty(len(counts), np.int32)
    pair_ranks[
        np.argsort(counts << 32 | np.arange(len(counts)) * 0x9E3779B1 & 0xFFFFFFFF)
    ] = np.arange(1, len(counts) + 1)
    ranks = np.zeros(length + 2, np.int32)
    ranks[1:][positions] = pair_ranks[pair_ids] << 1 | positions.astype(np.int32) & 1
    return ((ranks[1:-1] > ranks[:-2]) & (ranks[1:-1] > ranks[2:]))[positions]


def _pack_bits(values: np.ndarray) -> bytes:
    width = int(values.max(initial=1)).bit_length()
    bits = np.unpackbits(
        values.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return (
        struct.pack(_SECTION_FORMAT, len(values), width)
        + np.packbits(bits[:, :width], bitorder="little").tobytes()
    )


def _unpack_bits(data: bytes, offset: int) -> tuple[np.ndarray, int]:
    count, width = struct.unpack_from(_SECTION_FORMAT, data, offset)
    offset += struct.calcsize(_SECTION_FORMAT)
    packed = np.frombuffer(data, np.uint8, (count * width + 7) // 8, offset)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(
        packed, count=count * width, bitorder="little"
    ).reshape(count, width)
    return np.packbits(bits, bitorder="little").view("<u4").astype(
        np.int64
    ), offset + len(packed)
