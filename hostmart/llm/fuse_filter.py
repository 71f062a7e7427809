"""Binary fuse filters (Graf and Lemire, 2022): static set membership in about 9 bits per key, no false negatives."""

import itertools
import math
from dataclasses import dataclass

import numpy as np

from hostmart.llm.arrays import splitmix64

_CELLS_PER_KEY = 3
_MAX_SEGMENT_BITS = 18


@dataclass(frozen=True)
class FuseFilter:
    """A filter in which each member maps to three cells in consecutive segments that XOR to its fingerprint."""

    seed: int
    segment_length: int
    cells: np.ndarray

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test 64-bit keys for membership, with no false negatives and a false positive rate of 1/256."""
        cell_indices, fingerprints = self.locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices]) == fingerprints

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' cell indices, with shape (3, len(keys)), and their fingerprints."""
        first_hash = splitmix64(keys.astype(np.uint64) + self.seed)
        second_hash = splitmix64(first_hash)
        steps = np.arange(_CELLS_PER_KEY, dtype=np.uint64)[:, None]
        segment = (first_hash >> 8) % (
            len(self.cells) // self.segment_length - _CELLS_PER_KEY + 1
        )
        offsets = second_hash >> steps * _MAX_SEGMENT_BITS & self.segment_length - 1
        return ((segment + steps) * self.segment_length + offsets).astype(
            np.int64
        ), first_hash.astype(np.uint8)


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter from 64-bit keys, which may contain duplicates. Sizing follows the formulas in the paper."""
    keys = np.unique(keys)
    size = max(len(keys), 2)
    segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), _MAX_SEGMENT_BITS)
    capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
    n_segments = max(_CELLS_PER_KEY, math.ceil(capacity / segment_length))
    for seed in itertools.count():
        fuse = FuseFilter(
            seed, segment_length, np.zeros(n_segments * segment_length, np.uint8)
        )
        cell_indices, fingerprints = fuse.locate(keys)
        layers = _peel(cell_indices, len(fuse.cells))
        if sum(len(members) for members, _ in layers) == len(keys):
            for members, singletons in reversed(layers):
                fuse.cells[singletons] = fingerprints[members] ^ np.bitwise_xor.reduce(
                    fuse.cells[cell_indices[:, members]]
                )
            return fuse


def _peel(
    cell_indices: np.ndarray, n_cells: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Peel keys into layers, assigning each key a cell that no other key in the same or a later layer uses."""
    degrees = np.bincount(cell_indices.ravel(), minlength=n_cells)
    key_index_sums = np.zeros(n_cells, np.int64)
    np.add.at(
        key_index_sums,
        cell_indices.ravel(),
        np.tile(np.arange(cell_indices.shape[1]), _CELLS_PER_KEY),
    )
    layers = []
    singletons = np.flatnonzero(degrees == 1)
    while len(singletons):
        members, first_indices = np.unique(
            key_index_sums[singletons], return_index=True
        )
        layers.append((members, singletons[first_indices]))
        affected_cells = cell_indices[:, members].ravel()
        np.subtract.at(degrees, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, np.tile(members, _CELLS_PER_KEY))
        singletons = affected_cells[degrees[affected_cells] == 1]
    return layers
