"""Word splitting for corpus operators. A word is a run of digits, letters and non-ASCII characters, A-Z lowercased."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from hostmart.llm.arrays import (
    as_list,
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    find_true_runs,
)

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_CASE_FOLD_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0 for byte in range(0x100)
).lower()


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a chunk of texts, in order of occurrence."""

    vocabulary: pa.Array  # Distinct words
    codes: np.ndarray  # Vocabulary index of each word
    starts: np.ndarray  # Byte offset of each word within the chunk
    stops: np.ndarray
    offsets: np.ndarray  # Index of each text's first word
    inside: np.ndarray  # Mask of the bytes that belong to a word

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_list(self.vocabulary)), np.uint64
        )[self.codes]


def find_words(texts: pa.Array) -> Words:
    data, text_offsets = flatten_binary_array(texts)
    lowercased = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    is_word_byte = lowercased != 0
    starts, stops = find_true_runs(is_word_byte, text_offsets)
    encoded = to_binary_array(
        lowercased[is_word_byte], lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        stops,
        offsets,
        is_word_byte,
    )
