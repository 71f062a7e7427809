"""Tokenize text with the `tokenizers` library, caching the token IDs of each distinct word.

Texts are split into fragments at positions that are pre-token boundaries regardless of context. A text's token IDs
are therefore exactly its fragments' IDs concatenated, and a corpus has far fewer distinct fragments than words.
"""

import json
import os
import re
import string
from collections.abc import Callable
from functools import cached_property, reduce
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hostmart.llm.arrays import (
    RaggedArray,
    as_list,
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    expand_ranges,
    row_sums,
    splitmix64,
)

FRAGMENT_CACHE_SIZE = 1 << 20
_KEY_WORDS = 3
_MAX_CACHED_IDS = 10
_FRAGMENTS_PER_CALL = 4096
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# The pre-tokenizer pattern for end-of-word BPE, and the normalizers that never act across fragment boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Non-ASCII whitespace characters.
_WIDE_SPACES = "\x85\xa0 ᠎    　" + "".join(map(chr, range(0x2000, 0x200B)))
_WIDE_SPACE_BYTE_PAIRS = [
    first << 8 | second
    for space in _WIDE_SPACES
    for first, second in pairwise(space.encode())
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenizerFile:
    """A byte-level or end-of-word BPE tokenizer. The file is read on the driver, so executors do not need a copy."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if not _supports_fragment_splitting(config):
            raise ValueError(
                f"{path} is neither a byte-level nor a word-end BPE tokenizer"
            )
        self.special_strings = [token["content"] for token in config["added_tokens"]]
        self.largest_id = max(
            *config["model"]["vocab"].values(),
            *(t["id"] for t in config["added_tokens"]),
        )

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def plain_spelling(self) -> list[str]:
        """The pre-token representation of each Latin-1 character. Empty unless the tokenizer is purely byte-level."""
        pre_tokenizer = self.library.pre_tokenizer
        if self.library.normalizer is not None or not isinstance(
            pre_tokenizer, ByteLevel
        ):
            return []
        return [
            pre_tokenizer.pre_tokenize_str(chr(code))[0][0] for code in range(0x100)
        ]


class FragmentCache:
    """A fixed-size cache of up to `width` small integers per fragment. Slots store the fragment's bytes as the key."""

    def __init__(self, width: int, largest: int) -> None:
        value_dtype = np.min_scalar_type(largest)
        self._slot = np.dtype(
            [
                ("key", "<u8", (_KEY_WORDS,)),
                ("size", "u1"),
                ("row", value_dtype, (width,)),
            ]
        )
        self._width = width

    @cached_property
    def _table(self) -> np.ndarray:
        return np.zeros(FRAGMENT_CACHE_SIZE, self._slot)

    def recall(
        self, fragments: pa.Array, compute: Callable[[list[str]], RaggedArray]
    ) -> tuple[np.ndarray, ...]:
        """Return a flat value array and each fragment's start and size in it, calling `compute` for cache misses."""
        keys, fits_key = _build_fixed_width_keys(fragments)
        slots = (
            reduce(lambda acc, word: splitmix64(acc ^ word), keys.T, 0)
            % FRAGMENT_CACHE_SIZE
        )
        cached = self._table.take(slots.astype(np.int64))
        value_chunks = [cached["row"].ravel()]
        n_values = cached["row"].size
        starts = np.arange(len(cached)) * self._width
        sizes = cached["size"].astype(np.int64)
        misses = np.flatnonzero(~(fits_key & (cached["key"] == keys).all(axis=1)))
        for batch_start in range(0, len(misses), _FRAGMENTS_PER_CALL):
            batch = misses[batch_start : batch_start + _FRAGMENTS_PER_CALL]
            values, offsets = compute(
                [
                    text.decode(errors="replace")
                    for text in as_list(fragments.take(batch))
                ]
            )
            starts[batch], sizes[batch] = n_values + offsets[:-1], np.diff(offsets)
            value_chunks.append(values)
            n_values += len(values)
        values = np.concatenate(value_chunks)
        cacheable = misses[fits_key[misses] & (sizes[misses] <= self._width)]
        entries = np.empty(len(cacheable), self._slot)
        entries["key"], entries["size"] = keys[cacheable], sizes[cacheable]
        entries["row"] = values.take(
            starts[cacheable, None] + np.arange(self._width), mode="clip"
        )
        self._table[slots[cacheable]] = entries
        return values, starts, sizes


class Encoder:
    """A batch encoder equivalent to calling `Tokenizer.encode(text, add_special_tokens=False)` on each text."""

    def __init__(self, path: str) -> None:
        self._tokenizer = TokenizerFile(path)
        self._memory = FragmentCache(_MAX_CACHED_IDS, self._tokenizer.largest_id)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of all texts as a flat little-endian uint32 array, and each text's offset into it."""
        unique_fragments, codes, offsets = split_fragments(texts)
        ids, starts, sizes = self._memory.recall(unique_fragments, self._ask_library)
        lengths = sizes[codes]
        return ids.astype("<u4")[
            expand_ranges(starts[codes], lengths)
        ], lengths_to_offsets(row_sums(lengths, offsets))

    def _ask_library(self, fragments: list[str]) -> RaggedArray:
        """Tokenize fragments. A plain word is one pre-token, so it goes directly to BPE at a third of the cost."""
        tokenizer = self._tokenizer.library
        char_map = self._tokenizer.plain_spelling
        apply_bpe = tokenizer.model.tokenize
        id_lists = [
            (
                [token.id for token in apply_bpe(fragment.translate(char_map))]
                if char_map and _PLAIN_WORD.fullmatch(fragment)
                else tokenizer.encode(fragment, add_special_tokens=False).ids
            )
            for fragment in fragments
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        ), lengths_to_offsets(list(map(len, id_lists)))


def split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into dictionary-encoded fragments, returning the dictionary, codes and per-text code offsets."""
    data, text_offsets = flatten_binary_array(texts)
    fragment_offsets = _find_fragment_offsets(data, text_offsets)
    fragments = to_binary_array(data, fragment_offsets).dictionary_encode()
    return (
        fragments.dictionary,
        fragments.indices.to_numpy(),
        np.searchsorted(fragment_offsets, text_offsets),
    )


def _build_fixed_width_keys(fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded, length-suffixed key per fragment, and a mask of the fragments short enough to fit."""
    data, offsets = flatten_binary_array(fragments)
    width, lengths = 8 * _KEY_WORDS, np.diff(offsets)
    keys = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    keys *= np.tri(width + 1, width, -1, np.uint8).take(lengths, axis=0, mode="clip")
    keys[:, -1] = lengths
    return keys.view("<u8"), lengths < width


def _find_fragment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find split points where whitespace starts, after a lone newline, and between a letter and a period or comma."""
    non_space = data > ord(" ")
    wide_indices = np.flatnonzero(data[:-1] >= 0x80)
    wide_indices = wide_indices[
        np.isin(
            data[wide_indices].astype(np.int32) << 8 | data[wide_indices + 1],
            _WIDE_SPACE_BYTE_PAIRS,
            kind="table",
        )
    ]
    non_space[wide_indices] = non_space[wide_indices + 1] = False
    is_newline = data == ord("\n")
    is_letter = (data | 0x20) - np.uint8(ord("a")) < len(string.ascii_lowercase)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = non_space[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[2:-1] |= non_space[:-2] & is_newline[1:-1] & non_space[2:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_fragment_splitting(config: dict) -> bool:
    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    added_tokens = config["added_tokens"]
    return (
        config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and any(
            step.get("use_regex") or step.get("pattern") == {"Regex": _WORD_PATTERN}
            for step in pre_tokenizers[:1]
        )
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and not any(set(token["content"]) & set(" \n.,") for token in added_tokens)
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
    )
