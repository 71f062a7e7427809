"""Exact token counts with a fast path for single-token strings.

A vocabulary string does not always encode to one token, because the BPE merges may never produce it. Each vocabulary
string is therefore encoded once before the job to find those that do. Pre-tokens in that set count as one token and
skip merging; all others go through BPE. The job is a single scan.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from hostmart.llm.arrays import RaggedArray, row_sums
from hostmart.llm.tasks import map_texts, utf8
from hostmart.llm.tokens import FragmentCache, TokenizerFile, split_fragments


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for each row of `documents`, excluding BOS and EOS tokens.

    A special token string inside a text counts as one token. Null and empty texts count as 0, and long texts are not
    truncated. Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces empty
    output.
    """
    n_tokens = map_texts(
        documents.sparkSession, TokenCounter(tokenizer_path).count, "long", "text"
    )
    n_bytes = octet_length(utf8("text")).cast("long")
    return documents.select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token as a standalone pre-token."""
    model = tokenizer.model
    candidates = {
        entry.removesuffix(model.end_of_word_suffix or "")
        for entry in tokenizer.get_vocab(False)
    }
    return frozenset(
        candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
    )


class TokenCounter:
    """Counts the tokens of each text in a chunk."""

    def __init__(self, tokenizer_path: str) -> None:
        self._tokenizer = TokenizerFile(tokenizer_path)
        self._memory = FragmentCache(width=1, largest=np.iinfo(np.uint16).max)
        self._whole = find_single_token_strings(Tokenizer.from_file(tokenizer_path))
        special_tokens = sorted(self._tokenizer.special_strings, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count(self, texts: pa.Array) -> pa.Array:
        unique_fragments, fragment_indices, offsets = split_fragments(texts)
        counts, count_indices, _ = self._memory.recall(
            unique_fragments, self._count_fragments
        )
        return pa.array(row_sums(counts[count_indices][fragment_indices], offsets))

    def _count_fragments(self, fragments: list[str]) -> RaggedArray:
        tokenizer = self._tokenizer.library
        normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize

        def count_fragment_tokens(fragment: str) -> int:
            parts = self._special.split(fragment)
            pre_tokens = (
                pre_token
                for part in parts
                for pre_token, _ in pre_tokenize(normalize(part))
            )
            n_regular_tokens = sum(
                1 if pre_token in self._whole else len(tokenize(pre_token))
                for pre_token in pre_tokens
            )
            return n_regular_tokens + len(parts) - 1

        return np.fromiter(map(count_fragment_tokens, fragments), np.int64), np.arange(
            len(fragments) + 1
        )
