import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from hostmart.llm import queries
from hostmart.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from hostmart.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.made_up import EDGE_CASE_ROWS, as_multiset, documents

BYTE_BPE = resolve_tokenizer_path("byte_bpe_50k.json")
WORD_BPE = resolve_tokenizer_path("word_bpe_49k.json")
TRICKY_PARTS = [
    *" \n\t\r\x00\x1c\x85\xa0  　.,'!_sStZ19é́Σİ東🙂",
    "  ",
    "'ll",
    "word",
    "a" * 23,
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(TRICKY_PARTS), max_size=12).map("".join) | st.text(),
    min_size=1,
)


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_ids_and_counts_match_reference_tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(path)
    counter = TokenCounter(path)

    @settings(max_examples=300, deadline=None, database=None)
    @given(TRICKY_TEXTS)
    def check(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected
        assert counter.count(pa.array(texts)).to_pylist() == list(map(len, expected))

    check()


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(tmp_path):
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "tiny.json"))
    assert find_single_token_strings(tokenizer) == set(vocabulary) - {"abc"}
    assert TokenCounter(path).count(pa.array(["abc", "ab"])).to_pylist() == [2, 1]


def test_rejects_tokenizer_that_merges_across_spaces(tmp_path):
    config = json.loads(Tokenizer.from_file(BYTE_BPE).to_str())
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="neither"):
        Encoder(str(tmp_path / "whole.json"))


def test_count_tokens_handles_edge_cases(spark):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert as_multiset(
        count_tokens(documents(spark, EDGE_CASE_ROWS), WORD_BPE)
    ) == as_multiset(expected)


def test_count_tokens_handles_empty_input(spark):
    assert count_tokens(documents(spark, []), WORD_BPE).collect() == []


def test_query_counts_tokens_for_every_document(spark, small_dir):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    expected = [
        (
            row.doc_id,
            len(row.text.encode()),
            n_tokens := len(tokenizer.encode(row.text)),
            n_tokens > 2048,
        )
        for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    ]
    assert as_multiset(queries.token_counts(spark, small_dir)) == as_multiset(expected)
