import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hostmart.llm import queries
from hostmart.llm.grammar import Grammar, compress
from hostmart.llm.token_files import write_token_files
from hostmart.llm.tokens import resolve_tokenizer_path
from tests.llm.made_up import EDGE_CASE_ROWS, as_multiset, documents

BYTE_BPE = resolve_tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_BPE)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=80),
    st.integers(1, 6),
    st.integers(2, 4),
    st.data(),
)
def test_deserialized_grammar_decodes_any_range(pattern, repeats, min_uses, data):
    ids = pattern * repeats
    grammar = Grammar.from_bytes(
        compress(np.array(ids, np.uint32), min_uses).to_bytes()
    )
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.decode(0, len(ids)).tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]


def test_compress_replaces_most_frequent_overlapping_pair():
    grammar = compress(np.array([1, 2, 3, 4, 1, 2, 3, 5, 2, 3]), min_uses=2)
    assert list(zip(grammar.left, grammar.right, grammar.lengths)) == [
        (2, 3, 2),
        (1, 6, 3),
    ]
    assert grammar.sequence.tolist() == [7, 4, 7, 5, 6]


@pytest.mark.parametrize("ids", [np.zeros(50_000, int), np.tile(np.arange(500), 100)])
def test_repetitive_input_compresses_to_short_sequence(ids):
    assert len(compress(ids).sequence) < 20


def test_rejects_out_of_bounds_range_and_invalid_bytes():
    with pytest.raises(IndexError):
        compress(np.arange(5)).decode(2, 6)
    with pytest.raises(ValueError):
        Grammar.from_bytes(b"something else")


def test_edge_cases_round_trip_in_order_by_document_and_range(spark, tmp_path):
    files = write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        str(tmp_path / "ids"),
        BYTE_BPE,
        end_id=0,
        shard_tokens=200,
    )
    stored_docs = sorted(files.documents().collect(), key=lambda row: row.start)
    expected = [
        (doc_id, (*REFERENCE_TOKENIZER.encode(text or "").ids, 0))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert as_multiset(
        (row.doc_id, tuple(row.ids)) for row in stored_docs
    ) == as_multiset(expected)
    assert [row.doc_id for row in stored_docs] == [
        *sorted(i for i, _ in EDGE_CASE_ROWS if i is not None),
        None,
        None,
    ]
    stream = [token for row in stored_docs for token in row.ids]
    assert all(
        stream[row.start : row.start + row.n_tokens] == row.ids for row in stored_docs
    )
    for start, stop in [
        (5, 9),
        (stored_docs[1].start - 3, stored_docs[-2].start + 4),
        (len(stream), len(stream) + 9),
    ]:
        chunks = sorted(files.token_range(start, stop).collect())
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:stop]


def test_empty_input_writes_no_documents(spark, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path / "ids"), BYTE_BPE, 0)
        .documents()
        .collect()
        == []
    )


def test_query_reports_every_document_in_token_files(spark, medium_dir):
    expected, start = [], 0
    for row in sorted(spark.read.parquet(f"{medium_dir}/documents.parquet").collect()):
        ids = np.array([*REFERENCE_TOKENIZER.encode(row.text).ids, 0], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert as_multiset(queries.grammar_token_files(spark, medium_dir)) == as_multiset(
        expected
    )
