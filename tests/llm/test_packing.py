import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hostmart.llm import queries
from hostmart.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_by_dot_product,
    build_instruction_examples,
    pack_examples,
)
from hostmart.llm.tokens import resolve_tokenizer_path
from tests.llm.made_up import EDGE_CASE_ROWS, as_multiset, documents, random_text

BYTE_BPE = resolve_tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_BPE)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def validate_sequences(pieces, limits):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert len(sequence) <= limits.segments
        assert sum(piece.length for piece in sequence) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    return sequences


def assert_every_id_is_in_one_piece(pieces, rows, max_tokens):
    expected = []
    for doc_id, text in rows:
        ids = np.array([*REFERENCE_TOKENIZER.encode(text or "").ids, 1], "<u4")
        chunks = {
            start: ids[start : start + max_tokens]
            for start in range(0, len(ids), max_tokens)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    assert as_multiset(
        (p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces
    ) == as_multiset(expected)


def test_complementary_examples_share_a_sequence():
    lengths = np.array([50, 50, 50, 50])
    loss_tokens = np.array([5, 5, 45, 45])
    sequence_ids, _ = pack_by_dot_product(
        lengths, loss_tokens, SequenceLimits(tokens=100, segments=8, loss_tokens=50)
    )
    assert sequence_ids.tolist() == [2, 3, 2, 3]


def test_segment_limit_is_enforced_independently():
    sequence_ids, offsets = pack_by_dot_product(
        np.ones(7, int), np.ones(7, int), SequenceLimits(segments=3)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == (
        [0, 0, 0, 3, 3, 3, 6],
        [0, 1, 2, 0, 1, 2, 0],
    )


def test_limits_must_be_positive():
    with pytest.raises(ValueError):
        SequenceLimits(loss_tokens=0)


def test_packing_edge_cases_is_independent_of_partitioning(spark):
    rows = EDGE_CASE_ROWS + [(9, "same")] * 40
    limits = SequenceLimits(512, 4, 512)
    docs_df = documents(spark, rows)
    pieces = pack_examples(docs_df, BYTE_BPE, 1, limits, pool_pieces=100).collect()
    assert_every_id_is_in_one_piece(pieces, rows, 512)
    validate_sequences(pieces, limits)
    assert as_multiset(
        pack_examples(docs_df.repartition(2), BYTE_BPE, 1, limits, pool_pieces=100)
    ) == as_multiset(pieces)


def test_instruction_packing_respects_limits_and_masks_prompts(spark):
    # Synthetic prompts and answers.
    rows = [
        (n, random_text(n, n % 37) or None, random_text(-n, n % 11))
        for n in range(1, 120)
    ]
    examples_df = spark.createDataFrame(
        rows, "doc_id long, question string, text string"
    )
    limits = SequenceLimits(64, 3, 20)
    pieces_df = pack_examples(
        examples_df.coalesce(2), BYTE_BPE, 1, limits, prompt="question", keep_ids=True
    )
    sequences = validate_sequences(pieces_df.collect(), limits)
    tokens_by_doc = defaultdict(dict)
    for row in assemble_sequences(pieces_df, pad_id=0, limits=limits).collect():
        token_mask_pairs = list(zip(row.input_ids, row.loss_mask, strict=True))
        unpadded_length = sum(row.segment_lengths)
        assert token_mask_pairs[unpadded_length:] == [(0, False)] * (
            64 - unpadded_length
        )
        for piece in sequences[row.sequence_id]:
            tokens_by_doc[piece.doc_id].update(
                enumerate(
                    token_mask_pairs[piece.offset : piece.offset + piece.length],
                    piece.start,
                )
            )
    for doc_id, question, answer in rows:
        masked_prompt = [
            (token, False) for token in REFERENCE_TOKENIZER.encode(question or "").ids
        ]
        assert tokens_by_doc[doc_id] == dict(
            enumerate(
                masked_prompt
                + [(i, True) for i in [*REFERENCE_TOKENIZER.encode(answer).ids, 1]]
            )
        )


def test_each_reply_uses_previous_turn_as_prompt(spark):
    # Synthetic chat turns.
    turns = [
        *(
            (1, 0, "system", "be brief"),
            (1, 1, "user", "why"),
            (1, 2, "assistant", "so"),
            (1, 3, "assistant", None),
        ),
        *(
            (2, 0, "user", "b"),
            (2, 0, None, "a"),
            (2, 1, "assistant", "twice"),
            (2, 1, "assistant", "twice"),
        ),
        *(
            (None, 0, "user", "lost"),
            (None, 1, "assistant", "no id"),
            (3, None, "assistant", ""),
        ),
    ]
    turns_df = (
        spark.createDataFrame(turns, TURNS_SCHEMA)
        .coalesce(2)
        .selectExpr("*", "'x' AS prompt", "0 AS doc_id")
    )
    prompted = [((1, 2), "why", "so"), ((2, 1), "a", "twice"), ((2, 1), "a", "twice")]
    unprompted = [
        ((1, 3), None, None),
        ((None, 1), None, "no id"),
        ((3, None), None, ""),
    ]
    assert as_multiset(build_instruction_examples(turns_df)) == as_multiset(
        prompted + unprompted
    )
    assert build_instruction_examples(turns_df.limit(0)).collect() == []


def test_packed_conversations_reach_all_three_limits(spark, medium_dir):
    examples_df = build_instruction_examples(
        spark.read.parquet(f"{medium_dir}/conversations.parquet")
    )
    limits = SequenceLimits(tokens=768, segments=4, loss_tokens=600)
    pieces = pack_examples(examples_df, BYTE_BPE, 1, limits, prompt="prompt").collect()
    sequence_totals = [
        (
            sum(piece.length for piece in sequence),
            len(sequence),
            sum(piece.loss_tokens for piece in sequence),
        )
        for sequence in validate_sequences(pieces, limits).values()
    ]
    assert SequenceLimits(*np.max(sequence_totals, axis=0)) == limits
    for doc_id, prompt, reply in examples_df.collect():
        doc_pieces = [piece for piece in pieces if piece.doc_id == doc_id]
        assert (
            sum(piece.loss_tokens for piece in doc_pieces)
            == len(REFERENCE_TOKENIZER.encode(reply)) + 1
        )
        assert sum(piece.length - piece.loss_tokens for piece in doc_pieces) == len(
            REFERENCE_TOKENIZER.encode(prompt or "")
        )


def test_empty_input_returns_no_pieces(spark):
    assert pack_examples(documents(spark, []), BYTE_BPE, 1).collect() == []


def test_query_packs_all_documents_with_little_padding(spark, medium_dir):
    pieces = queries.packed_documents(spark, medium_dir).collect()
    rows = (
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_every_id_is_in_one_piece(pieces, rows, 2048)
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        validate_sequences(pieces, SequenceLimits())
    )
