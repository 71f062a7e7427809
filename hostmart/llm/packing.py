"""Vector bin packing of training examples using the dot-product heuristic (Panigrahy et al., 2011).

A sequence has three capacities: tokens, segments and loss tokens. It is filled greedily with the piece whose demand
vector best aligns with the remaining capacity, until no piece fits. Pieces are assigned by hash to fixed-size pools
that are packed independently, so a large source or duplicate group cannot skew a task.
"""

import zlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    xxhash64,
)

from hostmart.llm.arrays import to_list_array, lengths_to_offsets, to_struct_array
from hostmart.llm.tasks import map_texts
from hostmart.llm.tokens import Encoder
from hostmart.operators.numbering import with_global_row_number
from hostmart.sources.scratch import materialize

POOL_PIECES = 4096
_PIECE_NUMERIC_FIELDS = ("start", "length", "ids_crc32", "doc_tokens", "loss_tokens")


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    keep_ids: bool = False,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Pack `examples` (doc_id, text) into sequences, assigning every token to exactly one.

    An example consists of the optional `prompt` column, its text and `end_id`. Only the prompt is excluded from the
    loss. An example is split only if it exceeds a limit on its own. Returns one row per piece: doc_id, start, length,
    ids_crc32, doc_tokens, loss_tokens (counted from the end of the piece), sequence_id (unique, not consecutive) and
    offset. `keep_ids` includes the token ids for `assemble_sequences`; otherwise only this metadata is shuffled.

    A null text or prompt is treated as empty, so every example contains at least its end id. Duplicate rows and null
    ids are packed normally. Ties are broken by hash, independently of partitioning. Other columns are ignored, and
    empty input produces empty output.
    """
    fields = [f"{name}: long" for name in _PIECE_NUMERIC_FIELDS] + [
        "ids: array<int>"
    ] * keep_ids
    split_fn = partial(
        _split_examples, Encoder(tokenizer_path), end_id, limits, keep_ids
    )
    pieces = map_texts(
        examples.sparkSession,
        split_fn,
        f"array<struct<{', '.join(fields)}>>",
        prompt or lit(""),
        "text",
    )
    pieces_df = examples.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", inline("pieces")
    )
    materialized_df = materialize(
        pieces_df.withColumn("serial", monotonically_increasing_id())
    )
    sort_keys = [
        xxhash64("doc_id", "start"),
        "doc_id",
        *_PIECE_NUMERIC_FIELDS,
        "serial",
    ]
    pooled_df = with_global_row_number(
        materialized_df, sort_keys, "position"
    ).withColumn("pool", expr(f"(position - 1) div {pool_pieces}"))
    piece_columns = pieces_df.columns

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("position")
        first_piece_indices, offsets = pack_by_dot_product(
            pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
        )
        packed = pool.select(piece_columns).append_column(
            "sequence_id", pool["position"].take(first_piece_indices)
        )
        return packed.append_column("offset", pa.array(offsets))

    schema = (
        pieces_df.schema.toNullable().add("sequence_id", "long").add("offset", "long")
    )
    return pooled_df.groupBy("pool").applyInArrow(pack_pool, schema)


def build_instruction_examples(
    conversations: DataFrame, reply_role: str = "assistant"
) -> DataFrame:
    """Build one example (doc_id, prompt, text) per reply from chat turns (conv_id, turn, role, text).

    doc_id is a struct of conv_id and turn. The prompt is the text at `turn - 1`, unless that turn is missing or is
    itself a reply. If several rows qualify, the first in byte order is used. A null role is not a reply, a reply with
    a null conv_id or turn has no prompt, and duplicate replies each produce an example. The turn number is part of the
    join key, so no task has to collect a long conversation.
    """
    is_reply = col("role").eqNullSafe(reply_role)
    reply_turn = (col("turn").cast("long") + 1).alias("turn")
    prompts = (
        conversations.filter(~is_reply)
        .groupBy("conv_id", reply_turn)
        .agg(F.min("text").alias("prompt"))
    )
    return (
        conversations.filter(is_reply)
        .select("conv_id", "turn", "text")
        .join(prompts, ["conv_id", "turn"], "left")
        .select(struct("conv_id", "turn").alias("doc_id"), "prompt", "text")
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Build training rows (sequence_id, input_ids, loss_mask, segment_lengths) from pieces packed with `keep_ids`."""

    def flatten_and_pad(arrays: Column, pad_value: int | bool) -> Column:
        values = flatten(arrays)
        return concat(
            values, array_repeat(lit(pad_value), limits.tokens - size(values))
        )

    loss_mask = transform(
        "ids", lambda _, index: index >= col("length") - col("loss_tokens")
    )
    sorted_segments = array_sort(
        collect_list(struct("offset", "length", "ids", loss_mask.alias("mask")))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_segments.alias("segments"))
        .select(
            "sequence_id",
            flatten_and_pad(col("segments.ids"), pad_id).alias("input_ids"),
            flatten_and_pad(col("segments.mask"), False).alias("loss_mask"),
            col("segments.length").alias("segment_lengths"),
        )
    )


def pack_by_dot_product(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each piece in a pool, the index of its sequence's first piece and its offset in that sequence.

    Demand and remaining capacity are normalized by the limits. Each dimension is weighted by the pool's mean demand.
    """
    capacity = np.array(astuple(limits))
    demand = np.stack([lengths, np.ones_like(lengths), loss_tokens], axis=1)
    normalized_demand = demand / capacity
    weighted_demand = normalized_demand * normalized_demand.mean(axis=0) / capacity
    first_piece_indices = np.full(len(lengths), -1)
    offsets = np.zeros(len(lengths), np.int64)
    while len(candidates := np.flatnonzero(first_piece_indices < 0)):
        remaining, first_piece = capacity.copy(), None
        while len(candidates):
            best = candidates[
                (weighted_demand.take(candidates, axis=0) @ remaining).argmax()
            ]
            first_piece = best if first_piece is None else first_piece
            first_piece_indices[best], offsets[best] = (
                first_piece,
                limits.tokens - remaining[0],
            )
            remaining -= demand[best]
            fits = (
                (lengths[candidates] <= remaining[0])
                & (remaining[1] > 0)
                & (loss_tokens[candidates] <= remaining[2])
            )
            candidates = candidates[fits & (candidates != best)]
    return first_piece_indices, offsets


def _split_examples(
    encoder: Encoder,
    end_id: int,
    limits: SequenceLimits,
    keep_ids: bool,
    prompts: pa.Array,
    texts: pa.Array,
) -> pa.Array:
    def encode_rows(column: pa.Array) -> list[np.ndarray]:
        ids, offsets = encoder.encode(column)
        return np.split(ids, offsets[1:-1])

    end_token = np.array([end_id], "<u4")
    examples, pieces, piece_offsets = [], [], [0]
    for prompt_ids, text_ids in zip(encode_rows(prompts), encode_rows(texts)):
        ids = np.concatenate([prompt_ids, text_ids, end_token])
        for start, stop, loss_tokens in _iter_piece_ranges(
            len(ids), len(prompt_ids), limits
        ):
            pieces.append(
                (
                    start,
                    stop - start,
                    zlib.crc32(ids[start:stop]),
                    len(ids),
                    loss_tokens,
                )
            )
        examples.append(ids)
        piece_offsets.append(len(pieces))
    fields = dict(zip(_PIECE_NUMERIC_FIELDS, np.array(pieces, np.int64).T))
    if keep_ids:
        fields["ids"] = to_list_array(
            np.concatenate(examples).astype(np.int32),
            lengths_to_offsets(fields["length"]),
        )
    return to_list_array(to_struct_array(**fields), np.array(piece_offsets))


def _iter_piece_ranges(
    n_tokens: int, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    start = 0
    while start < n_tokens:
        loss_start = max(start, prompt_tokens)
        stop = min(n_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, stop, max(0, stop - loss_start)
        start = stop
