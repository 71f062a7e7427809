"""Deduplication by key and primary key validation."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from hostmart.operators.compact import transform_packed
from hostmart.sources.scratch import materialize

BLOOM_FILTER_WORDS = 2**20

_BITS_PER_KEY = 3
# Truncate hashes: they do not compress, and the Bloom filter cannot use the extra bits.
_HASH_BITS = 40


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark plans this pattern with a window group limit before the shuffle, so each task emits at most one row
    per key regardless of how many duplicates it reads.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def deduplicate_new_keys(
    rows: DataFrame,
    stored_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
    accept: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Return the first row for each key not already in `stored_df`. Both inputs are scanned more than once.

    Most keys are unique, and their rows need no shuffle. Only key hashes are counted; duplicate hashes go into a
    broadcast Bloom filter of at most `words` 64-bit words. Rows that match the filter are deduplicated on their
    actual keys, so the result does not depend on the filter size.

    `accept` filters out ineligible rows and may transform the non-key columns of the rest. It runs after the hash
    count and the filter lookup, so it processes each row only once.
    """
    stored_df, digest = stored_df.select(*key), key_hash(key)
    hashes = rows.select(digest.alias("_hash")).union(stored_df.select(digest))
    word_index, mask = _bloom_word_and_mask(col("_hash"), words)
    duplicate_hashes = hashes.groupBy("_hash").count().filter("count > 1")
    bloom_filter = broadcast(
        materialize(
            duplicate_hashes.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits")
            )
        )
    )
    maybe_duplicate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)

    def filter_by_bloom(df: DataFrame, condition: Column) -> DataFrame:
        joined = df.withColumn("_hash", digest).join(
            bloom_filter, word_index == col("_word"), "left"
        )
        return joined.filter(condition).drop("_hash", "_word", "_bits")

    def deduplicate(candidates: DataFrame) -> DataFrame:
        return first_per_key(candidates, key, order).join(
            filter_by_bloom(stored_df, maybe_duplicate), list(key), "anti"
        )

    deduplicated = transform_packed(
        accept(filter_by_bloom(rows, maybe_duplicate)), (*key, *order), deduplicate
    )
    return accept(filter_by_bloom(rows, ~maybe_duplicate)).unionByName(deduplicated)


def key_hash(key: Sequence[str]) -> Column:
    """Return a truncated hash of the key columns cast to strings."""
    return shiftrightunsigned(
        xxhash64(*(col(name).cast("string") for name in key)), 64 - _HASH_BITS
    )


def find_primary_key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of an intended primary key, with their `count`."""
    return rows.groupBy(key).count().filter((col("count") > 1) | col(key).isNull())


def _bloom_word_and_mask(digest: Column, words: int) -> tuple[Column, Column]:
    """Return a hash's word index and bit mask. Multiple bits keep false positives rare even with millions of keys."""
    bit_positions = (
        shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return pmod(shiftright(digest, 6 * _BITS_PER_KEY), lit(words)), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
