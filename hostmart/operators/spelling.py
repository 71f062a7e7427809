"""Fuzzy matching by edit distance using an equi-join (Li, Deng, Wang and Feng: Pass-Join, VLDB 2012).

If a word is split into k + 1 segments, k edits leave at least one intact and shift it by at most k positions. A name
is therefore compared only with words that share such a segment, without missing any match within distance k.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    when,
)

from hostmart.operators.joins import broadcast_if_small
from hostmart.sources.scratch import materialize


def find_closest_matches(
    names: DataFrame, words: DataFrame, max_distance: int
) -> DataFrame:
    """Return the closest `word` and its distance for each `name` with a match within `max_distance` edits.

    Ties are broken by the lexicographically smallest word.
    """
    segment_numbers = explode(sequence(lit(0), lit(max_distance)))
    offsets = explode(sequence(lit(-max_distance), lit(max_distance)))
    segments = words.select(
        "word", length("word").alias("word_length"), segment_numbers.alias("segment_no")
    ).withColumn("segment", _extract_segment("word", lit(0), max_distance))
    probes = (
        names.select("name", offsets.alias("growth"))
        .withColumn("shift", offsets)
        # Edits before the segment account for its shift; edits after it account for the remaining length difference.
        .filter(F.abs("shift") + F.abs(col("growth") - col("shift")) <= max_distance)
        .withColumn("word_length", length("name") - col("growth"))
        .withColumn("segment_no", segment_numbers)
        .select(
            "name",
            "word_length",
            "segment_no",
            _extract_segment("name", col("shift"), max_distance).alias("segment"),
        )
    )
    return (
        probes.join(
            broadcast_if_small(materialize(segments)),
            ["word_length", "segment_no", "segment"],
        )
        .withColumn("distance", levenshtein("name", "word"))
        .filter(col("distance") <= max_distance)
        .groupBy("name")
        .agg(F.min(struct("distance", "word")).alias("nearest"))
        .select("name", "nearest.word", "nearest.distance")
    )


def _extract_segment(text_col: str, shift: Column, max_distance: int) -> Column:
    """Extract segment `segment_no` from `text_col`, using the bounds for a word of `word_length` offset by `shift`."""
    start, end = (
        floor(
            (col("segment_no") + boundary) * col("word_length") / (max_distance + 1)
        ).cast("int")
        for boundary in (0, 1)
    )
    return when(
        start + shift >= 0, col(text_col).substr(start + shift + 1, end - start)
    )
