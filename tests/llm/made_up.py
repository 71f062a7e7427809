"""Synthetic test corpora. None of the text comes from real data."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "digest document score count node row head identity suspect bytes spans items start length offset position "
    "label signature kept part pieces rest new prediction size"
).split()


def random_text(seed: object, n_words: int) -> str:
    """Generate `n_words` random words. Texts with different seeds share no long n-grams."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "?!"),
    (5, "One"),
    (6, "Grüße, ΟΔΟΣ und 東京 🙂\x00 it's <|endoftext|> fine.\r\n\r\nNext line"),
    (7, random_text("repeated", 120)),
    (7, random_text("repeated", 120)),
    (8, random_text("first of an id", 30)),
    (8, random_text("second of an id", 30)),
    (None, random_text("no id", 90)),
    (None, None),
    (-(2**62), random_text("long", 200_000)),
    (2**62, "x" * 30_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], add_clashing_columns: bool = True
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with up to three partitions, adding `CLASHING_COLUMNS` by default."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return df.withColumns(
        {name: lit(name) for name in CLASHING_COLUMNS if add_clashing_columns}
    )


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
