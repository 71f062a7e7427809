"""Tests for the parsing, arithmetic and text column functions. Malformed inputs are synthetic."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col

from hostmart.functions.arithmetic import (
    correlation,
    mean_amount,
    rounded_ratio,
    truncated_percent_change,
)
from hostmart.functions.parsing import (
    amount,
    day_first_date,
    iso_date,
    nearest_int,
    whole_number,
)
from hostmart.functions.text import fingerprint
from tests.compare import collect_tuples
from tests.made_up import make_df

PARSER_CASES = {
    iso_date: {
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "9999-12-31": date(9999, 12, 31),
        **dict.fromkeys(
            [
                "2021-02-29",
                "0000-01-01",
                "2020-5-1",
                "2020-05-01\n",
                " 2020-05-01",
                "2020",
                "NaN",
            ]
        ),
    },
    day_first_date: {
        "7/3/2014": date(2014, 3, 7),
        "07/03/2014": date(2014, 3, 7),
        **dict.fromkeys(
            ["31/2/2015", "7/23/2016", "7/3/14", "007/3/2014", "2014-03-07", "1/1/0000"]
        ),
    },
    whole_number: {
        " +5 ": 5,
        "-0007": -7,
        "2147483647": 2147483647,
        **dict.fromkeys(["2147483648", "2.0", "16+", "1 2", "٣", "\t4", "", "NaN"]),
    },
    amount: {
        "85": Decimal("85.00"),
        " 64.125": Decimal("64.13"),
        "-0.005": Decimal("-0.01"),
        **dict.fromkeys(["99999999.995", "85.", ".5", "1e3", "$85", "120,50", "NaN"]),
    },
    nearest_int: {
        "0.8": 1,
        "2.3": 2,
        "2.5": 3,
        "-2.5": -3,
        **dict.fromkeys(["NaN", "inf", "3e9", "many"]),
    },
}


@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
def test_parsers_accept_only_valid_input(spark, reader):
    df = make_df(spark, [(text,) for text in PARSER_CASES[reader]], "text string")
    assert (
        dict(collect_tuples(df.select("text", reader("text")))) == PARSER_CASES[reader]
    )


def test_rounded_ratio_avoids_double_rounding(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-(10**24), 10**24)) / 100, rng.randint(1, 10**12))
        for _ in range(200)
    ]
    pairs += [(Decimal("49999.99"), 10**7), (Decimal("0.01"), 2), (Decimal("-0.01"), 2)]
    df = make_df(spark, [*pairs, (Decimal(1), 0)], "total decimal(38,2), n bigint")
    with localcontext(prec=80):
        expected = [
            ((total / n).quantize(Decimal("0.01"), ROUND_HALF_UP),)
            for total, n in pairs
        ]
    assert collect_tuples(df.select(rounded_ratio(col("total"), col("n")))) == [
        *expected,
        (None,),
    ]


def test_equal_means_produce_identical_floats(spark):
    df = make_df(
        spark,
        [(Decimal("0.10"), 1), (Decimal("0.30"), 3)],
        "total decimal(38,2), n bigint",
    )
    assert collect_tuples(df.select(mean_amount(col("total"), col("n")))) == [
        (0.1,),
        (0.1,),
    ]


def test_percent_change_truncates_toward_zero(spark):
    df = make_df(
        spark,
        [(4, 7), (4, 9), (4, 1), (4, 0), (0, 3), (None, 3)],
        "old bigint, new bigint",
    )
    changes_df = df.select(truncated_percent_change(col("new"), col("old")))
    assert [change for (change,) in collect_tuples(changes_df)] == [
        0,
        100,
        0,
        -100,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 6), (2, 4), (3, 2), (9, None)], -1.0),
        ([(1, 5), (2, 5), (None, 7)], None),
        ([(1, 1)], None),
        ([], None),
    ],
)
def test_correlation_requires_variance_in_both_columns(spark, pairs, expected):
    assert make_df(spark, pairs, "x int, y int").agg(correlation("x", "y")).first()[
        0
    ] == pytest.approx(expected)


def test_fingerprint_respects_column_boundaries(spark):
    df = make_df(
        spark,
        [("ab", "c"), ("a", "bc"), ("abc", ""), ("ab", "c")],
        "x string, y string",
    )
    assert df.select(fingerprint("x", "y")).distinct().count() == 3
