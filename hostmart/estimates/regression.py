"""Ordinary least squares regression of monthly listing revenue on listing size and area census medians.

All inputs are integers (revenue in cents), so Spark sums their cross products exactly in one pass, and the six normal
equations are solved with rational arithmetic. Singular systems are therefore detected exactly, without a tolerance.
"""

from fractions import Fraction
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hostmart.functions.text import census_key
from hostmart.operators.joins import broadcast_if_small
from hostmart.schema import CENSUS_KEY

TERMS = (
    "intercept",
    "accommodates",
    "median_age_persons",
    "median_mortgage_repay_monthly",
    "median_tot_hhd_inc_weekly",
    "median_rent_weekly",
)

_EXACT_INTEGER_TYPE = "decimal(38,0)"


def fit_revenue_regression(panel: DataFrame, census_medians: DataFrame) -> DataFrame:
    """Fit the model and return one row per term. Coefficients and r_squared are null if there is no unique solution."""
    cross_products = _compute_cross_products(panel, census_medians)
    row_count = cross_products["intercept", "intercept"]
    total_cents = cross_products["intercept", "cents"]
    xty = [cross_products[term, "cents"] for term in TERMS]
    solution = _solve_normal_equations(
        [[cross_products[row, column] for column in TERMS] for row in TERMS], xty
    )
    coefficients = [None] * len(TERMS)
    r_squared = None
    if solution is not None:
        coefficients = [float(coefficient / 100) for coefficient in solution]
        ss_residual = cross_products["cents", "cents"] - sum(
            beta * rhs for beta, rhs in zip(solution, xty)
        )
        ss_total = cross_products["cents", "cents"] - Fraction(
            total_cents * total_cents, row_count
        )
        r_squared = float(1 - ss_residual / ss_total) if ss_total else None
    coefficient_table = pa.table(
        {"term": TERMS, "coefficient": pa.array(coefficients, pa.float64())}
    )
    fit_stats = {
        "observations": lit(row_count).cast("bigint"),
        "r_squared": lit(r_squared).cast("double"),
    }
    return panel.sparkSession.createDataFrame(coefficient_table).withColumns(fit_stats)


def _compute_cross_products(
    panel: DataFrame, census_medians: DataFrame
) -> dict[tuple[str, str], int]:
    """Sum the pairwise products of the terms and "cents" over active rows with no missing values."""
    revenue_cents = (col("revenue") * 100).cast(_EXACT_INTEGER_TYPE)
    group_stats = (
        panel.filter("is_active AND revenue IS NOT NULL")
        .groupBy(census_key("lga_code").alias(CENSUS_KEY), "accommodates")
        .agg(
            count("*").cast(_EXACT_INTEGER_TYPE).alias("size"),
            F.sum(revenue_cents).alias("cents"),
            F.sum(revenue_cents * revenue_cents).alias("squares"),
        )
        .join(broadcast_if_small(census_medians), CENSUS_KEY)
        .withColumn("intercept", lit(1))
        .dropna(subset=list(TERMS))
    )
    product_exprs = {
        (a, b): f"size * {a} * {b}" for a, b in combinations_with_replacement(TERMS, 2)
    }
    product_exprs |= {(term, "cents"): f"cents * {term}" for term in TERMS}
    product_exprs["cents", "cents"] = "squares"
    totals = group_stats.selectExpr(
        *(f"sum({expr})" for expr in product_exprs.values())
    ).first()
    return {
        key: int(total or 0)
        for pair, total in zip(product_exprs, totals)
        for key in (pair, pair[::-1])
    }


def _solve_normal_equations(
    gram: list[list[int]], xty: list[int]
) -> list[Fraction] | None:
    """Solve by Gauss-Jordan elimination. Return None on a zero pivot, which in a Gram matrix means collinear terms."""
    augmented = [[*map(Fraction, row), Fraction(rhs)] for row, rhs in zip(gram, xty)]
    for i in range(len(augmented)):
        if augmented[i][i] == 0:
            return None
        pivot_row = [value / augmented[i][i] for value in augmented[i]]
        augmented = [
            [value - row[i] * pivot_value for value, pivot_value in zip(row, pivot_row)]
            for row in augmented
        ]
        augmented[i] = pivot_row
    return [row[-1] for row in augmented]
