"""Test helpers for comparing results and inspecting query plans. Comparisons ignore row order."""

import io
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import duckdb
from pyspark.sql import DataFrame, SparkSession

from hostmart.plain_sql import build_standalone_sql

SOURCES = (
    "listing_scrapes",
    "listing_files",
    "lga_codes",
    "lga_suburbs",
    "census_g01",
    "census_g02",
)

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for name in SOURCES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL query in DuckDB and return its rows as dicts."""
    with connect(data_dir) as connection:
        result = connection.sql(build_standalone_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_matches_sql(
    dtypes: list[tuple[str, str]], rows: list[tuple], data_dir: str, name: str
) -> None:
    """Assert that the column names, types and rows match those of the named reference SQL query."""
    with connect(data_dir) as connection:
        expected = connection.sql(build_standalone_sql(name))
        expected_types = [
            _SPARK_TYPES.get(type_name, type_name)
            for type_name in (str(type_).lower() for type_ in expected.types)
        ]
        assert dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(rows, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that the rows are equal as multisets. Only floats are compared with a tolerance."""
    actual, expected = (
        Counter(collect_tuples(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    extra_rows, missing_rows = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual - expected, expected - actual)
    )
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus rows {extra_rows[:5]}, lacking rows {missing_rows[:5]}"
    for row, expected_row in zip(extra_rows, missing_rows):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(value) and math.isnan(wanted)
        )
    return value == wanted
