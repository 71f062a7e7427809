import duckdb
import pytest

from hostmart.llm import plain_sql, queries
from tests.llm.made_up import as_multiset


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, plain_sql.EXACT_DUPLICATES_SQL),
        (queries.near_duplicates, plain_sql.NEAR_DUPLICATES_SQL),
        (queries.benchmark_contamination, plain_sql.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["exact_duplicates", "near_duplicates", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        actual = query(spark, medium_dir)
        assert actual.columns == expected.columns
        assert (
            as_multiset(actual) == as_multiset(expected.fetchall()) != as_multiset([])
        )
