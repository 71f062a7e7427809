from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from hostmart.errors import ConcurrentWriteError, HostmartError, TableNotFoundError
from hostmart.sources.scratch import new_scratch_path
from hostmart.sources.stored_table import StoredTable
from tests.compare import assert_same_rows
from tests.made_up import make_df


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path / "a table"), partition_by="part")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, list(values), "part string, n int")


def test_read_requires_published_table(open_table, rows):
    with pytest.raises(TableNotFoundError):
        open_table().read()
    open_table().replace(rows())
    assert open_table().read().dtypes == rows().dtypes
    assert open_table().read().isEmpty()


def test_appends_accumulate_and_support_incremental_reads(open_table, rows):
    open_table().append(rows(("007", 1)), label="first")
    assert_same_rows(
        open_table().append(rows(("007", 2), ("b/c", 3))), [("007", 2), ("b/c", 3)]
    )
    table = open_table()
    assert_same_rows(table.read(), [("007", 1), ("007", 2), ("b/c", 3)])
    assert_same_rows(table.read(after_version=1), [("007", 2), ("b/c", 3)])
    assert table.has_write("first") and not table.has_write("second")


def test_only_partitions_with_new_rows_are_replaced(open_table, rows):
    open_table().replace(rows(("a", 1), ("b", 2)))
    open_table().replace_partitions(rows(("b", 3), ("c", 4)))
    assert_same_rows(open_table().read(), [("a", 1), ("b", 3), ("c", 4)])


def test_replace_preserves_snapshot_isolation(open_table, rows):
    original_df = open_table().replace(rows(("a", 1)))
    open_table().replace(original_df.withColumn("n", col("n") + 1))
    assert_same_rows(original_df, [("a", 1)])
    assert_same_rows(open_table().read(), [("a", 2)])
    (superseded_path,) = open_table().superseded_writes()
    assert superseded_path.rpartition("/")[2] in original_df.inputFiles()[0]


def test_failed_write_leaves_table_unchanged(open_table, rows):
    original_df = open_table().replace(rows(("a", 1), ("b", 2)))
    with pytest.raises(PySparkException):
        open_table().replace(
            original_df.selectExpr("part", "if(n = 2, raise_error('stop'), n) AS n")
        )
    assert_same_rows(open_table().read(), [("a", 1), ("b", 2)])


def test_second_concurrent_writer_fails(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(rows(("a", 1)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(rows(("a", 2)))
    assert_same_rows(open_table().read(), [("a", 1)])


def test_cluster_requires_shared_scratch_directory():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(HostmartError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=fake_context), "rows")
