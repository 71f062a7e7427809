import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hostmart.session import start_session
from hostmart.sources.warehouse import Warehouse
from tests.made_up import write_edge_case_sources, write_sources_without_listings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(
        "hostmart-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small dataset plus synthetic edge-case rows."""
    return write_edge_case_sources(small_dir, tmp_path_factory.mktemp("odd"), seed=7)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the lookup tables but no listing rows or files."""
    return write_sources_without_listings(small_dir, tmp_path_factory.mktemp("empty"))


def _test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
