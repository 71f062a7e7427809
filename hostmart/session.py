"""SparkSession setup, partition tuning and concurrent job submission."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression costs more than planning the wide models.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Listing rows take roughly 20x their on-disk size in memory.
SPLIT_BYTES = 16 * 1024 * 1024
STORED_BYTES_PER_PARTITION = 8 * 1024 * 1024


def start_session(
    app_name: str = "hostmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Set master and resources via spark-submit or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def tune_partitioning(spark: SparkSession, stored_bytes: int) -> None:
    """Scale input and shuffle partition counts with the listing table's size so that sorts do not spill.

    Spark reads these settings at execution time, so they stay set on the session. Partitions are only made smaller.
    """
    if stored_bytes > SPLIT_BYTES * spark.sparkContext.defaultParallelism:
        split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        spark.conf.set(
            "spark.sql.files.maxPartitionBytes", min(split_bytes, SPLIT_BYTES)
        )
    num_partitions = stored_bytes // STORED_BYTES_PER_PARTITION
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Submit independent Spark jobs concurrently, wait for all, and return their results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
