"""One-off runs of the streaming jobs that replay the deliveries in `data_dir` into a temporary warehouse.

Each stream stops after every replay batch and restarts from its checkpoint for the next one.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hostmart import session
from hostmart.operators.joins import estimated_bytes
from hostmart.sources.scratch import new_scratch_path
from hostmart.sources.source_files import DELIVERIES, read_table
from hostmart.sources.warehouse import Warehouse
from hostmart.streaming import jobs
from hostmart.streaming.activity import get_activity_table
from hostmart.streaming.inbox import Inbox
from hostmart.streaming.presence import read_presence
from hostmart.streaming.versions import read_versions

REPLAY_BATCHES = 3


def stream_load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load stream and return the raw listing table, including each retained row's arrival metadata."""
    return (
        _replay_deliveries(spark, data_dir, jobs.start_listing_load)
        .raw("listing")
        .read()
        .drop("scrape_month")
    )


def stream_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history stream and return the SCD Type 2 listing history, including late-arriving rows."""
    return read_versions(
        _replay_deliveries(spark, data_dir, jobs.start_listing_history)
    )


def stream_area_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the activity stream and return monthly activity, price range, stays and revenue per neighbourhood."""
    start_job = partial(
        jobs.start_area_activity, lga_codes=read_table(spark, data_dir, "lga_codes")
    )
    return get_activity_table(_replay_deliveries(spark, data_dir, start_job)).read()


def stream_listing_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the presence stream and return each listing's continuous periods on the market."""
    source_bytes = estimated_bytes(read_table(spark, data_dir, DELIVERIES))
    # Use one state partition per input split of a replay batch so the sorts around the stateful operator do not spill.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        source_bytes // (REPLAY_BATCHES * session.SPLIT_BYTES),
    )
    return read_presence(
        _replay_deliveries(
            spark,
            data_dir,
            partial(jobs.start_listing_presence, state_partitions=num_partitions),
        )
    )


def _replay_deliveries(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[Warehouse, Inbox], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    inbox = Inbox(
        spark,
        new_scratch_path(spark, "inbox"),
        archive=new_scratch_path(spark, "archive"),
    )
    for _ in inbox.replay(read_table(spark, data_dir, DELIVERIES), REPLAY_BATCHES):
        start_job(warehouse, inbox).awaitTermination()
    return warehouse
