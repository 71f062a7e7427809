"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hostmart.errors import HostmartError
from hostmart.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
COMPRESSION = "zstd"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is accessible to all executors and deleted when the application exits."""
    return f"{_get_app_scratch_dir(spark, _get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to scratch space as Parquet and read it back, so that it is computed only once.

    This truncates the lineage, enables column pruning downstream, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise HostmartError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hostmart-"))
    return sc.getCheckpointDir()


@functools.lru_cache(maxsize=16)
def _get_app_scratch_dir(spark: SparkSession, shared_folder: str) -> str:
    return FileSystem(spark, shared_folder).make_temporary_folder(
        shared_folder, "hostmart"
    )
