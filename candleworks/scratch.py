"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from candleworks.errors import JobError
from candleworks.session import changed_settings, is_local
from candleworks.sources.folders import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise JobError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="candleworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the checkpoint directory. It is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).make_temporary(
        f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for reuse by multiple downstream steps."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def preserve_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Preserve the partitioning of DataFrames materialized in this block, avoiding later shuffles on the same keys.

    Checkpoints only retain partitioning with AQE disabled, so the block must not contain joins that need skew handling.
    """
    return changed_settings(spark, {"spark.sql.adaptive.enabled": "false"})
