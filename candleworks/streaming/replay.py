"""Replay a recorded table through a streaming query, for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleworks.functions.times import to_microseconds
from candleworks.scratch import create_scratch_folder
from candleworks.sources.folders import Folder


def replay(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[str], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Split rows into roughly equal batches ordered by `arrival_col`, and run the stream to completion after each.

    `start_query` takes the input directory and returns a query that terminates on its own. Each batch therefore
    also restarts the stream from its checkpoint.
    """
    spark = df.sparkSession
    work_dir = create_scratch_folder(spark, "replay")
    staging_dir = Folder(spark, f"{work_dir}/waiting")
    input_dir = Folder(spark, f"{work_dir}/inbox")
    arrival_us = to_microseconds(arrival_col)
    upper_bounds = df.agg(
        F.percentile_approx(
            arrival_us, [i / num_batches for i in range(1, num_batches + 1)], 1000
        )
    ).first()[0]
    if upper_bounds is None:
        df.write.parquet(f"{staging_dir.location}/batch=0")
    else:
        batch_index = sum(
            ((arrival_us > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
        )
        df.withColumn("batch", batch_index).write.partitionBy("batch").parquet(
            staging_dir.location
        )
    staged_partitions = set(staging_dir.names())
    for partition in (f"batch={i}" for i in range(num_batches)):
        if partition in staged_partitions:
            staging_dir.hand_over(partition, input_dir)
            start_query(input_dir.location).awaitTermination()
