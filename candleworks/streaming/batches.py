"""Shared streaming helpers: query startup, exactly-once ledger writes, and bar merging."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleworks.functions.times import floor_time
from candleworks.session import changed_settings, is_local
from candleworks.sources.stored import StoredTable


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session settings that a streaming query should inherit at startup."""
    # In update mode, a micro-batch with no new files produces no output.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if is_local(spark):
        # Each state store partition commits files on every micro-batch, so use one per core in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    follow: bool,
) -> StreamingQuery:
    """Start an update-mode `foreachBatch` query. Unless `follow` is set, it stops after processing available files."""
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )
    with changed_settings(
        stream_df.sparkSession, _get_stream_settings(stream_df.sparkSession)
    ):
        return (writer if follow else writer.trigger(availableNow=True)).start()


def deduplicate_across_batches(
    ledger: StoredTable, df: DataFrame, key: str, batch_id: int, batch_df: DataFrame
) -> DataFrame:
    """Append rows not seen in earlier batches to the ledger and return them. A replayed batch returns the same rows.

    `df` must already be distinct. Duplicates are identical, so only the partitions and key range in `batch_df` are
    read. Pass `df` itself as `batch_df` or, if `df` is expensive to compute, the micro-batch it was derived from.
    """
    if ledger.exists:
        days, min_key, max_key = batch_df.agg(
            F.collect_set(ledger.partition_by), F.min(key), F.max(key)
        ).first()
        existing_df = ledger.read(days).filter(F.col(key).between(min_key, max_key))
        if ledger.has_applied(batch_id):
            return existing_df.filter(F.col("batch_id") == batch_id)
        df = df.join(existing_df, key, "left_anti")
    return ledger.append(
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
        regroup=False,
        progress=batch_id,
    )


def merge_by_hour(
    table: StoredTable,
    bars_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Merge already materialized bars with existing rows using `merge_fn`, rewriting only the affected hours."""
    affected_hours = {
        hour
        for (hour,) in bars_df.select(floor_time("market_time", 60))
        .distinct()
        .collect()
    }
    stale_folders = table.folders_holding(affected_hours.__contains__)
    table.replace_by_hour(
        merge_fn(
            table.read_folders(stale_folders) if stale_folders else bars_df.limit(0),
            bars_df,
        ),
        stale_folders,
    )
