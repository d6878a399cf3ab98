"""Incremental file ingestion: read only the log files that a recurring job has not fully processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.times import wall_clock
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import Source

_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class UnreadFiles:
    """Incremental reader that skips files recorded in a state table. Modified files are treated as unprocessed.

    The state table holds one ID per file, so it is smaller than Spark's own file listing. Spark pushes file metadata
    filters down to that listing, so processed files are never opened.
    """

    def __init__(
        self, spark: SparkSession, source: Source, location: str, state_location: str
    ):
        self._source = source
        self._record = StoredTable(spark, state_location)
        self._rows = source.scan(spark, location).selectExpr(
            "*", f"{_FILE_ID} AS file_id"
        )
        processed_ids = (
            self._record.read().toArrow()["file_id"].to_pylist()
            if self._record.exists
            else []
        )
        if processed_ids:
            self._rows = self._rows.filter(
                f"file_id NOT IN ({', '.join(map(str, processed_ids))})"
            )

    def rows(self) -> DataFrame:
        return self._rows.select(*self._source.columns)

    def mark_read(self, through: datetime) -> None:
        """Mark files with no rows after `through` as processed. The rest still contain rows for a later run."""
        max_times_df = self._rows.groupBy("file_id").agg(
            F.max(self._source.time).alias("newest")
        )
        processed_df = max_times_df.filter(
            F.col("newest") <= wall_clock(through)
        ).select("file_id")
        self._record.replace(
            processed_df.union(self._record.read()).repartition(1)
            if self._record.exists
            else processed_df
        )
