"""Append-only, merge-on-read streaming tables, so each micro-batch writes only its own changes.

Readers reduce the entries to the current state. Compaction persists that state without changing query results.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.operators.keyed import first_by_key
from candleworks.plans.trading.events import add_positions
from candleworks.sources.stored import StoredTable

JournalKind = Literal["prices", "alerts", "positions", "outcomes"]


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts by band and direction, keeping the earliest quote and summing the breach counts."""
    group_keys = ["band_id", "direction", "asset_code"]
    return (
        alerts.groupBy(*group_keys)
        .agg(
            F.expr("min(struct(quote_time, quote_id, close_price)) AS first"),
            F.expr("sum(breaches) AS breaches"),
        )
        .select(
            *group_keys,
            "first.quote_id",
            "first.quote_time",
            "first.close_price",
            "breaches"
        )
    )


def numbered(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a `batch_id` column so that entries supersede those of earlier batches instead of accumulating."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


# Each reducer is idempotent, preserves the columns, and returns one row per key.
_JOURNAL_REDUCERS: dict[JournalKind, Callable[[DataFrame], DataFrame]] = {
    "prices": lambda df: first_by_key(df, ["asset_code"], F.desc("batch_id")),
    "alerts": merge_alerts,
    "positions": add_positions,
    "outcomes": lambda df: first_by_key(df, ["signal_id"], F.desc("batch_id")).filter(
        "outcome IS NOT NULL"
    ),
}


def read_journal(spark: SparkSession, *, kind: JournalKind, table: str) -> DataFrame:
    """Read the current prices, alerts, positions or signal outcomes from a journal table."""
    return _JOURNAL_REDUCERS[kind](StoredTable(spark, table).read()).drop("batch_id")


def compact_journal(spark: SparkSession, *, kind: JournalKind, table: str) -> None:
    """Compact a journal table to one row per key. Run it while the stream is stopped, such as after market close."""
    journal = StoredTable(spark, table)
    journal.replace(_JOURNAL_REDUCERS[kind](journal.read()))
