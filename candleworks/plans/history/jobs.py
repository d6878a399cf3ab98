"""Idempotent jobs that load bars into the history table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.times import minute_of_day, wall_clock
from candleworks.market import BAR_KEY, OHLCV
from candleworks.operators.bars import with_partition_columns
from candleworks.operators.keyed import first_by_key
from candleworks.plans.collector.calendar import regular_labels
from candleworks.plans.history.merge import (
    HISTORY_COLUMNS,
    CreatedAt,
    Merge,
    is_date_of,
    latest_staged,
    merge_into,
    open_history,
)
from candleworks.plans.master.targets import get_collection_targets
from candleworks.plans.quotes.bars import build_quote_bars
from candleworks.scratch import materialize
from candleworks.sources.tables import HISTORY, MASTER, QUOTES, SESSIONS, STAGING


def import_bars(spark: SparkSession, *, bars: str, table: str) -> dict:
    """Load exported bars into a date-partitioned history or lake table, overwriting the affected partitions."""
    return {"days": open_history(spark, table).replace_days(HISTORY.read(spark, bars))}


def upsert_history(
    spark: SparkSession,
    *,
    staging: str,
    history: str,
    created_at: CreatedAt = "last_changed",
) -> Merge:
    """Upsert the staged bars into the history table."""
    return merge_into(
        open_history(spark, history),
        latest_staged(STAGING.read(spark, staging)),
        created_at,
    )


def insert_missing_bars(
    spark: SparkSession, *, staging: str, history: str
) -> DataFrame:
    """Append the staged bars whose key is new, and return them. Existing files are not rewritten."""
    table = open_history(spark, history)
    staged = STAGING.read(spark, staging)
    bars = first_by_key(staged, BAR_KEY, "stage_id")
    if table.exists:
        existing_bars = table.read(table.days_holding(is_date_of(staged))).join(
            staged, BAR_KEY, "left_semi"
        )
        bars = bars.join(
            existing_bars.select(*BAR_KEY).distinct(), BAR_KEY, "left_anti"
        )
    return table.append(with_partition_columns(bars).select(*HISTORY_COLUMNS))


def backfill_history(
    spark: SparkSession,
    *,
    quotes: str,
    master: str,
    sessions: str,
    history: str,
    run_time: datetime,
    first_day: date = date.min,
    last_day: date = date.max,
) -> Merge:
    """Rebuild the target assets' regular-session bars from the quote feed, including late quotes, and upsert them."""
    targets = get_collection_targets(MASTER.read(spark, master))
    target_quotes = QUOTES.read(spark, quotes, first_day, last_day).join(
        targets, "asset_code", "left_semi"
    )
    bars = (
        build_quote_bars(target_quotes)
        .filter(F.array_contains(regular_labels(), minute_of_day("market_time")))
        .join(
            SESSIONS.read(spark, sessions),
            F.expr("date(market_time) = market_date"),
            "left_semi",
        )
        .join(targets, "asset_code")
        .select(*BAR_KEY, *OHLCV, wall_clock(run_time).alias("created_at"))
    )
    return merge_into(open_history(spark, history), materialize(bars))
