"""Streaming queries over incoming broker responses."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleworks.functions.times import floor_time, seconds_between
from candleworks.market import BAR_KEY, BAR_MINUTES
from candleworks.operators.bars import with_partition_columns
from candleworks.operators.keyed import first_by_key
from candleworks.plans.collector.charts import IS_VALID, build_quarantine_records
from candleworks.plans.collector.jobs import (
    classify_charts,
    open_quarantine,
    parse_charts,
    build_target_bars,
)
from candleworks.plans.collector.responses import SUCCEEDED, with_status
from candleworks.plans.history.merge import HISTORY_COLUMNS, open_history
from candleworks.plans.master.targets import get_collection_targets
from candleworks.scratch import materialize
from candleworks.session import run_concurrently
from candleworks.sources.stored import StoredTable, collect_distinct_days
from candleworks.sources.tables import MASTER, RESPONSES
from candleworks.streaming.batches import merge_by_hour, start_stream

HEALTH_WINDOW_MINUTES = 30


def _get_affected_days(
    df: DataFrame, time_col: str, lookback_minutes: int
) -> list[date]:
    days = df.selectExpr(
        f"explode(array(date({time_col}), date({time_col} - INTERVAL {lookback_minutes} MINUTES))) AS day"
    )
    return collect_distinct_days(days, "day")


def _compute_batch_metrics(
    charts: DataFrame, chart_rows: DataFrame, batch_id: int
) -> DataFrame:
    combined = charts.select("status").unionByName(
        chart_rows.select("quote_time", "reason"), allowMissingColumns=True
    )
    return combined.selectExpr(
        f"{batch_id}L AS batch_id",
        "count(status) AS responses",
        f"count_if(NOT {SUCCEEDED}) AS failed_responses",
        f"count_if({IS_VALID}) AS price_rows",
        "count(reason) AS invalid_rows",
    )


def _get_latest_bars(stored: DataFrame, offers: DataFrame) -> DataFrame:
    combined = offers.unionByName(stored, allowMissingColumns=True)
    return first_by_key(
        combined,
        BAR_KEY,
        F.desc("created_at"),
        F.desc("fetched_at"),
        F.desc("response_id"),
    )


def collect_responses(
    spark: SparkSession,
    *,
    responses: str,
    master: str,
    history: str,
    quarantine: str,
    batch_log: str,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Upsert the target assets' bars into the history table as chart responses arrive.

    Each stored bar records its source response, so a late-arriving chart cannot overwrite a bar from a newer run.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = open_history(spark, history)
        targets = get_collection_targets(MASTER.read(spark, master))
        charts = classify_charts(batch_df, targets)
        chart_rows = parse_charts(charts.filter(SUCCEEDED))
        bars = build_target_bars(chart_rows, targets).withColumnRenamed(
            "slot", "created_at"
        )
        bar_updates = with_partition_columns(bars).select(
            *HISTORY_COLUMNS, "fetched_at", "response_id"
        )
        run_concurrently(
            spark,
            lambda: merge_by_hour(table, materialize(bar_updates), _get_latest_bars),
            lambda: open_quarantine(spark, quarantine).append_once(
                build_quarantine_records(charts, chart_rows), batch_id
            ),
            lambda: StoredTable(spark, batch_log).append_once(
                _compute_batch_metrics(charts, chart_rows, batch_id), batch_id
            ),
        )

    return start_stream(
        RESPONSES.stream(spark, responses), process_batch, checkpoint, follow
    )


def compute_partial_call_counts(responses: DataFrame) -> DataFrame:
    """Pre-aggregate responses into five-minute buckets. Failures are grouped by asset to allow a distinct count."""
    return (
        with_status(responses)
        .groupBy(
            "endpoint",
            floor_time("fetched_at", BAR_MINUTES).alias("period"),
            F.to_date("fetched_at").alias("fetched_date"),
            F.expr(f"if({SUCCEEDED}, NULL, asset_code) AS failed_asset"),
        )
        .agg(
            F.expr("count(*) AS calls"),
            F.expr(f"count_if(NOT {SUCCEEDED}) AS failed"),
            F.max(seconds_between("slot", "fetched_at")).alias("delay"),
        )
    )


def _window_starts(period_col: str) -> Column:
    earliest_start = (
        f"{period_col} - INTERVAL {HEALTH_WINDOW_MINUTES - BAR_MINUTES} MINUTES"
    )
    return F.expr(
        f"sequence({earliest_start}, {period_col}, INTERVAL {BAR_MINUTES} MINUTES)"
    )


def aggregate_health_windows(partial_counts: DataFrame) -> DataFrame:
    """Aggregate partial counts into 30-minute sliding windows."""
    return (
        partial_counts.withColumn("window_start", F.explode(_window_starts("period")))
        .groupBy("endpoint", "window_start")
        .agg(
            F.expr("sum(calls) AS calls"),
            F.expr("sum(failed) AS failed"),
            F.expr("sum(failed) / sum(calls) AS failure_rate"),
            F.expr("count(DISTINCT failed_asset) AS failed_assets"),
            F.expr("max(delay) AS max_delay_seconds"),
        )
    )


def monitor_feed_health(
    spark: SparkSession,
    *,
    responses: str,
    windows: str,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Maintain the broker's failure rate and maximum latency per endpoint over a 30-minute sliding window."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table = StoredTable(
            spark, f"{checkpoint}/tallies", partition_by="fetched_date"
        )
        affected_days, _ = run_concurrently(
            spark,
            lambda: _get_affected_days(batch_df, "fetched_at", HEALTH_WINDOW_MINUTES),
            lambda: state_table.append_once(
                compute_partial_call_counts(batch_df), batch_id
            ),
        )
        # A day's last windows extend past midnight, so read the next day's partition too.
        days_to_read = [
            day
            for day in state_table.days()
            if any(0 <= (day - affected).days <= 1 for affected in affected_days)
        ]
        metrics = aggregate_health_windows(state_table.read(days_to_read)).withColumn(
            "window_date", F.to_date("window_start")
        )
        table = StoredTable(spark, windows, partition_by="window_date")
        table.replace_days(metrics.filter(F.col("window_date").isin(affected_days)))

    return start_stream(
        RESPONSES.stream(spark, responses), process_batch, checkpoint, follow
    )
