"""Gap and freshness checks for bars. Gaps are monitored but never block a load."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.times import wall_clock
from candleworks.market import (
    ASSET_KEY,
    BAR_KEY,
    DAY_LABELS,
    HAS_PRICE,
    HORIZON_MINUTES,
)
from candleworks.operators.keyed import first_by_key
from candleworks.plans.collector.calendar import (
    expected_labels,
    session_labels,
    filter_sessions_to_range,
)


def _count_observed_labels(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count the expected labels that have a bar, per asset and session. A bitmap deduplicates without an extra shuffle."""
    bit_counts = [
        f"bit_count(bit_or(if(label_number div 64 = {word_index}, shiftleft(1L, label_number % 64), 0L)))"
        for word_index in range(len(DAY_LABELS) // 64 + 1)
    ]
    session_bars = bars.select(*BAR_KEY).join(session_labels(sessions), "market_time")
    return session_bars.groupBy("market_date", *ASSET_KEY).agg(
        F.expr(" + ".join(bit_counts)).alias("observed")
    )


def compute_gap_ratios(
    bars: DataFrame, targets: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute the fraction of expected bars missing for each target and each session in the bars' date range."""
    sessions = filter_sessions_to_range(sessions, bars, F.col("partition_date"))
    expected_counts = sessions.agg(
        F.collect_list(
            F.struct("market_date", F.size(expected_labels()).alias("expected"))
        )
    )
    return (
        targets.select(*ASSET_KEY, F.inline(expected_counts.scalar()))
        .join(
            _count_observed_labels(bars, sessions), ["market_date", *ASSET_KEY], "left"
        )
        .fillna(0, "observed")
        .withColumn("gap_ratio", F.expr("try_divide(expected - observed, expected)"))
    )


def compute_daily_gap_ratio(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the fraction of expected bars missing per session, over the assets with at least one bar in it."""
    return (
        _count_observed_labels(bars, sessions)
        .groupBy("market_date")
        .agg(F.avg("observed").alias("observed"))
        .join(sessions, "market_date")
        .select(
            "market_date",
            (1 - F.col("observed") / F.size(expected_labels())).alias("gap_ratio"),
        )
    )


def find_gap_runs(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find each run of consecutive missing bars between two bars of the same asset and session."""
    session_window = Window.partitionBy(
        "asset_code", "asset_type", "market_date"
    ).orderBy("label_number")
    return (
        bars.select(*BAR_KEY)
        .join(session_labels(sessions), "market_time")
        .select(
            *ASSET_KEY,
            F.lag("market_time").over(session_window).alias("gap_after"),
            F.col("market_time").alias("gap_before"),
            (
                F.col("label_number") - F.lag("label_number").over(session_window) - 1
            ).alias("missing_bars"),
        )
        .filter("missing_bars > 0")
    )


def check_freshness(
    bars: DataFrame, targets: DataFrame, master: DataFrame, now: datetime
) -> DataFrame:
    """Return each target's latest priced bar, whether it is too stale to trade on, and the master's last update time."""
    bars_as_of_now = bars.withColumn("now", wall_clock(now)).filter(
        f"{HAS_PRICE} AND market_time <= now"
    )
    latest_bars = first_by_key(
        bars_as_of_now,
        ASSET_KEY,
        F.desc("market_time"),
        F.desc("created_at"),
        F.desc("close_price"),
    )
    return targets.join(latest_bars, ASSET_KEY, "left").select(
        *BAR_KEY,
        "close_price",
        F.expr("(now - market_time) div INTERVAL 1 MINUTE AS age_minutes"),
        F.expr(f"coalesce(age_minutes > {HORIZON_MINUTES}, true) AS stale"),
        master.agg(F.max("updated_at")).scalar().alias("master_updated_at"),
    )
