"""Gate checks for price collection and asset master refreshes, and detection of missed scheduler runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.times import at_minute, floor_time, minute_of_day
from candleworks.market import CLOSING_PRINT_MINUTE, LAST_CONTINUOUS_MINUTE, MARKET_OPEN
from candleworks.plans.collector.calendar import (
    regular_labels,
    filter_sessions_to_range,
)
from candleworks.plans.collector.schedule import Schedule

# The asset master is refreshed at 08:10, with retries until 08:55 on failure. Values are minutes after midnight.
MASTER_REFRESH_MINUTE = 8 * 60 + 10
LAST_MASTER_RETRY_MINUTE = 8 * 60 + 55

# Each gate maps reason codes to conditions. Rules are evaluated in order, and the first match applies.
_SLOT_RULES = {"missing_schedule_slot": "slot IS NULL"}
_CALENDAR_RULES = {
    **_SLOT_RULES,
    "missing_calendar_row": "is_market_open IS NULL",
    "not_a_trading_day": "is_market_open = 0",
}
MARKET_WINDOW_RULES = {
    **_CALENDAR_RULES,
    "closing_correction": "is_closing_slot",
    "outside_market_window": f"minute NOT BETWEEN {MARKET_OPEN} AND {CLOSING_PRINT_MINUTE}",
    "closing_duplicate_window_1521_1529": f"minute > {LAST_CONTINUOUS_MINUTE} AND minute < {CLOSING_PRINT_MINUTE}",
    "market_window": "true",
}
MASTER_READY_RULES = {
    **_SLOT_RULES,
    "before_ohlcv_window_0900": f"minute < {MARKET_OPEN}",
    "no_asset_master_rows": "master_updated_at IS NULL",
    "asset_master_updated_today": "master_is_fresh",
    "asset_master_stale": "true",
}
MASTER_REFRESH_RULES = {
    **_CALENDAR_RULES,
    "asset_master_schedule_0810": f"minute = {MASTER_REFRESH_MINUTE}",
    "outside_asset_master_window": f"minute NOT BETWEEN {MASTER_REFRESH_MINUTE} AND {LAST_MASTER_RETRY_MINUTE}",
    "asset_master_already_updated_today": "master_is_fresh",
    "asset_master_retry_before_0900": "true",
}


def _evaluate_rules(rules: dict[str, str]) -> Column:
    cases = (f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items())
    return F.expr(f"CASE {' '.join(cases)} END")


def _with_run_context(
    runs: DataFrame, calendar: DataFrame, schedule: Schedule
) -> DataFrame:
    in_post_close_window = F.col("minute").between(
        CLOSING_PRINT_MINUTE + 1, CLOSING_PRINT_MINUTE + schedule.step
    )
    return (
        runs.withColumn("slot", schedule.slot("logical_ts"))
        .withColumns(
            {"market_date": F.to_date("slot"), "minute": minute_of_day("slot")}
        )
        .withColumn(
            "is_closing_slot", in_post_close_window & F.lit(schedule.closing_slot)
        )
        .withColumn("master_is_fresh", F.expr("date(master_updated_at) >= market_date"))
        .join(calendar.select("market_date", "is_market_open"), "market_date", "left")
    )


def price_gates(
    runs: DataFrame, calendar: DataFrame, schedule: Schedule = Schedule()
) -> DataFrame:
    """Determine whether each run may collect prices, based on trading hours and asset master freshness."""
    in_window = "window_reason IN ('market_window', 'closing_correction')"
    return _with_run_context(runs, calendar, schedule).select(
        "run_id",
        "slot",
        _evaluate_rules(MARKET_WINDOW_RULES).alias("window_reason"),
        _evaluate_rules(MASTER_READY_RULES).alias("master_reason"),
        F.expr(
            f"{in_window} AND master_reason = 'asset_master_updated_today' AS allowed"
        ),
    )


def master_gate(
    runs: DataFrame, calendar: DataFrame, schedule: Schedule = Schedule()
) -> DataFrame:
    """Determine whether each run should refresh the asset master, with a reason code."""
    return _with_run_context(runs, calendar, schedule).select(
        "run_id",
        "slot",
        _evaluate_rules(MASTER_REFRESH_RULES).alias("reason"),
        F.expr(
            "reason IN ('asset_master_schedule_0810', 'asset_master_retry_before_0900') AS allowed"
        ),
    )


def find_missed_slots(
    runs: DataFrame, sessions: DataFrame, schedule: Schedule = Schedule()
) -> DataFrame:
    """Return scheduled slots that had no run, each with the first later run whose lookback window covers it."""
    slot = F.coalesce(
        schedule.slot("logical_ts"), floor_time("started_at", schedule.step)
    )
    executed_slots = runs.select(
        slot.alias("slot"), slot.alias("served_slot")
    ).distinct()
    recovery_window = (
        Window.partitionBy("market_date")
        .orderBy("minute")
        .rangeBetween(0, schedule.horizon)
    )
    return (
        filter_sessions_to_range(sessions, runs, F.to_date("started_at"))
        .withColumn("minute", F.explode(regular_labels()))
        .filter(F.col("minute") % schedule.step == 0)
        .withColumn("slot", at_minute("market_date", "minute"))
        .join(executed_slots, "slot", "left")
        .withColumn("healed_by", F.min("served_slot").over(recovery_window))
        .filter("served_slot IS NULL")
        .selectExpr("slot", "healed_by", "healed_by IS NULL AS needs_backfill")
    )
