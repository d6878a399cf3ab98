"""The entry point that the scheduler invokes every few minutes. Gate checks determine which steps run."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.times import to_naive_utc
from candleworks.market import BAR_MINUTES, BARS_PER_RUN, MARKET_ZONE
from candleworks.plans.collector.gates import master_gate, price_gates
from candleworks.plans.collector.jobs import fetch_snapshot
from candleworks.plans.collector.schedule import Schedule
from candleworks.plans.history.jobs import upsert_history
from candleworks.plans.master.listing import refresh_master
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import CALENDAR


def _build_current_run(master: StoredTable, logical_time: datetime) -> DataFrame:
    """Build the single-row gate input for this run. `master_updated_at` is null until the first master refresh."""
    master_df = (
        master.read()
        if master.exists
        else master.spark.sql("SELECT CAST(NULL AS timestamp_ntz) AS updated_at")
    )
    freshness = master_df.agg(F.max("updated_at").alias("master_updated_at"))
    return freshness.withColumns(
        {"run_id": F.lit(0), "logical_ts": to_naive_utc(logical_time)}
    )


def run_collection_cycle(
    spark: SparkSession,
    *,
    logical_time: datetime,
    calendar: str,
    responses: str,
    universe: str,
    master: str,
    staging: str,
    history: str,
    quarantine: str,
    step: int = BAR_MINUTES,
    bars: int = BARS_PER_RUN,
    market_zone: str = MARKET_ZONE,
    closing_slot: bool = False,
) -> dict:
    """Run one scheduled cycle: refresh the asset master before the open, or collect and merge bars in trading hours.

    The returned report includes each gate's reason code. A refresh fails unless there is a listing from the same day,
    so a stale listing is never treated as fresh and the next run retries. With `closing_slot`, the first run after the
    close is also allowed to collect, which corrects the closing bar.
    """
    schedule = Schedule(step, bars, market_zone, closing_slot)
    run = _build_current_run(StoredTable(spark, master), logical_time)
    calendar_df = CALENDAR.read(spark, calendar)
    refresh_gate = master_gate(run, calendar_df, schedule).first()
    price_gate = price_gates(run, calendar_df, schedule).first()
    report = {
        "slot": price_gate.slot,
        "refresh_reason": refresh_gate.reason,
        "window_reason": price_gate.window_reason,
        "master_reason": price_gate.master_reason,
    }
    if refresh_gate.allowed:
        midnight = datetime.combine(refresh_gate.slot, time())
        report["master"] = refresh_master(
            spark,
            responses=responses,
            universe=universe,
            master=master,
            run_time=refresh_gate.slot,
            listed_since=midnight,
        )
    if price_gate.allowed:
        locations = {
            "responses": responses,
            "master": master,
            "staging": staging,
            "quarantine": quarantine,
        }
        schedule_kwargs = {
            "step": step,
            "bars": bars,
            "market_zone": market_zone,
            "closing_slot": closing_slot,
        }
        report["snapshot"] = fetch_snapshot(
            spark, logical_time=logical_time, **schedule_kwargs, **locations
        )
        report["history"] = upsert_history(
            spark, staging=staging, history=history
        ).report
    return report
