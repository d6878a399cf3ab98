"""Entry points that run the collector's jobs and reports against a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candleworks.market import OHLCV
from candleworks.plans.collector import calendar, charts, gates, jobs, reports
from candleworks.plans.collector.responses import triage_responses
from candleworks.plans.collector.revisions import audit_against_feed, describe_revisions
from candleworks.plans.master.targets import get_collection_targets
from candleworks.scratch import materialize, create_scratch_folder
from candleworks.sources.json_lines import write_json_lines
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import MASTER, QUOTES, RESPONSES, RUNS, SESSIONS

CALENDAR_RUN_TIME = datetime(2026, 6, 19, 7, 0)
CLOSING_RUN_LOGICAL_TIME = datetime(2026, 6, 19, 6, 25)
AFTER_CLOSE_LOGICAL_TIME = datetime.fromisoformat("2026-06-19T02:30:00-04:00")


def _load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_collection_targets(MASTER.load(spark, data_dir))


def _build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.build_calendar(
        SESSIONS.load(spark, data_dir), *calendar.year_range(CALENDAR_RUN_TIME.date())
    )


def calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yearly calendar load and return the stored table, with one row per day."""
    calendar_path = create_scratch_folder(spark, "calendar")
    calendar.load_calendar(
        spark,
        sessions=SESSIONS.path(data_dir),
        calendar=calendar_path,
        run_time=CALENDAR_RUN_TIME,
    )
    return StoredTable(spark, calendar_path).read()


def ohlcv_run_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each scheduler run is allowed to collect prices, with the reasons."""
    return gates.price_gates(
        RUNS.load(spark, data_dir), _build_calendar(spark, data_dir)
    )


def master_refresh_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each scheduler run refreshes the asset master, with the reason."""
    return gates.master_gate(
        RUNS.load(spark, data_dir), _build_calendar(spark, data_dir)
    )


def missed_slot_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled slots that never ran, flagging those that need a backfill."""
    return gates.find_missed_slots(
        RUNS.load(spark, data_dir), SESSIONS.load(spark, data_dir)
    )


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses as JSON Lines, partition them by outcome, and return each one's status and list size."""
    work_dir = create_scratch_folder(spark, "triage")
    write_json_lines(RESPONSES.load(spark, data_dir), f"{work_dir}/landed.jsonl")
    triaged = triage_responses(
        spark, responses=f"{work_dir}/landed.jsonl", output=f"{work_dir}/sorted"
    )
    return triaged.select(
        "response_id", "endpoint", "status", "list_key", "elements", "object_elements"
    )


def price_rows_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the valid price rows from all successful chart responses."""
    valid_rows = charts.successful_chart_rows(RESPONSES.load(spark, data_dir)).filter(
        charts.IS_VALID
    )
    return valid_rows.select(
        "response_id", "list_position", "asset_code", "quote_time", *OHLCV
    )


def price_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the chart elements that fail price row validation."""
    quarantine_path = create_scratch_folder(spark, "quarantine")
    rejected = jobs.quarantine_price_rows(
        spark, responses=RESPONSES.path(data_dir), quarantine=quarantine_path
    )
    return rejected.select(
        "response_id", "list_position", "asset_code", "slot", "reason", "field_name"
    )


def price_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each of the broker's source keys supplied each field, per day."""
    return charts.count_key_usage(
        charts.successful_chart_rows(RESPONSES.load(spark, data_dir))
    )


def ohlcv_snapshot_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the snapshot for the day's closing run and return the staging table."""
    work_dir = create_scratch_folder(spark, "snapshot")
    jobs.fetch_snapshot(
        spark,
        logical_time=CLOSING_RUN_LOGICAL_TIME,
        responses=RESPONSES.path(data_dir),
        master=MASTER.path(data_dir),
        staging=f"{work_dir}/staging",
        quarantine=f"{work_dir}/quarantine",
    )
    return StoredTable(spark, f"{work_dir}/staging").read().drop("stage_id")


def _replay_all_runs(spark: SparkSession, data_dir: str) -> str:
    work_dir = create_scratch_folder(spark, "replay")
    jobs.replay_collection(
        spark,
        runs=RUNS.path(data_dir),
        sessions=SESSIONS.path(data_dir),
        master=MASTER.path(data_dir),
        responses=RESPONSES.path(data_dir),
        history=f"{work_dir}/history",
        staging=f"{work_dir}/staging",
        quarantine=f"{work_dir}/quarantine",
        gate_log=f"{work_dir}/gate_log",
    )
    return work_dir


def market_collection_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all scheduler runs into an empty history table and return it."""
    return StoredTable(spark, f"{_replay_all_runs(spark, data_dir)}/history").read()


def closing_slot_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that an extra post-close run leaves unchanged, updates or inserts in the history table."""
    work_dir = _replay_all_runs(spark, data_dir)
    return jobs.correct_closing_bars(
        spark,
        logical_time=AFTER_CLOSE_LOGICAL_TIME,
        responses=RESPONSES.path(data_dir),
        master=MASTER.path(data_dir),
        history=f"{work_dir}/history",
        quarantine=f"{work_dir}/quarantine",
    )


def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the targets, bars, fetch errors, invalid rows and missing labels of each run."""
    responses = RESPONSES.load(spark, data_dir)
    coverage = reports.compute_chart_coverage(charts.effective_chart_rows(responses))
    return reports.compute_run_counters(
        reports.get_chart_slots(responses), coverage, _load_targets(spark, data_dir)
    )


def run_error_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five affected asset codes and the total affected, per run and error kind."""
    responses = RESPONSES.load(spark, data_dir)
    coverage = materialize(
        reports.compute_chart_coverage(charts.effective_chart_rows(responses))
    )
    return reports.sample_errors(
        reports.get_chart_slots(responses), coverage, _load_targets(spark, data_dir)
    )


def missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's expected bars that had no minute data."""
    coverage = reports.compute_chart_coverage(
        charts.effective_chart_rows(RESPONSES.load(spark, data_dir))
    )
    return reports.list_missing_labels(coverage, _load_targets(spark, data_dir))


def unhealed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that need to be refetched because no successful call covered them."""
    return reports.find_uncovered_labels(
        RESPONSES.load(spark, data_dir),
        _load_targets(spark, data_dir),
        SESSIONS.load(spark, data_dir),
    )


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how later runs revised each provisional bar."""
    return describe_revisions(
        charts.build_chart_bars(
            charts.effective_chart_rows(RESPONSES.load(spark, data_dir))
        )
    )


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's duration, its share of the five-minute cycle and its peak broker request rate."""
    return reports.compute_run_timings(RESPONSES.load(spark, data_dir))


def collected_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collected bars that differ from the quote feed or are missing from it."""
    versions = charts.build_chart_bars(
        charts.effective_chart_rows(RESPONSES.load(spark, data_dir))
    )
    return audit_against_feed(versions, QUOTES.load(spark, data_dir))
