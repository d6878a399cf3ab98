"""Collector jobs: single-run snapshots and batch replay of multiple runs."""

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.errors import EmptyInputError, InvalidRowsError
from candleworks.functions.times import to_period_index, to_naive_utc, wall_clock
from candleworks.market import BAR_KEY, BAR_MINUTES, BARS_PER_RUN, MARKET_ZONE, OHLCV
from candleworks.operators.bars import with_partition_columns
from candleworks.operators.keyed import broadcast_or_shuffle, first_by_key, is_small
from candleworks.plans.collector.calendar import build_calendar
from candleworks.plans.collector.charts import (
    QUARANTINE_KEY,
    SOURCE_KEY_COLUMNS,
    build_chart_bars,
    parse_chart_rows,
    get_rejected_rows,
    build_quarantine_records,
    successful_chart_rows,
)
from candleworks.plans.collector.gates import price_gates
from candleworks.plans.collector.reports import (
    compute_chart_coverage,
    compute_run_counters,
)
from candleworks.plans.collector.responses import (
    IS_CHART,
    get_latest_successful_charts,
    with_status,
)
from candleworks.plans.collector.revisions import summarize_versions
from candleworks.plans.collector.schedule import Schedule
from candleworks.plans.history.merge import (
    HISTORY_COLUMNS,
    is_date_of,
    merge_into,
    open_history,
)
from candleworks.plans.master.targets import get_collection_targets
from candleworks.scratch import preserve_partitioning, materialize
from candleworks.session import run_concurrently
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import MASTER, RESPONSES, RUNS, SESSIONS


def open_quarantine(spark: SparkSession, location: str) -> StoredTable:
    """Return the quarantine table for failed responses and invalid price rows."""
    return StoredTable(spark, location, partition_by="slot_date")


def classify_charts(responses: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter responses to the targets' charts, add their status, and materialize the result for downstream steps."""
    return materialize(
        with_status(responses.filter(IS_CHART).join(targets, "asset_code", "left_semi"))
    )


def parse_charts(charts: DataFrame) -> DataFrame:
    """Parse successful charts and materialize the rows for reuse in bars, quarantine records and counters."""
    return materialize(parse_chart_rows(charts).drop(*SOURCE_KEY_COLUMNS))


def build_target_bars(
    rows: DataFrame, targets: DataFrame, schedule: Schedule = Schedule()
) -> DataFrame:
    """Build each response's bars and join them to the targets on asset code.

    The join strategy is set explicitly because Spark greatly underestimates the size of the parsed rows.
    """
    return build_chart_bars(rows, schedule).join(
        broadcast_or_shuffle(targets), "asset_code"
    )


def _as_staging(bars: DataFrame) -> DataFrame:
    """Project bars to the staging schema. Keys are unique per snapshot, so the slot alone orders writes for a merge."""
    return bars.select(
        to_period_index("slot").alias("stage_id"),
        *BAR_KEY,
        *OHLCV,
        F.col("slot").alias("created_at"),
    )


def _read_run_responses(
    spark: SparkSession, responses: str, logical_time: datetime, schedule: Schedule
) -> DataFrame:
    (slot,) = (
        spark.sql("VALUES 0").select(schedule.slot(to_naive_utc(logical_time))).first()
    )
    return RESPONSES.read(spark, responses, slot.date(), slot.date()).filter(
        F.col("slot") == wall_clock(slot)
    )


def fetch_snapshot(
    spark: SparkSession,
    *,
    logical_time: datetime,
    responses: str,
    master: str,
    staging: str,
    quarantine: str,
    step: int = BAR_MINUTES,
    bars: int = BARS_PER_RUN,
    market_zone: str = MARKET_ZONE,
    closing_slot: bool = False,
    on_invalid_row: Literal["quarantine", "fail"] = "quarantine",
) -> dict:
    """Overwrite the staging table with the targets' latest bars, built from a single run's charts.

    `logical_time` is the scheduler's timestamp, interpreted as UTC unless it has an offset. A failed chart affects only
    its own target, and by default invalid rows are quarantined individually. If there are no targets or no bars, the
    job fails and the previous snapshot is preserved.
    """
    targets = get_collection_targets(MASTER.read(spark, master))
    if targets.isEmpty():
        raise EmptyInputError(f"the asset master at {master} flags no target")
    schedule = Schedule(step, bars, market_zone, closing_slot)
    charts = classify_charts(
        _read_run_responses(spark, responses, logical_time, schedule), targets
    )
    rows = parse_charts(get_latest_successful_charts(charts))
    if on_invalid_row == "fail" and (
        bad_row := rows.filter("reason IS NOT NULL").first()
    ):
        raise InvalidRowsError(
            f"element {bad_row.list_position} of response {bad_row.response_id}: {bad_row.reason}"
        )
    snapshot = _as_staging(build_target_bars(rows, targets, schedule))
    counters, *_ = run_concurrently(
        spark,
        compute_run_counters(
            charts.select("slot"), compute_chart_coverage(rows, schedule), targets
        ).first,
        lambda: open_quarantine(spark, quarantine).append_new(
            build_quarantine_records(charts, rows), QUARANTINE_KEY
        ),
        lambda: StoredTable(spark, staging).replace(snapshot, allow_empty=False),
    )
    return counters.asDict()


def correct_closing_bars(
    spark: SparkSession,
    *,
    logical_time: datetime,
    responses: str,
    master: str,
    history: str,
    quarantine: str,
    step: int = BAR_MINUTES,
    bars: int = BARS_PER_RUN,
    market_zone: str = MARKET_ZONE,
) -> DataFrame:
    """Process one post-close slot, bypassing the gates, to correct the day's incomplete final bars in the history.

    Returns the run's bars as stored after the merge, each with its merge action and previous close and volume. Stored
    bars are left unchanged for targets whose chart request failed.
    """
    schedule = Schedule(step, bars, market_zone, closing_slot=True)
    table = open_history(spark, history)
    targets = get_collection_targets(MASTER.read(spark, master))
    charts = classify_charts(
        _read_run_responses(spark, responses, logical_time, schedule), targets
    )
    rows = parse_charts(get_latest_successful_charts(charts))
    incoming, _ = run_concurrently(
        spark,
        lambda: materialize(
            _as_staging(build_target_bars(rows, targets, schedule)).drop("stage_id")
        ),
        lambda: open_quarantine(spark, quarantine).append_new(
            build_quarantine_records(charts, rows), QUARANTINE_KEY
        ),
    )
    is_affected_date = is_date_of(incoming)
    existing_bars = (
        table.read(table.days_holding(is_affected_date))
        if table.exists
        else incoming.limit(0)
    )
    previous = existing_bars.groupBy(*BAR_KEY).agg(
        F.expr("max(struct(created_at, close_price, volume)) AS previous")
    )
    # Stored bars compress so well that, without the merge hints, Spark would broadcast entire daily partitions.
    merge_actions = merge_into(table, incoming.hint("merge")).incoming.select(
        *BAR_KEY, "merge_action"
    )
    merged_bars = first_by_key(
        table.read(table.days_holding(is_affected_date)), BAR_KEY, F.desc("created_at")
    )
    return (
        merged_bars.select(*BAR_KEY, *OHLCV, "created_at")
        .join(merge_actions.hint("merge"), BAR_KEY)
        .join(previous.hint("merge"), BAR_KEY, "left")
        .withColumns(
            {
                "previous_close": F.col("previous.close_price"),
                "previous_volume": F.col("previous.volume"),
            }
        )
        .drop("previous")
    )


def quarantine_price_rows(
    spark: SparkSession, *, responses: str, quarantine: str
) -> DataFrame:
    """Append invalid chart elements to the quarantine table and return the newly added records."""
    raw_responses = RESPONSES.read(spark, responses)
    rejected_rows = get_rejected_rows(
        raw_responses, successful_chart_rows(raw_responses)
    )
    return open_quarantine(spark, quarantine).append_new(rejected_rows, QUARANTINE_KEY)


def replay_collection(
    spark: SparkSession,
    *,
    runs: str,
    sessions: str,
    master: str,
    responses: str,
    history: str,
    staging: str,
    quarantine: str,
    gate_log: str,
    first_slot: datetime = datetime.min,
    last_slot: datetime = datetime.max,
    step: int = BAR_MINUTES,
    bars: int = BARS_PER_RUN,
    market_zone: str = MARKET_ZONE,
    closing_slot: bool = False,
) -> dict:
    """Replay all allowed slots in a range as one batch, with the same result as running them sequentially.

    Every write is keyed and idempotent, so an interrupted replay can be completed by rerunning it.
    """
    schedule = Schedule(step, bars, market_zone, closing_slot)
    in_range = F.col("slot").between(
        wall_clock(first_slot), wall_clock(last_slot)
    ) | F.isnull("slot")
    gates = price_gates(
        RUNS.read(spark, runs), build_calendar(SESSIONS.read(spark, sessions)), schedule
    )
    decisions = materialize(gates.filter(in_range))
    targets = get_collection_targets(MASTER.read(spark, master))
    raw_responses = RESPONSES.read(
        spark, responses, first_slot.date(), last_slot.date()
    )
    # Slots are whole minutes within trading hours, so the calendar bounds their count regardless of market size.
    allowed = broadcast_or_shuffle(
        decisions.filter("allowed").select("slot").distinct()
    )
    targets = materialize(targets)
    # Joining by column name would reorder the columns and prevent Spark from collapsing adjacent response shuffles.
    charts = _classify_by_response(
        raw_responses.join(allowed, raw_responses.slot == allowed.slot, "left_semi"),
        targets,
    )
    rows = _parse_effective_without_shuffle(charts)
    versions, *_ = run_concurrently(
        spark,
        lambda: materialize(
            build_target_bars(rows, targets, schedule).select(*BAR_KEY, *OHLCV, "slot")
        ),
        lambda: open_quarantine(spark, quarantine).append_new(
            build_quarantine_records(charts, rows), QUARANTINE_KEY
        ),
        lambda: StoredTable(spark, gate_log).upsert(decisions, ["run_id"]),
    )
    report, _ = run_concurrently(
        spark,
        lambda: _stage_last_snapshot(StoredTable(spark, staging), versions),
        lambda: _merge_versions(open_history(spark, history), versions),
    )
    return report


def _classify_by_response(responses: DataFrame, targets: DataFrame) -> DataFrame:
    """Apply `classify_charts`, partitioning by response ID so downstream steps need not reshuffle the bodies."""
    if not is_small(targets):
        # The join on asset code then needs a shuffle, and only adaptive query execution can split its skewed keys.
        return classify_charts(responses, targets)
    with preserve_partitioning(responses.sparkSession):
        return classify_charts(
            responses.repartition("response_id"), F.broadcast(targets)
        )


def _parse_effective_without_shuffle(charts: DataFrame) -> DataFrame:
    """Parse the latest successful charts, keeping each chart's rows in one partition to build bars without a shuffle.

    Charts are deduplicated on metadata alone and then selected by response ID. If any ID is null or duplicated, this
    falls back to deduplicating the full charts.
    """
    with preserve_partitioning(charts.sparkSession):
        metadata = materialize(charts.drop("body"))
        if not metadata.selectExpr("count(DISTINCT response_id) = count(*)").first()[0]:
            return parse_charts(get_latest_successful_charts(charts))
        # Hashing a partition's IDs uses far less memory than sorting its response bodies for a sort-merge join.
        return parse_charts(
            charts.join(
                get_latest_successful_charts(metadata).hint("shuffle_hash"),
                "response_id",
                "left_semi",
            )
        )


def _stage_last_snapshot(staging: StoredTable, versions: DataFrame) -> dict:
    report = versions.selectExpr(
        "count(*) AS bars_collected", "max(slot) AS last_slot"
    ).first()
    if report.last_slot and report.last_slot.isoformat() >= (staging.progress or ""):
        snapshot = versions.filter(F.col("slot") == wall_clock(report.last_slot))
        staging.replace(_as_staging(snapshot), progress=report.last_slot.isoformat())
    return report.asDict()


def _merge_versions(history: StoredTable, versions: DataFrame) -> None:
    """Upsert versions that are newer than the stored bar, using that bar as the baseline for change detection.

    Both sides of every join grow with the size of the market, so neither side may be broadcast.
    """
    existing = versions.limit(0)
    if history.folders:
        affected_partitions = history.read_days_of(with_partition_columns(versions))
        matched = affected_partitions.join(versions.hint("merge"), BAR_KEY, "left_semi")
        existing = matched.select(
            *BAR_KEY,
            *OHLCV,
            F.coalesce("created_at", wall_clock(datetime.min)).alias("slot"),
        )
        latest_slots = (
            existing.groupBy(*BAR_KEY).agg(F.max("slot").alias("seen")).hint("merge")
        )
        versions = (
            versions.join(latest_slots, BAR_KEY, "left")
            .filter("seen IS NULL OR slot > seen")
            .drop("seen")
        )
    changed_bars = (
        summarize_versions(versions.unionByName(existing), BAR_KEY)
        .selectExpr(*BAR_KEY, "final_bar.*", "settled_slot AS slot")
        .join(existing.hint("merge"), [*BAR_KEY, "slot"], "left_anti")
        .withColumnRenamed("slot", "created_at")
    )
    history.upsert(
        with_partition_columns(changed_bars).select(*HISTORY_COLUMNS), BAR_KEY
    )
