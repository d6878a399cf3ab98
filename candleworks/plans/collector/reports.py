"""Monitoring reports for collector runs: counters, error samples and missing bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.times import (
    at_minute,
    minute_of_day,
    to_period_index,
    seconds_between,
)
from candleworks.market import ASSET_KEY, BAR_MINUTES, HORIZON_MINUTES
from candleworks.operators.keyed import top_by_key
from candleworks.plans.collector.calendar import regular_labels
from candleworks.plans.collector.charts import IS_VALID
from candleworks.plans.collector.responses import IS_CHART, SUCCEEDED, with_status
from candleworks.plans.collector.schedule import Schedule


def get_chart_slots(responses: DataFrame) -> DataFrame:
    """Return the distinct slots with at least one chart request."""
    return responses.filter(IS_CHART).select("slot").distinct()


def compute_chart_coverage(
    chart_rows: DataFrame, schedule: Schedule = Schedule()
) -> DataFrame:
    """Aggregate effective chart rows per slot and asset code into invalid row count, bar count and `missing` labels.

    Labels are offsets counted back from the slot (offset 0). A chart with no valid rows reports no missing labels.
    """
    age = F.when(
        F.expr(IS_VALID), to_period_index("slot") - to_period_index("quote_time")
    )
    missing_offsets_sql = ", ".join(
        f"if(count_if(age >= {offset * schedule.step} AND age < {offset * schedule.step + BAR_MINUTES}) = 0, {offset}, NULL)"
        for offset in range(schedule.bars)
    )
    return (
        chart_rows.withColumn("age", age)
        .groupBy("asset_code", "slot")
        .agg(
            F.count("reason").alias("invalid_rows"),
            F.count("age").alias("valid_rows"),
            F.expr(f"array({missing_offsets_sql}) AS unserved"),
        )
        .selectExpr(
            "asset_code",
            "slot",
            "invalid_rows",
            f"{schedule.bars} - size(array_compact(unserved)) AS bars",
            "if(valid_rows > 0, array_compact(unserved), array()) AS missing",
        )
    )


def compute_run_counters(
    slots: DataFrame, coverage: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return one row of counters per slot. Each target falls under `fetch_errors`, `assets_with_rows` or `no_row`."""
    target_coverage = coverage.join(targets, "asset_code").unionByName(
        slots, allowMissingColumns=True
    )
    return (
        target_coverage.groupBy("slot")
        .agg(
            F.expr("count(asset_code) AS answered"),
            F.expr("count_if(bars > 0) AS assets_with_rows"),
            F.expr("coalesce(sum(bars), 0) AS bars"),
            F.expr("coalesce(sum(invalid_rows), 0) AS invalid_rows"),
            F.expr("coalesce(sum(array_size(missing)), 0) AS missing_labels"),
        )
        .withColumn("targets", targets.selectExpr("count(*)").scalar())
        .selectExpr(
            "slot",
            "targets",
            "targets - answered AS fetch_errors",
            "assets_with_rows",
            "answered - assets_with_rows AS no_row",
            "bars",
            "invalid_rows",
            "missing_labels",
        )
    )


def list_missing_labels(
    coverage: DataFrame, targets: DataFrame, step: int = BAR_MINUTES
) -> DataFrame:
    """Return each run's expected bars that had no minute data in the target's chart."""
    return (
        coverage.selectExpr("slot", "asset_code", "explode(missing) AS labels_back")
        .join(targets, "asset_code")
        .selectExpr(
            "slot",
            *ASSET_KEY,
            f"slot - labels_back * INTERVAL {step} MINUTES AS market_time",
            "labels_back",
        )
    )


def _find_missing_slot_codes(
    slots: DataFrame, coverage: DataFrame, asset_codes: DataFrame
) -> DataFrame:
    """Return the (asset code, slot) pairs absent from `coverage`. Codes fan out to one row per day, not per slot."""
    expected_slots = slots.groupBy(F.to_date("slot").alias("day")).agg(
        F.collect_list("slot").alias("due")
    )
    fetched_slots = coverage.groupBy("asset_code", F.to_date("slot").alias("day")).agg(
        F.collect_list("slot").alias("served")
    )
    return (
        asset_codes.select(
            "asset_code",
            F.inline(expected_slots.selectExpr("collect_list(struct(*))").scalar()),
        )
        .join(fetched_slots, ["asset_code", "day"], "left")
        .selectExpr(
            "asset_code",
            "explode(array_except(due, coalesce(served, array()))) AS slot",
        )
    )


def sample_errors(
    slots: DataFrame, coverage: DataFrame, targets: DataFrame, sample_size: int = 5
) -> DataFrame:
    """Return the lowest `sample_size` affected asset codes and the total affected, per slot and error kind."""
    asset_codes = targets.select("asset_code").distinct()
    error_kinds_sql = "array(if(invalid_rows > 0, 'parse_error', NULL), if(size(missing) > 0, 'missing_label', NULL))"
    errors = (
        coverage.selectExpr(
            "asset_code",
            "slot",
            f"explode(array_compact({error_kinds_sql})) AS error_kind",
        )
        .join(asset_codes, "asset_code", "left_semi")
        .unionByName(
            _find_missing_slot_codes(slots, coverage, asset_codes).withColumn(
                "error_kind", F.lit("fetch_error")
            )
        )
    )
    group_keys = ["slot", "error_kind"]
    totals = errors.groupBy(*group_keys).agg(
        F.count("asset_code").alias("affected_assets")
    )
    samples = top_by_key(errors, group_keys, ["asset_code"], sample_size, "sample_rank")
    return samples.join(totals, group_keys).select(
        *group_keys, "sample_rank", "asset_code", "affected_assets"
    )


def find_uncovered_labels(
    responses: DataFrame, targets: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the target bars not covered by any successful call's 30-minute lookback, with their failed call counts.

    Labels are expected from a trading day's first slot through its last. Arrays hold at most one day's minutes.
    """
    calls = responses.filter(IS_CHART).withColumns(
        {"market_date": F.to_date("slot"), "minute": minute_of_day("slot")}
    )
    expected_labels = (
        calls.groupBy("market_date")
        .agg(
            F.array_intersect(
                regular_labels(), F.expr("sequence(min(minute), max(minute))")
            ).alias("due")
        )
        .join(sessions, "market_date", "left_semi")
    )
    lookback_labels_sql = f"sequence(minute - {HORIZON_MINUTES}, minute, {BAR_MINUTES})"
    outcomes = (
        with_status(calls.filter(f"minute % {BAR_MINUTES} = 0"))
        .groupBy("asset_code", "market_date", "minute")
        .agg(
            F.expr(f"bool_or({SUCCEEDED}) AS answered"),
            F.expr(f"count_if(NOT {SUCCEEDED}) AS failures"),
        )
        .groupBy("asset_code", "market_date")
        .agg(
            F.expr(
                f"flatten(collect_list(if(answered, {lookback_labels_sql}, NULL))) AS covered"
            ),
            F.expr(
                "collect_list(if(failures > 0, struct(minute, failures), NULL)) AS failed"
            ),
        )
    )
    label_failures_sql = (
        f"if(tried.minute - label BETWEEN 0 AND {HORIZON_MINUTES}, tried.failures, 0)"
    )
    return (
        targets.select(
            *ASSET_KEY,
            F.inline(expected_labels.selectExpr("collect_list(struct(*))").scalar()),
        )
        .join(outcomes, ["asset_code", "market_date"], "left")
        .withColumn(
            "label", F.expr("explode(array_except(due, coalesce(covered, array())))")
        )
        .select(
            *ASSET_KEY,
            at_minute("market_date", "label").alias("market_time"),
            F.expr(
                f"coalesce(aggregate(failed, 0L, (total, tried) -> total + {label_failures_sql}), 0) AS failed_calls"
            ),
        )
    )


def compute_run_timings(responses: DataFrame, step: int = BAR_MINUTES) -> DataFrame:
    """Return each run's chart call count, duration from slot to last response, and peak calls per second.

    The broker API is rate limited, so these metrics indicate how many more targets fit into a cycle.
    """
    calls = responses.filter(IS_CHART)
    per_second_stats = calls.groupBy(
        "slot", F.floor(seconds_between("slot", "fetched_at"))
    ).agg(
        F.count("*").alias("calls"),
        F.max(seconds_between("slot", "fetched_at")).alias("delay"),
    )
    run_stats = per_second_stats.groupBy("slot").agg(
        F.expr("sum(calls) AS calls"),
        F.expr("max(calls) AS peak_calls_per_second"),
        F.expr("max(delay) AS duration_seconds"),
    )
    asset_counts = calls.groupBy("slot").agg(
        F.count_distinct("asset_code").alias("assets")
    )
    return asset_counts.join(run_stats, "slot").selectExpr(
        "*",
        f"duration_seconds / {step * 60} AS cycle_share",
        f"duration_seconds <= {step * 60} AS on_time",
    )
