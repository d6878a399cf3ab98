"""Nightly history-to-lake migration. A history partition is purged only after its copy in the lake is verified."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.text import partition_name
from candleworks.plans.history.merge import is_date_of, open_history
from candleworks.plans.quality.gaps import compute_daily_gap_ratio
from candleworks.plans.quality.gate import count_daily_failures, with_failure_reasons
from candleworks.plans.warehouse.reconcile import compare_days, unconfirmed_rows
from candleworks.scratch import materialize
from candleworks.session import run_concurrently
from candleworks.sources.stored import StoredTable, collect_distinct_days
from candleworks.sources.tables import SESSIONS, read_lake_days

RETENTION_HOURS = 48


def find_expired_days(
    days: Iterable[date], now: datetime, retention_hours: int
) -> list[date]:
    """Return the days that ended at least `retention_hours` before `now`."""
    if retention_hours < 0:
        raise ValueError(f"retention must not be negative; got {retention_hours} hours")
    cutoff_date = (now - timedelta(hours=retention_hours)).date()
    return [day for day in days if day < cutoff_date]


def _in_partitions(days: Iterable[date]) -> Column:
    return F.col("partition_date").isin(list(days))


def _with_count(daily_stats: DataFrame, bars: DataFrame, count_col: str) -> DataFrame:
    counts = bars.groupBy("partition_date").agg(F.count("*").alias(count_col))
    return daily_stats.join(counts, "partition_date", "left").fillna(0, count_col)


def purge_history(
    spark: SparkSession,
    *,
    history: str,
    lake: str,
    now: datetime,
    retention_hours: int = RETENTION_HOURS,
) -> DataFrame:
    """Drop expired history partitions whose rows all have a match in the lake. Returns the outcome per partition."""
    history_table = open_history(spark, history)
    expired_days = find_expired_days(history_table.days(), now, retention_hours)
    bars = history_table.read()
    daily_counts = bars.groupBy(
        "partition_date", partition_name("partition_date").alias("partition_name")
    ).agg(F.count("*").alias("source_rows"))
    outcome = F.when(
        _in_partitions(expired_days),
        F.expr("if(unconfirmed_rows = 0, 'purged', 'blocked')"),
    ).otherwise("retained")
    lake_bars = read_lake_days(spark, lake, is_date_of(bars))
    daily_stats = _with_count(
        daily_counts, unconfirmed_rows(bars, lake_bars), "unconfirmed_rows"
    )
    outcomes = materialize(daily_stats.withColumn("outcome", outcome))
    history_table.drop_days(
        collect_distinct_days(outcomes.filter("outcome = 'purged'"), "partition_date")
    )
    return _with_count(outcomes, history_table.read(), "rows_left")


def migrate_history(
    spark: SparkSession,
    *,
    history: str,
    lake: str,
    sessions: str,
    report: str,
    now: datetime,
    retention_hours: int = RETENTION_HOURS,
) -> DataFrame:
    """Copy history partitions that pass the quality gate to the lake, then purge the copied ones that have expired.

    A partition with any invalid row is neither copied nor purged. Returns the outcome per partition.
    """
    source = open_history(spark, history)
    target = open_history(spark, lake)
    report_table = StoredTable(spark, report)
    expired_days = find_expired_days(source.days(), now, retention_hours)
    bars = source.read()
    gap_ratios = compute_daily_gap_ratio(
        bars, SESSIONS.read(spark, sessions)
    ).withColumnRenamed("market_date", "partition_date")
    quality_results = materialize(
        count_daily_failures(with_failure_reasons(bars))
        .join(gap_ratios, "partition_date", "left")
        .selectExpr("*", "bad_rows = 0 AS passed")
    )
    valid_days = collect_distinct_days(
        quality_results.filter("passed"), "partition_date"
    )
    run_concurrently(
        spark,
        lambda: target.replace_days(source.read(valid_days), regroup=False),
        lambda: report_table.upsert(quality_results, ["partition_date"]),
    )
    purge_candidates = set(valid_days) & set(expired_days)
    verified_partitions = compare_days(
        source.read(purge_candidates), target.read(purge_candidates)
    ).filter("status = 'agrees'")
    days_to_purge = collect_distinct_days(verified_partitions, "partition_date")
    source.drop_days(days_to_purge)
    return _with_count(
        quality_results, target.read_days_of(quality_results), "lake_rows"
    ).withColumn("purged", _in_partitions(days_to_purge))
