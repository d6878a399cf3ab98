"""The quality gate: applies all blocking checks and reports the results per row and per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.text import join_matching_names
from candleworks.market import BAR_KEY
from candleworks.plans.history.merge import HISTORY_COLUMNS, open_history
from candleworks.plans.quality.checks import (
    BLOCKING_RULES,
    REQUIRED_COLUMNS,
    find_duplicate_keys,
)
from candleworks.session import run_concurrently
from candleworks.sources.stored import StoredTable, collect_distinct_days
from candleworks.sources.tables import HISTORY

FAILURE_CONDITIONS = {
    "null": " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS),
    "duplicate": "repeated",
    "range": " OR ".join(BLOCKING_RULES.values()),
}


def with_failure_reasons(bars: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of failed checks, or null if none. All rows with a duplicate key fail."""
    reasons = join_matching_names(
        {name: F.expr(condition) for name, condition in FAILURE_CONDITIONS.items()}
    )
    return bars.join(find_duplicate_keys(bars), BAR_KEY, "left").withColumn(
        "reasons", reasons
    )


def count_daily_failures(checked_bars: DataFrame) -> DataFrame:
    """Summarize `with_failure_reasons` output per day: total, bad and clean row counts, and failures per check."""
    return checked_bars.groupBy("partition_date").agg(
        F.expr("count(*) AS source_rows"),
        *(
            F.expr(f"count_if({condition}) AS {name}_rows")
            for name, condition in FAILURE_CONDITIONS.items()
        ),
        F.expr("count(reasons) AS bad_rows"),
        F.expr("count(*) - count(reasons) AS clean_rows"),
    )


def load_with_quarantine(
    spark: SparkSession, *, history: str, lake: str, quarantine: str, report: str
) -> dict:
    """Load valid history rows into the lake and quarantine the rest, overwriting the input's date partitions in both."""
    bars = HISTORY.read(spark, history)
    lake_table = open_history(spark, lake)
    quarantine_table = open_history(spark, quarantine)
    report_table = StoredTable(spark, report)
    checked_bars, days = run_concurrently(
        spark,
        lambda: with_failure_reasons(bars),
        lambda: collect_distinct_days(bars, "partition_date"),
    )
    valid_bars = checked_bars.filter("reasons IS NULL").select(*HISTORY_COLUMNS)
    rejected_bars = checked_bars.filter("reasons IS NOT NULL").select(
        *HISTORY_COLUMNS, "reasons"
    )
    run_concurrently(
        spark,
        lambda: lake_table.replace_days(valid_bars, days, regroup=False),
        lambda: quarantine_table.replace_days(rejected_bars, days),
        lambda: report_table.upsert(
            count_daily_failures(checked_bars), ["partition_date"]
        ),
    )
    return {"days": days}
