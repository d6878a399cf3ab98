"""Data quality queries over a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candleworks.market import BAR_KEY
from candleworks.plans.master.targets import get_collection_targets
from candleworks.plans.quality import checks, gaps
from candleworks.plans.quality.gate import load_with_quarantine
from candleworks.scratch import create_scratch_folder
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import HISTORY, LAKE, MASTER, SESSIONS

FRESHNESS_CHECK_TIME = datetime(2026, 6, 19, 14, 0)


def dq_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the history table per day and column."""
    return checks.check_nulls(HISTORY.load(spark, data_dir))


def dq_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the history table."""
    return checks.check_duplicates(HISTORY.load(spark, data_dir))


def dq_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range and inconsistent values in the history table."""
    return checks.check_ranges(HISTORY.load(spark, data_dir))


def dq_gap_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of bars missing from the history table, per target and session."""
    targets = get_collection_targets(MASTER.load(spark, data_dir))
    return gaps.compute_gap_ratios(
        HISTORY.load(spark, data_dir), targets, SESSIONS.load(spark, data_dir)
    )


def dq_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate and return every history row with its destination: the lake or the quarantine table."""
    work_dir = create_scratch_folder(spark, "gate")
    load_with_quarantine(
        spark,
        history=HISTORY.path(data_dir),
        lake=f"{work_dir}/lake",
        quarantine=f"{work_dir}/rejected",
        report=f"{work_dir}/report",
    )
    valid_bars = StoredTable(spark, f"{work_dir}/lake").read()
    rejected_bars = StoredTable(spark, f"{work_dir}/rejected").read()
    return valid_bars.unionByName(rejected_bars, allowMissingColumns=True).selectExpr(
        *BAR_KEY,
        "partition_date",
        "volume",
        "if(reasons IS NULL, 'bronze', 'quarantine') AS destination",
        "reasons",
    )


def lake_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each asset's five-minute bar series in the lake."""
    return gaps.find_gap_runs(
        LAKE.load(spark, data_dir), SESSIONS.load(spark, data_dir)
    )


def target_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's latest stored bar and its age."""
    master = MASTER.load(spark, data_dir)
    return gaps.check_freshness(
        HISTORY.load(spark, data_dir),
        get_collection_targets(master),
        master,
        FRESHNESS_CHECK_TIME,
    )
