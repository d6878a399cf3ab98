"""Entry points that run the warehouse jobs and reports on a directory of input tables.

Jobs that drop partitions operate on stored copies of the inputs.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from candleworks.plans.warehouse import migration, performance, publish
from candleworks.plans.warehouse.listing import list_bars
from candleworks.plans.warehouse.reconcile import compare_days, find_mismatches
from candleworks.plans.warehouse.rollups import roll_up
from candleworks.scratch import create_scratch_folder
from candleworks.session import run_concurrently
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import CHANGES, EVENTS, HISTORY, LAKE, MASTER, SESSIONS

NIGHTLY_RUN_TIME = datetime(2026, 6, 19, 18, 0)


def lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose rows differ between the history table and the lake."""
    return find_mismatches(HISTORY.load(spark, data_dir), LAKE.load(spark, data_dir))


def lake_day_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and checksums for each date partition in either the history table or the lake."""
    return compare_days(HISTORY.load(spark, data_dir), LAKE.load(spark, data_dir))


def ohlcv_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entire lake into the price fact table and return its rows."""
    work_dir = create_scratch_folder(spark, "facts")
    lake_path = LAKE.path(data_dir)
    changes_path = CHANGES.path(data_dir)
    publish.load_price_facts(
        spark,
        lake=lake_path,
        changes=changes_path,
        facts=f"{work_dir}/facts",
        unmatched=f"{work_dir}/no_id",
    )
    return StoredTable(spark, f"{work_dir}/facts").read().drop("partition_date")


def bars_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lake's bars with asset names to JSON and read them back."""
    export_result = publish.export_bars(
        spark,
        lake=LAKE.path(data_dir),
        master=MASTER.path(data_dir),
        root=create_scratch_folder(spark, "export"),
        prefix="exports/market",
        key="bars",
    )
    return publish.read_export(spark, export_result["location"])


def bar_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 stock bars by volume for one week."""
    monday = date(2026, 6, 8)
    friday = date(2026, 6, 12)
    return list_bars(
        spark,
        lake=LAKE.path(data_dir),
        asset_type="STOCK",
        first_day=monday,
        last_day=friday,
        limit=1000,
    )


def bar_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lake into 30-minute, hourly and daily bars."""
    return roll_up(LAKE.load(spark, data_dir))


def gold_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart and return trading performance per day, account and asset."""
    mart_path = create_scratch_folder(spark, "mart")
    performance.build_performance_mart(
        spark,
        events=EVENTS.path(data_dir),
        lake=LAKE.path(data_dir),
        master=MASTER.path(data_dir),
        mart=mart_path,
    )
    return performance.read_performance(spark, mart_path)
