"""Bar and report queries over the quote feed, run against a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candleworks.operators.bars import BarGrid
from candleworks.plans.quotes import bars, sketches
from candleworks.sources.tables import QUOTES

MANUAL_RUN_SLOT = datetime(2026, 6, 22, 12, 32)


def minute_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate quotes, keeping the latest per asset and minute."""
    return bars.get_latest_per_minute(QUOTES.load(spark, data_dir))


def bars_five_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build clock-aligned five-minute bars."""
    return bars.build_quote_bars(QUOTES.load(spark, data_dir))


def bars_overlapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build overlapping five-minute bars for a collector that runs every two minutes."""
    return bars.build_quote_bars(QUOTES.load(spark, data_dir), BarGrid(width=5, step=2))


def bars_anchored_wide_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute bars every seven minutes, anchored at a manual run's slot."""
    return bars.build_quote_bars(
        QUOTES.load(spark, data_dir), BarGrid(width=5, step=7, anchor=MANUAL_RUN_SLOT)
    )


def late_quote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of dropping quotes that arrive after the 30-minute horizon, per asset and day."""
    return bars.measure_late_quote_impact(QUOTES.load(spark, data_dir))


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct assets and asset-minutes per hour, per day and overall."""
    return sketches.count_active_assets(QUOTES.load(spark, data_dir))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly feed latency percentiles."""
    return sketches.compute_feed_latency(QUOTES.load(spark, data_dir))


def approx_heavy_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which assets account for at least 1% of a day's quotes."""
    return sketches.find_heavy_hitters(QUOTES.load(spark, data_dir))
