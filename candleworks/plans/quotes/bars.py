"""Build bars from the quote feed, where later quotes in a minute supersede earlier ones instead of being summed."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.numbers import is_finite
from candleworks.functions.times import floor_time, to_period_index
from candleworks.market import HORIZON_MINUTES, OHLCV, PRICE_COLUMNS
from candleworks.operators.bars import (
    BarGrid,
    aggregate_minutes,
    best_per_minute,
    build_bars,
    with_bar_labels,
)
from candleworks.operators.keyed import broadcast_if_small

# Predicate on labelled quotes: the quote arrived after the last run that could have corrected its bar.
IS_LATE = f"received_at > market_time + INTERVAL {HORIZON_MINUTES} MINUTES"

# Target number of rows to sort per task. Building bars sorts one row for each quote and bar that covers it.
READINGS_PER_TASK = 1_000_000
_LABELS_PER_BUCKET = 12


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Drop quotes that contain a null, NaN or infinite value."""
    return quotes.dropna().filter(is_finite(F.greatest(*map(F.abs, PRICE_COLUMNS))))


def quote_dedup_order() -> list[Column]:
    """Return sort keys whose maximum is the quote to keep: latest quote time, then latest arrival, then lowest id."""
    return [
        F.col("quote_time"),
        F.col("received_at"),
        F.expr("~quote_id AS inverted_id"),
    ]


def get_latest_per_minute(quotes: DataFrame) -> DataFrame:
    """Return the latest quote and the number of distinct quotes for each asset and minute."""
    return (
        usable_quotes(quotes)
        .withColumn("market_minute", floor_time("quote_time"))
        .repartition("asset_code", "market_minute")
        .distinct()
        .groupBy("asset_code", "market_minute")
        .agg(
            F.max(F.struct(*quote_dedup_order(), "quote_id", *OHLCV)).alias("kept"),
            F.count("*").alias("readings"),
        )
        .select(
            "asset_code",
            "market_minute",
            *(f"kept.{name}" for name in ["quote_id", *OHLCV]),
            "readings",
        )
    )


def build_quote_bars(quotes: DataFrame, grid: BarGrid = BarGrid()) -> DataFrame:
    """Build every asset's bars on a grid, including late quotes and quotes outside market hours.

    Counts the quotes first and repartitions them if there are too many for one task to sort, regardless of file count.
    """
    num_tasks = math.ceil(quotes.count() * grid.width / grid.step / READINGS_PER_TASK)
    if num_tasks > 1:
        labelled = _repartition_and_label(usable_quotes(quotes), grid, num_tasks)
        keys = ["asset_code", "stretch"]
    else:
        labelled = with_bar_labels(usable_quotes(quotes), "quote_time", grid)
        keys = ["asset_code"]
    return build_bars(labelled, keys, quote_dedup_order(), grid.width).drop("stretch")


def _repartition_and_label(
    quotes: DataFrame, grid: BarGrid, num_tasks: int
) -> DataFrame:
    """Repartition quotes by asset and time bucket (`stretch`) before labelling, so bars need no further shuffle.

    Bucketing reduces skew by spreading a busy asset across tasks. A quote is duplicated only if its bars span two buckets.
    """
    bucket_minutes = max(_LABELS_PER_BUCKET * grid.step, grid.width)
    minute_index = to_period_index("quote_time")
    first_bucket, last_bucket = (
        F.call_function("div", minute_index + offset, F.lit(bucket_minutes))
        for offset in (0, grid.width - 1)
    )
    repartitioned = quotes.withColumn(
        "stretch", F.explode(F.sequence(first_bucket, last_bucket))
    ).repartition(
        max(num_tasks, quotes.sparkSession.sparkContext.defaultParallelism),
        "asset_code",
        "stretch",
    )
    return with_bar_labels(repartitioned, "quote_time", grid).filter(
        to_period_index("market_time", bucket_minutes) == F.col("stretch")
    )


def build_bars_at(quotes: DataFrame, labels: DataFrame) -> DataFrame:
    """Build every asset's bars at each `market_time` in `labels`, which need not align with the five-minute grid."""
    requested_times = broadcast_if_small(labels.select("market_time").distinct())
    labelled = with_bar_labels(usable_quotes(quotes), "quote_time", BarGrid(step=1))
    return build_bars(
        labelled.join(requested_times, "market_time", "left_semi"),
        ["asset_code"],
        quote_dedup_order(),
    )


def measure_late_quote_impact(quotes: DataFrame) -> DataFrame:
    """Count late quotes per asset and day, and the bars that would be missing or incorrect if they were dropped."""
    ohlcv_differs = " OR ".join(f"whole.{name} != timely.{name}" for name in OHLCV)
    return (
        with_bar_labels(usable_quotes(quotes), "quote_time")
        .repartition("asset_code", "market_time")
        .distinct()
        .withColumns(
            {"reading": F.struct(*quote_dedup_order(), *OHLCV), "late": F.expr(IS_LATE)}
        )
        .groupBy("asset_code", "market_time")
        .agg(
            F.expr("count(*) AS quotes"),
            F.expr("count_if(late) AS late_quotes"),
            best_per_minute("reading").alias("whole"),
            best_per_minute("if(late, NULL, reading)").alias("timely"),
        )
        .withColumns(
            {"whole": aggregate_minutes("whole"), "timely": aggregate_minutes("timely")}
        )
        .groupBy("asset_code", F.to_date("market_time").alias("label_date"))
        .agg(
            F.expr("sum(quotes) AS quotes"),
            F.expr("sum(late_quotes) AS late_quotes"),
            F.expr("count(*) AS bars"),
            F.expr("count_if(timely.n_minutes = 0) AS bars_lost"),
            F.expr(
                f"count_if(timely.n_minutes > 0 AND ({ohlcv_differs})) AS bars_wrong"
            ),
        )
    )
