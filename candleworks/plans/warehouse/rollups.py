"""Downsample bars to coarser time grains for long-term analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.times import ceil_time
from candleworks.market import ASSET_KEY

# These aggregates apply to both source bars and partial rollups. Nulls are ignored.
_ROLLUP_AGGREGATES = [
    "min_by(open_price, opened_at) AS open_price",
    "max(high_price) AS high_price",
    "min(low_price) AS low_price",
    "max_by(close_price, closed_at) AS close_price",
    "sum(volume) AS volume",
    "sum(bars) AS bars",
    "min(opened_at) AS opened_at",
    "max(closed_at) AS closed_at",
]


def roll_up(bars: DataFrame) -> DataFrame:
    """Aggregate into 30-minute and hourly bars labelled by period end, and daily bars labelled by start of day.

    The input is scanned once and pre-aggregated to 30-minute bars, from which all three grains are derived.
    """
    agg_exprs = [F.expr(aggregate) for aggregate in _ROLLUP_AGGREGATES]
    half_hour_bars = (
        bars.selectExpr(
            "*",
            "1L AS bars",
            "if(open_price IS NULL, NULL, market_time) AS opened_at",
            "if(close_price IS NULL, NULL, market_time) AS closed_at",
        )
        .groupBy(
            *ASSET_KEY,
            ceil_time("market_time", 30).alias("half_hour"),
            F.to_date("market_time").alias("day")
        )
        .agg(*agg_exprs)
    )
    return (
        half_hour_bars.withColumns(
            {
                "hour": ceil_time("half_hour", 60),
                "day": F.col("day").cast("timestamp_ntz"),
            }
        )
        .selectExpr(
            "*", "stack(3, '30m', half_hour, '60m', hour, '1d', day) AS (grain, period)"
        )
        .groupBy("grain", *ASSET_KEY, "period")
        .agg(*agg_exprs)
        .drop("opened_at", "closed_at")
    )
