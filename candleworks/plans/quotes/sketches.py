"""Approximate feed metrics. Each task aggregates its rows into fixed-size sketches, so only sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.times import floor_time, to_period_index, seconds_between
from candleworks.market import HORIZON_MINUTES

# A theta sketch keeps the 2 ** 14 smallest hashes, regardless of order or duplicates; its standard error is 0.8%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 5000
_HAS_CODE_AND_TIME = "asset_code IS NOT NULL AND quote_time IS NOT NULL"


def count_active_assets(quotes: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct assets and asset-minutes per hour, per day and overall."""
    hourly_sketches = (
        quotes.filter(_HAS_CODE_AND_TIME)
        .groupBy(floor_time("quote_time", 60).alias("hour"))
        .agg(
            F.count("*").alias("deliveries"),
            F.theta_sketch_agg(F.xxhash64("asset_code"), _SKETCH_BITS).alias("assets"),
            F.theta_sketch_agg(
                F.xxhash64("asset_code", to_period_index("quote_time")), _SKETCH_BITS
            ).alias("minutes"),
        )
    )
    return (
        hourly_sketches.withColumn("day", F.to_date("hour").cast("timestamp_ntz"))
        .selectExpr(
            "*", "stack(3, 'hour', hour, 'day', day, 'all', NULL) AS (grain, start)"
        )
        .groupBy("grain", "start")
        .agg(
            F.expr("coalesce(start, min(day)) AS period"),
            F.expr("sum(deliveries) AS deliveries"),
            F.expr(
                f"theta_sketch_estimate(theta_union_agg(assets, {_SKETCH_BITS})) AS assets"
            ),
            F.expr(
                f"theta_sketch_estimate(theta_union_agg(minutes, {_SKETCH_BITS})) AS asset_minutes"
            ),
        )
        .drop("start")
    )


def compute_feed_latency(quotes: DataFrame) -> DataFrame:
    """Compute hourly latency percentiles in seconds and the exact count of deliveries delayed beyond the horizon."""
    return (
        quotes.filter("quote_time IS NOT NULL")
        .withColumn("delay", seconds_between("quote_time", "received_at"))
        .groupBy(floor_time("quote_time", 60).alias("quote_hour"))
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr(f"count_if(delay > {HORIZON_MINUTES * 60}) AS over_horizon"),
            F.percentile_approx("delay", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "delays"
            ),
        )
        .selectExpr(
            "* EXCEPT (delays)",
            "delays[0] AS p50",
            "delays[1] AS p95",
            "delays[2] AS p99",
        )
    )


def find_heavy_hitters(quotes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every asset code with at least `min_share` of a day's deliveries, and none with less than half of that.

    The frequent-items sketch's error is at most 3.5 / (items tracked) of the row count, here a tenth of `min_share`.
    A threshold of 0.75 * `min_share` therefore satisfies both guarantees.
    """
    top_k_expr = (
        f"approx_top_k(asset_code, {round(2 / min_share)}, {round(35 / min_share)})"
    )
    return (
        quotes.filter(_HAS_CODE_AND_TIME)
        .groupBy(F.to_date("quote_time").alias("market_date"))
        .agg(F.expr("count(*) AS day_rows"), F.expr(f"{top_k_expr} AS top_codes"))
        .selectExpr(
            "market_date",
            "inline(top_codes) AS (asset_code, estimated_rows)",
            "day_rows",
        )
        .filter(f"estimated_rows >= day_rows * {0.75 * min_share}D")
    )
