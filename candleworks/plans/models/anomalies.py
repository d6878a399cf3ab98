"""Detect bad prints that pass the static quality rules by comparing each bar with its asset's baseline.

Each close is compared with the median of the preceding closes, across gaps and overnight, so one bad print doesn't get
the next bar flagged too. A close confirmed by the following closes of the same day is a real price jump. Baselines use
percentiles, so they are robust to the few bad bars already in the lake.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.market import ASSET_KEY, BAR_KEY, HAS_PRICE, OHLCV
from candleworks.operators.keyed import broadcast_if_small, join_lookup
from candleworks.operators.ordered import by_day, rolling
from candleworks.plans.analytics.returns import MIN_RETURNS
from candleworks.scratch import materialize

# Feature name -> (SQL expression, minimum spread). The minimum is needed because an inactive asset may have zero spread.
ANOMALY_FEATURES = {
    "price_move": ("ln(close_price / level_before)", 5e-4),
    "bar_body": ("ln(try_divide(close_price, open_price))", 5e-4),
    "bar_range": ("ln(try_divide(high_price, low_price))", 5e-4),
    "volume_level": ("log1p(volume)", 0.25),
}
ANOMALY_THRESHOLD = 6.0
LEVEL_WINDOW_BARS = 5

# A normal distribution's 5th and 95th percentiles are this many standard deviations apart.
_PERCENTILE_SPAN = 3.29


def get_training_bars(lake: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each asset's lake bars that precede its earliest bar in `bars`, or all of them if it has none there."""
    start_times = broadcast_if_small(
        bars.groupBy(*ASSET_KEY).agg(F.min("market_time").alias("scored_from"))
    )
    return (
        lake.join(start_times, ASSET_KEY, "left")
        .filter("coalesce(market_time < scored_from, true)")
        .drop("scored_from")
    )


def _median_close(closes_col: str) -> Column:
    """Return the median close. Of two middle values, use the one nearer the bar's close, as the other may be an outlier."""
    low, high = (
        f"get(sort_array({closes_col}), (size({closes_col}) - {offset}) div 2)"
        for offset in (1, 0)
    )
    return F.expr(
        f"if(abs({low} - close_price) < abs({high} - close_price), {low}, {high})"
    )


def _with_features(bars: DataFrame) -> DataFrame:
    bar_structs = bars.filter(HAS_PRICE).select(
        *BAR_KEY, F.struct(*OHLCV, "is_scored").alias("bar")
    )
    windowed = rolling(
        bar_structs,
        ASSET_KEY,
        "market_time",
        "bar",
        LEVEL_WINDOW_BARS + 1,
        closes=F.collect_list("bar.close_price"),
    )
    lookahead_window = (
        Window.partitionBy(*ASSET_KEY, by_day("market_time"))
        .orderBy("market_time")
        .rowsBetween(1, LEVEL_WINDOW_BARS)
    )
    return (
        windowed.selectExpr(
            *BAR_KEY, "bar.*", "slice(closes, 1, size(closes) - 1) AS before"
        )
        .withColumn("after", F.collect_list("close_price").over(lookahead_window))
        .withColumns(
            {
                "level_before": _median_close("before"),
                "move_back": F.ln(F.col("close_price") / _median_close("after")),
            }
        )
        .withColumns(
            {
                name: F.expr(f"nanvl({feature_expr}, NULL)")
                for name, (feature_expr, _) in ANOMALY_FEATURES.items()
            }
        )
        .select(
            *BAR_KEY,
            "close_price",
            "volume",
            "is_scored",
            "move_back",
            *ANOMALY_FEATURES,
        )
    )


def _compute_baselines(features: DataFrame) -> DataFrame:
    """Compute the median and spread of each feature for every asset with enough bars."""
    percentiles = (
        F.percentile_approx(name, [0.05, 0.5, 0.95], 200).alias(name)
        for name in ANOMALY_FEATURES
    )
    asset_stats = features.groupBy(*ASSET_KEY).agg(
        F.count("*").alias("bars"), *percentiles
    )
    return asset_stats.filter(f"bars >= {MIN_RETURNS}").selectExpr(
        *ASSET_KEY,
        *(f"{name}[1] AS {name}_centre" for name in ANOMALY_FEATURES),
        *(
            f"({name}[2] - {name}[0]) / {_PERCENTILE_SPAN}D AS {name}_spread"
            for name in ANOMALY_FEATURES
        ),
    )


def score_anomalies(
    bars: DataFrame, lake: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each bar's largest absolute robust z-score and the feature that produced it. Bar keys must be unique.

    Baselines are computed from `get_training_bars`. Assets with too few training bars fall back to the median baseline
    across assets. A bar that starts a lasting level shift is not flagged for its price move, body or range.
    """
    bars = materialize(bars.select(*BAR_KEY, *OHLCV, F.lit(True).alias("is_scored")))
    training_bars = get_training_bars(lake, bars).select(*BAR_KEY, *OHLCV, F.lit(False))
    features = materialize(_with_features(bars.union(training_bars)))
    baselines = materialize(_compute_baselines(features.filter("NOT is_scored")))
    stat_columns = [name for name in baselines.columns if name not in ASSET_KEY]
    median_baseline = baselines.agg(
        F.struct(*(F.percentile_approx(name, 0.5).alias(name) for name in stat_columns))
    ).scalar()
    spreads = {
        name: f"greatest({name}_spread, {min_spread}D)"
        for name, (_, min_spread) in ANOMALY_FEATURES.items()
    }
    scores = {
        name: f"abs({name} - {name}_centre) / {spread}"
        for name, spread in spreads.items()
    }
    reversion_score = f"abs(move_back) / {spreads['price_move']}"
    is_level_shift = f"abs(move_back) < abs(price_move) / 2 AND {scores['price_move']} > {threshold / 2}D"
    for name in ("price_move", "bar_body", "bar_range"):
        scores[name] = (
            f"if({is_level_shift}, least({reversion_score}, {threshold}D), {scores[name]})"
        )
    score_structs = (
        f"struct({score} AS score, '{name}' AS trait)" for name, score in scores.items()
    )
    return (
        join_lookup(features.filter("is_scored"), baselines, ASSET_KEY)
        .withColumn("market", median_baseline)
        .withColumns(
            {name: F.expr(f"coalesce({name}, market.{name})") for name in stat_columns}
        )
        .withColumn("worst", F.expr(f"greatest({', '.join(score_structs)})"))
        .selectExpr(
            *BAR_KEY,
            "close_price",
            "volume",
            "worst.score AS anomaly_score",
            "if(worst.score IS NULL, NULL, worst.trait) AS unusual_trait",
            f"coalesce(worst.score > {threshold}D, false) AS is_anomaly",
        )
    )
