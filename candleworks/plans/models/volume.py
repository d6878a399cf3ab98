"""Trading volume models: next-bar forecasts and intraday volume profiles."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.market import (
    ASSET_KEY,
    BAR_KEY,
    BAR_MINUTES,
    CLOSING_PRINT_MINUTE,
    MARKET_OPEN,
)
from candleworks.operators.keyed import broadcast_if_small
from candleworks.plans.analytics.clock import (
    off_the_clock,
    on_the_clock,
    trailing_mean,
    value_at,
)
from candleworks.plans.models.linear import LinearModel, fit_least_squares
from candleworks.scratch import materialize

TRADING_HOURS = range(MARKET_OPEN // 60, CLOSING_PRINT_MINUTE // 60 + 1)

_RECENT_MINUTES = 30
_FEATURES = ["log_volume", "recent_level", "coalesce(usual_level, recent_level)"]


def forecast_volumes(bars: DataFrame, first_day: date) -> DataFrame:
    """Predict ln(1 + the next bar's volume) from `first_day` onward, using a regression trained on earlier days.

    The features are the current log volume, its trailing 30-minute mean and the asset's mean for that hour of the day.
    If there is no training data, fall back to the trailing mean.
    """
    volumes = bars.filter("volume >= 0").selectExpr(
        *BAR_KEY, "volume", "log1p(volume) AS log_volume"
    )
    windowed = on_the_clock(
        volumes, back=_RECENT_MINUTES, ahead=BAR_MINUTES
    ).withColumns(
        {
            "next_volume": value_at("volume", BAR_MINUTES),
            "recent_level": trailing_mean("log_volume", _RECENT_MINUTES),
        }
    )
    next_time = f"market_time + INTERVAL {BAR_MINUTES} MINUTES"
    examples = materialize(
        off_the_clock(windowed)
        .filter("next_volume IS NOT NULL")
        .selectExpr("*", f"hour({next_time}) AS next_hour")
    )
    training = examples.filter(f"date({next_time}) < DATE '{first_day}'")
    asset_hour_key = [*ASSET_KEY, "next_hour"]
    hourly_means = broadcast_if_small(
        training.groupBy(*asset_hour_key).agg(
            F.expr("avg(log1p(next_volume)) AS usual_level")
        )
    )
    if training.isEmpty():
        model = LinearModel(weights={"recent_level": 1.0})
    else:
        model = fit_least_squares(
            training.join(hourly_means, asset_hour_key), _FEATURES, "log1p(next_volume)"
        )
    return (
        examples.filter(f"date(market_time) >= DATE '{first_day}'")
        .join(hourly_means, asset_hour_key, "left")
        .select(*BAR_KEY, "next_volume", model.value().alias("predicted_log_volume"))
    )


def volume_profiles(bars: DataFrame) -> DataFrame:
    """Compute each asset's `profile` (the fraction of its volume in each trading hour) and `peak_hour`."""
    hourly_sums = ", ".join(
        f"sum(if(hour = {hour}, volume, 0))" for hour in TRADING_HOURS
    )
    return (
        bars.withColumn("hour", F.hour("market_time"))
        .filter(
            f"volume > 0 AND hour BETWEEN {TRADING_HOURS[0]} AND {TRADING_HOURS[-1]}"
        )
        .groupBy(*ASSET_KEY)
        .agg(F.expr(f"array({hourly_sums}) AS volumes"), F.sum("volume").alias("total"))
        .selectExpr(
            *ASSET_KEY,
            f"int(array_position(volumes, array_max(volumes)) + {TRADING_HOURS[0] - 1}) AS peak_hour",
            "transform(volumes, volume -> volume / total) AS profile",
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster profiles with k-means. `distance` is the Euclidean distance to the assigned cluster's centroid."""
    vectors = materialize(profiles).withColumn("features", array_to_vector("profile"))
    if vectors.isEmpty():
        clustered = vectors.withColumn("cluster_id", F.lit(0))
    else:
        clustered = (
            KMeans(k=num_clusters, seed=1, maxIter=200, predictionCol="cluster_id")
            .fit(vectors)
            .transform(vectors)
        )
    hour_indices = range(len(TRADING_HOURS))
    centroids = clustered.groupBy("cluster_id").agg(
        *(F.expr(f"avg(profile[{i}]) AS centre_{i}") for i in hour_indices)
    )
    squared_distance = " + ".join(
        f"pow(profile[{i}] - centre_{i}, 2)" for i in hour_indices
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of assets.
    return clustered.join(F.broadcast(centroids), "cluster_id").selectExpr(
        *ASSET_KEY, "peak_hour", "cluster_id", f"sqrt({squared_distance}) AS distance"
    )
