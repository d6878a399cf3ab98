"""Model queries over a directory of input tables. Forecasts train before a cutoff date and predict from it onward."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candleworks.plans.models import anomalies, fills, price_bands, volume
from candleworks.plans.models.features import build_feature_mart
from candleworks.plans.quality.gate import with_failure_reasons
from candleworks.scratch import create_scratch_folder
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import EVENTS, HISTORY, LAKE, RECENT

FIRST_FORECAST_DAY = date(2026, 6, 12)


def band_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the feature mart: point-in-time features and the next close for every bar."""
    mart_dir = create_scratch_folder(spark, "features")
    build_feature_mart(spark, lake=LAKE.path(data_dir), mart=mart_dir)
    return StoredTable(spark, mart_dir).read().drop("partition_date")


def band_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted 90 percent band alongside each actual next close."""
    work_dir = create_scratch_folder(spark, "band-model")
    lake = LAKE.path(data_dir)
    price_bands.train_band_model(
        spark, lake=lake, model=f"{work_dir}/model", before=FIRST_FORECAST_DAY
    )
    price_bands.forecast_bands(
        spark,
        lake=lake,
        model=f"{work_dir}/model",
        first_day=FIRST_FORECAST_DAY,
        band_history=f"{work_dir}/history",
        current_bands=f"{work_dir}/current",
    )
    return (
        StoredTable(spark, f"{work_dir}/history")
        .read()
        .filter("next_close IS NOT NULL")
        .drop("partition_date")
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted log volume alongside each actual next-bar volume."""
    return volume.forecast_volumes(LAKE.load(spark, data_dir), FIRST_FORECAST_DAY)


def volume_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets into four clusters by intraday volume profile."""
    return volume.cluster_profiles(volume.volume_profiles(LAKE.load(spark, data_dir)))


def fill_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's predicted fill probability alongside its actual outcome."""
    examples = fills.build_order_examples(
        EVENTS.load(spark, data_dir), LAKE.load(spark, data_dir)
    )
    return fills.predict_fills(examples, FIRST_FORECAST_DAY)


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rows of both history exports that pass the quality gate against the lake's earlier bars."""
    valid_bars = with_failure_reasons(
        HISTORY.load(spark, data_dir).union(RECENT.load(spark, data_dir))
    ).filter("reasons IS NULL")
    return anomalies.score_anomalies(valid_bars, LAKE.load(spark, data_dir))
