"""Tests for the models: holdout accuracy against simple baselines, edge cases and look-ahead bias."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from candleworks.errors import EmptyInputError
from candleworks.market import ASSET_KEY, BAR_KEY
from candleworks.plans.analytics.bands import publish_bands
from candleworks.plans.models import (
    anomalies,
    features,
    fills,
    price_bands,
    queries,
    volume,
)
from candleworks.plans.shared_sql import SIGNALS
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import EVENTS, HISTORY, LAKE
from tests.helpers import (
    assert_matches_sql,
    at,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
    read_stored_rows,
)
from tests.rows import bar

FIRST_DAY = queries.FIRST_FORECAST_DAY
NEXT_BAR_JOIN_SQL = """bronze_bars b JOIN bronze_bars n ON n.asset_type = b.asset_type AND n.asset_code = b.asset_code
    AND n.market_time = b.market_time + INTERVAL 5 MINUTE"""
NEXT_CLOSE_SQL = f"""SELECT b.asset_type, b.asset_code, b.market_time, b.close_price, n.close_price AS next_close
    FROM {NEXT_BAR_JOIN_SQL} WHERE b.close_price > 0 AND n.close_price > 0"""
NEXT_VOLUME_SQL = f"""SELECT b.asset_type, b.asset_code, b.market_time, n.volume AS next_volume
    FROM {NEXT_BAR_JOIN_SQL} WHERE b.volume >= 0 AND n.volume >= 0"""
TRAINING = f"AND b.market_time < '{FIRST_DAY}'"
HELD_OUT = f"AND b.market_time >= '{FIRST_DAY}'"


def checked_bands(spark, folder: str) -> pd.DataFrame:
    result_df = queries.band_model_forecast(spark, folder)
    assert_matches_sql(
        result_df.drop("lower_price", "upper_price"),
        folder,
        f"{NEXT_CLOSE_SQL} {HELD_OUT}",
    )
    bands = result_df.toPandas()
    assert (
        np.isfinite(bands.upper_price).all()
        and (bands.lower_price <= bands.upper_price).all()
    )
    return bands


def checked_volumes(spark, folder: str) -> pd.DataFrame:
    result_df = queries.volume_forecast(spark, folder)
    assert_matches_sql(
        result_df.drop("predicted_log_volume"), folder, f"{NEXT_VOLUME_SQL} {HELD_OUT}"
    )
    volumes = result_df.toPandas()
    assert np.isfinite(volumes.predicted_log_volume).all()
    return volumes


def checked_orders(spark, folder: str) -> pd.DataFrame:
    result_df = queries.fill_probability(spark, folder)
    held_out_sql = f"""WITH {SIGNALS} SELECT signal_id, event_time AS signal_time, signal_id IN (
            SELECT signal_id FROM signal_events WHERE event_kind = 'fill' AND quantity > 0 AND price > 0) AS traded
        FROM signals WHERE side IN ('BUY', 'SELL') AND quantity > 0 AND price > 0 AND event_time >= '{FIRST_DAY}'"""
    assert_matches_sql(result_df.drop("probability"), folder, held_out_sql)
    orders = result_df.toPandas()
    assert orders.probability.between(0, 1).all()
    return orders


@pytest.mark.parametrize("forecast", [checked_bands, checked_volumes, checked_orders])
def test_forecasts_are_finite_for_edge_cases(spark, odd_dir, forecast):
    assert len(forecast(spark, odd_dir)) > 0


def test_bands_have_90_percent_coverage_and_beat_global_baseline(spark, data_dir):
    bands = checked_bands(spark, data_dir)
    training = run_sql(data_dir, f"{NEXT_CLOSE_SQL} {TRAINING}").to_pandas()

    def compute_interval_score(lower: pd.Series, upper: pd.Series) -> float:
        exceedance = (bands.next_close - bands.next_close.clip(lower, upper)).abs()
        return ((upper - lower + 20 * exceedance) / bands.close_price).mean()

    lower_ratio, upper_ratio = (training.next_close / training.close_price).quantile(
        [0.05, 0.95]
    )
    baseline = compute_interval_score(
        bands.close_price * lower_ratio, bands.close_price * upper_ratio
    )
    assert (
        0.87
        <= bands.next_close.between(bands.lower_price, bands.upper_price).mean()
        <= 0.93
    )
    assert (
        compute_interval_score(bands.lower_price, bands.upper_price) <= 0.95 * baseline
    )


def test_volume_forecasts_beat_per_asset_mean_baseline(spark, data_dir):
    volumes = checked_volumes(spark, data_dir)
    training = run_sql(data_dir, f"{NEXT_VOLUME_SQL} {TRAINING}").to_pandas()
    training["target"] = np.log1p(training.next_volume)
    baseline = volumes.join(
        training.groupby(ASSET_KEY).target.mean(), on=ASSET_KEY
    ).target.fillna(training.target.mean())
    actual = np.log1p(volumes.next_volume)
    assert np.linalg.norm(
        actual - volumes.predicted_log_volume
    ) <= 0.85 * np.linalg.norm(actual - baseline)


def test_fill_probabilities_rank_traded_orders_higher(spark, data_dir):
    orders = checked_orders(spark, data_dir)
    mean_rank = orders.probability.rank()[orders.traded].mean()
    roc_auc = (mean_rank - (orders.traded.sum() + 1) / 2) / (~orders.traded).sum()
    assert roc_auc >= 0.65
    assert orders.probability.mean() == pytest.approx(orders.traded.mean(), abs=0.1)


def test_forecasts_have_no_lookahead_bias(spark, odd_dir):
    lake_df = LAKE.load(spark, odd_dir)
    events_df = EVENTS.load(spark, odd_dir)
    cutoff = "TIMESTAMP_NTZ '2026-06-15 14:20:00'"
    perturbed_df = lake_df.selectExpr(
        *BAR_KEY,
        *(
            f"if(market_time > {cutoff}, 3, 1) * {name} AS {name}"
            for name in ["close_price", "volume"]
        ),
    )

    def collect_forecasts(bars_df) -> list[list]:
        cutoff_filter = f"market_time <= {cutoff}"
        return [
            price_bands.build_band_examples(bars_df)
            .where(cutoff_filter)
            .drop("next_close")
            .collect(),
            volume.forecast_volumes(bars_df, FIRST_DAY)
            .where(cutoff_filter)
            .drop("next_volume")
            .collect(),
            fills.build_order_examples(events_df, bars_df)
            .where(f"signal_time <= {cutoff}")
            .collect(),
        ]

    for before, after in zip(
        collect_forecasts(lake_df), collect_forecasts(perturbed_df), strict=True
    ):
        assert_same_rows(before, after)


def test_forecasts_fall_back_and_fit_raises_without_training_data(spark, odd_dir):
    lake_df = LAKE.load(spark, odd_dir)
    early_cutoff = date(2020, 1, 1)
    assert np.isfinite(
        volume.forecast_volumes(lake_df, early_cutoff).toPandas().predicted_log_volume
    ).all()
    orders_df = fills.predict_fills(
        fills.build_order_examples(EVENTS.load(spark, odd_dir), lake_df), early_cutoff
    )
    assert set(collect_sorted_rows(orders_df, "probability")) == {(0.5,)}
    with pytest.raises(EmptyInputError):
        price_bands.fit_band_model(lake_df.limit(1))


def test_volume_profiles_are_assigned_to_nearest_centroid(spark, any_dir):
    hourly_sql = "SELECT *, hour(market_time) AS hour FROM bronze_bars WHERE volume > 0 AND hour BETWEEN 9 AND 15"
    volumes = (
        run_sql(any_dir, hourly_sql)
        .to_pandas()
        .groupby([*ASSET_KEY, "hour"])
        .volume.sum()
        .unstack(fill_value=0)
    )
    profiles = volumes.div(volumes.sum(axis=1), axis=0)
    clusters = (
        queries.volume_profile_clusters(spark, any_dir)
        .toPandas()
        .set_index(ASSET_KEY)
        .sort_index()
    )
    assert clusters.peak_hour.to_dict() == volumes.idxmax(axis=1).to_dict()
    centroids = profiles.groupby(clusters.cluster_id).mean()
    min_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert (
        len(centroids) <= 4
        and np.isclose(clusters.distance, min_distances).mean() >= 0.98
    )
    assert (clusters.distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_injected_outliers_are_flagged_as_anomalies(spark):
    lake_bars = [
        bar("A", f"18 {9 + n // 12:02d}:{n % 12 * 5:02d}", 100 + n % 3 / 10, 100 + n)
        for n in range(60)
    ]
    # The outlier close price and volumes are synthetic.
    recent_bars = [
        bar("A", "10:00", 100.0, volume=None),
        bar("A", "10:05", 100.1, volume=120),
        bar("A", "10:10", 100.1, volume=10**7),
        bar("A", "10:15", 1001.0, volume=120),
        bar("new", "10:20", 5.0, volume=120),
        bar("new", "10:25", 5.0, volume=10**7),
    ]
    scores_df = anomalies.score_anomalies(
        create_df(spark, HISTORY, recent_bars), create_df(spark, LAKE, lake_bars)
    )
    trait_rows = collect_sorted_rows(
        scores_df.selectExpr("market_time", "if(is_anomaly, unusual_trait, NULL)")
    )
    assert [trait for _, trait in trait_rows] == [
        None,
        None,
        "volume_level",
        "price_move",
        None,
        "volume_level",
    ]


def test_flags_outliers_at_open_and_after_gaps_but_not_next_bars_or_level_shifts(spark):
    lake_bars = [
        bar("A", f"18 {9 + n // 12:02d}:{n % 12 * 5:02d}", 100 + n % 3 / 10)
        for n in range(60)
    ]
    # The outlier close prices are synthetic.
    closes = {
        "09:00": 1000,
        "09:05": 100,
        "09:10": 100.1,
        "11:00": 103,
        "11:05": 100.2,
        "11:10": 100,
        "11:15": 100.1,
    }
    closes |= {
        "11:20": 100,
        "13:00": 110,
        "13:05": 110.1,
        "13:10": 110,
        "13:15": 110.2,
        "15:30": 11,
    }
    recent_bars = [bar("A", time, close) for time, close in closes.items()]
    recent_df = create_df(spark, HISTORY, recent_bars)
    overlapping_df = create_df(spark, LAKE, lake_bars + recent_bars)
    flagged_df = anomalies.score_anomalies(recent_df, overlapping_df).where(
        "is_anomaly"
    )
    assert collect_sorted_rows(flagged_df, "market_time") == [
        (at("09:00"),),
        (at("11:00"),),
        (at("15:30"),),
    ]
    assert (
        collect_sorted_rows(anomalies.get_training_bars(overlapping_df, recent_df))
        == lake_bars
    )


def test_all_valid_bars_are_scored_with_low_anomaly_rate(spark, data_dir):
    scores_df = queries.bar_anomaly_scores(spark, data_dir)
    validation_sql = get_reference_sql("dq_quarantine").replace(
        "ohlcv_history", "(FROM ohlcv_history UNION ALL FROM ohlcv_recent)"
    )
    valid_keys_sql = f"SELECT {', '.join(BAR_KEY)} FROM ({validation_sql}) WHERE destination = 'bronze'"
    assert_matches_sql(scores_df.select(*BAR_KEY), data_dir, valid_keys_sql)
    assert 0 < scores_df.toPandas().is_anomaly.mean() < 0.02


def test_incremental_features_include_previous_day_lookback(spark, odd_dir, tmp_path):
    features.build_feature_mart(
        spark, lake=LAKE.path(odd_dir), mart=str(tmp_path), first_day=FIRST_DAY
    )
    expected_sql = f"SELECT * FROM ({get_reference_sql('band_model_features')}) WHERE market_time >= '{FIRST_DAY}'"
    assert_matches_sql(
        StoredTable(spark, str(tmp_path)).read().drop("partition_date"),
        odd_dir,
        expected_sql,
    )


def test_partial_publish_keeps_latest_band_per_asset_in_current_table(spark, tmp_path):
    batches = [
        [bar("A", "18 10:00", 1.0), bar("B", "10:00", 2.0)],
        [bar("A", "17 10:00", 3.0), bar("B", "09:55", 4.0)],
    ]
    for bands in batches:
        publish_bands(
            create_df(spark, LAKE, bands), f"{tmp_path}/history", f"{tmp_path}/current"
        )
    assert read_stored_rows(spark, tmp_path / "history", "close_price") == [
        (1,),
        (3,),
        (4,),
    ]
    assert read_stored_rows(
        spark, tmp_path / "current", "asset_code", "close_price"
    ) == [("A", 1), ("B", 4)]
