"""Tests comparing sketch estimates and similarity searches with exact results, on sample and edge-case data."""

import math
import tracemalloc
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from candleworks.plans.quotes import sketches
from candleworks.plans.shared_sql import RETURNS
from candleworks.queries import QUERIES
from candleworks.sources.tables import LAKE
from tests.helpers import at, collect_sorted_rows, run_sql, save

NON_NULL_KEY_QUOTES_SQL = "SELECT * FROM minute_quotes WHERE asset_code IS NOT NULL AND quote_time IS NOT NULL"


def load_returns(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, f"WITH {RETURNS} SELECT * FROM returns").to_pandas()


def assert_quantiles(
    values: pd.Series, estimates: dict[float, float], rank_error: float
) -> None:
    sorted_values = np.sort(values)
    for quantile, estimate in estimates.items():
        rank_bounds = math.floor((quantile - rank_error) * len(values)) - 1, math.ceil(
            (quantile + rank_error) * len(values)
        )
        lower_bound, upper_bound = sorted_values.take(rank_bounds, mode="clip")
        assert lower_bound - 1e-12 <= estimate <= upper_bound + 1e-12


def test_active_asset_estimates_are_within_five_percent(spark, any_dir):
    quotes_pdf = run_sql(any_dir, NON_NULL_KEY_QUOTES_SQL).to_pandas()
    floor = quotes_pdf.quote_time.dt.floor
    quotes_pdf = quotes_pdf.assign(
        minute=floor("min"), hour=floor("h"), day=floor("D"), all=floor("D").min()
    )
    quotes_by_period = {
        (grain, start): group
        for grain in ("hour", "day", "all")
        for start, group in quotes_pdf.groupby(grain)
    }
    for row in QUERIES["approx_active_assets"](spark, any_dir).collect():
        group = quotes_by_period.pop((row.grain, row.period))
        assert row.deliveries == len(group)
        assert row.assets == pytest.approx(group.asset_code.nunique(), rel=0.05)
        assert row.asset_minutes == pytest.approx(
            len(group.drop_duplicates(["asset_code", "minute"])), rel=0.05
        )
    assert not quotes_by_period


def test_latency_percentiles_are_within_rank_error_bound(spark, any_dir):
    quotes_pdf = run_sql(any_dir, "SELECT * FROM minute_quotes").to_pandas()
    latencies = (quotes_pdf.received_at - quotes_pdf.quote_time).dt.total_seconds()
    latencies_by_hour = dict(
        iter(latencies.groupby(quotes_pdf.quote_time.dt.floor("h")))
    )
    for row in QUERIES["approx_feed_latency"](spark, any_dir).collect():
        hour_latencies = latencies_by_hour.pop(row.quote_hour)
        assert (row.deliveries, row.over_horizon) == (
            len(hour_latencies),
            (hour_latencies > 1800).sum(),
        )
        assert_quantiles(
            hour_latencies, {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}, 0.001
        )
    assert not latencies_by_hour


def test_heavy_hitters_include_all_above_one_percent_and_none_below_half_percent(
    spark, any_dir
):
    exact_counts_sql = f"""SELECT CAST(quote_time AS DATE) AS day, asset_code, count(*) AS n, sum(n) OVER (PARTITION BY day)
        FROM ({NON_NULL_KEY_QUOTES_SQL}) GROUP BY 1, 2"""
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(QUERIES["approx_heavy_assets"](spark, any_dir))
    }
    for day, code, exact_count, daily_total in zip(
        *run_sql(any_dir, exact_counts_sql).to_pydict().values(), strict=True
    ):
        if (day, code) in heavy_hitters:
            estimate, total = heavy_hitters.pop((day, code))
            assert (
                total == daily_total
                and exact_count >= total / 200
                and abs(estimate - exact_count) <= total / 200
            )
        else:
            assert exact_count < daily_total / 100
    assert not heavy_hitters


def test_sketch_error_bounds_hold_when_cardinality_exceeds_capacity(spark):
    code_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 99 = 1 THEN 'warm' ELSE string(id) END AS asset_code"
    quotes_df = spark.range(198_000).selectExpr(
        code_expr, "TIMESTAMP_NTZ '2026-06-19 10:00:00' AS quote_time"
    )
    heavy_hitters = dict(
        collect_sorted_rows(
            sketches.find_heavy_hitters(quotes_df), "asset_code", "estimated_rows"
        )
    )
    assert heavy_hitters == pytest.approx({"hot": 66_000, "warm": 2_000}, abs=990)
    assert sketches.count_active_assets(quotes_df).first().assets == pytest.approx(
        130_002, rel=0.05
    )


def test_distinct_estimates_are_unaffected_by_duplicates_and_repartitioning(spark):
    time_expr = (
        "TIMESTAMP_NTZ '2026-06-19' + int(sqrt(id)) * INTERVAL 3 MINUTES AS quote_time"
    )
    quotes_df = spark.range(310_000, numPartitions=3).selectExpr(
        "string(id % 40000) AS asset_code", time_expr
    )
    expected_df, actual_df = (
        sketches.count_active_assets(df)
        for df in (quotes_df, quotes_df.union(quotes_df.repartition(5)))
    )
    assert collect_sorted_rows(expected_df.drop("deliveries")) == collect_sorted_rows(
        actual_df.drop("deliveries")
    )


def compute_exact_similarities(data_dir: str) -> tuple[pd.DataFrame, set[tuple]]:
    """Return the cosine similarity matrix of stock returns and up to five ranked nearest neighbors per stock."""
    stock_returns_pdf = load_returns(data_dir).query("asset_type == 'STOCK'")
    vectors = stock_returns_pdf.pivot(
        index="market_time", columns="asset_code", values="r"
    )
    vectors = vectors.loc[
        :, (vectors.count() >= 30) & (vectors.abs().max() > 0)
    ].fillna(0)
    vectors /= np.linalg.norm(vectors, axis=0)
    similarities = vectors.T @ vectors
    top_peers = {
        code: similarities[code]
        .drop(code)
        .loc[lambda scores: scores >= 0.4]
        .nlargest(5)
        .index
        for code in similarities
    }
    return similarities, {
        (code, peer, rank)
        for code in top_peers
        for rank, peer in enumerate(top_peers[code], start=1)
    }


def create_market_lake(spark, data_dir, log_returns: np.ndarray):
    """Create a lake table with one stock per row of `log_returns`, given in units of 0.001."""
    times = [
        at("09:00") + timedelta(minutes=5 * step)
        for step in range(log_returns.shape[1])
    ]
    bars = [
        (
            "STOCK",
            f"{stock_index:04d}",
            time,
            None,
            None,
            None,
            close,
            None,
            time.date(),
            time.hour,
            None,
        )
        for stock_index, close_prices in enumerate(
            100 * np.exp(0.001 * log_returns.cumsum(axis=1))
        )
        for time, close in zip(times, close_prices, strict=True)
    ]
    return LAKE.read(spark, save(data_dir, LAKE, bars))
