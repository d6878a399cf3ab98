"""Enrich fills and signals with market data to evaluate execution quality and strategy performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.times import at_minute, minutes
from candleworks.market import ASSET_KEY, BAR_KEY, HAS_PRICE, HORIZON_MINUTES
from candleworks.operators.ordered import asof_join, asof_lookup, by_period
from candleworks.plans.trading.bands import band_position, get_valid_bands
from candleworks.plans.trading.events import HAS_SIDE


def enrich_fills(
    fills: DataFrame,
    bars: DataFrame,
    bands: DataFrame,
    max_age_minutes: int = HORIZON_MINUTES,
) -> DataFrame:
    """As-of join each fill to the latest bar (null if stale) and the band in effect at execution time."""
    closes = bars.select(*BAR_KEY, "close_price")
    is_recent = f"bar.market_time >= event_time - INTERVAL {max_age_minutes} MINUTES"
    return (
        asof_join(
            fills,
            ASSET_KEY,
            "event_time",
            by_period,
            bar=closes,
            band=get_valid_bands(bands),
        )
        .withColumns(
            {
                "bar": F.expr(f"if({is_recent}, bar, NULL)"),
                "band_position": band_position("price"),
            }
        )
        .selectExpr(
            "event_id",
            *ASSET_KEY,
            "event_time",
            "price",
            "bar.market_time AS bar_time",
            "bar.close_price AS bar_close",
            "band.band_id",
            "band_position",
        )
    )


def compute_forward_returns(
    signals: DataFrame, bars: DataFrame, horizons: Sequence[int] = (5, 30, 60)
) -> DataFrame:
    """Compute each signal's side-adjusted forward return at each horizon (in minutes), capped at the end of the day.

    A single as-of lookup finds the entry and all exits. Signals are exploded by horizon only after the last shuffle.
    """
    valid_signals = signals.filter(HAS_SIDE).select(
        "signal_id", *ASSET_KEY, "side", "event_time"
    )
    closes = bars.filter(HAS_PRICE).select(*BAR_KEY, "close_price")
    day_end = at_minute(F.to_date("event_time"), 24 * 60) - F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    exit_times = {
        str(horizon): F.least(F.col("event_time") + minutes(horizon), day_end)
        for horizon in horizons
    }
    exit_structs = ", ".join(
        f"struct({horizon} AS horizon_minutes, `bar_{horizon}` AS exit)"
        for horizon in horizons
    )
    return (
        asof_lookup(
            valid_signals,
            ASSET_KEY,
            "event_time",
            by_period,
            also_at=exit_times,
            bar=closes,
        )
        .selectExpr(
            "signal_id",
            "side",
            "event_time",
            "bar AS entry",
            f"inline(array({exit_structs}))",
        )
        .filter("horizon_minutes > 0 AND date(entry.market_time) = date(event_time)")
        .selectExpr(
            "signal_id",
            "horizon_minutes",
            "side",
            "entry.close_price AS entry_close",
            "if(exit.market_time > entry.market_time, exit.close_price, NULL) AS exit_close",
            "if(side = 'BUY', exit_close - entry_close, entry_close - exit_close) / entry_close AS forward_return",
        )
    )
