"""Backtest of the band strategy: buy after a close below the band, sell after a close above it.

Buy signals are ignored while long, and sell signals while flat. Whether an asset is held at a bar therefore depends
only on its most recent prior breach, so the backtest does not need to iterate over the bars.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.market import ASSET_KEY, BAR_KEY, HAS_PRICE
from candleworks.operators.ordered import by_day, with_previous
from candleworks.plans.trading.bands import join_bars_to_bands
from candleworks.scratch import materialize


def simulate_band_trades(bars: DataFrame, bands: DataFrame) -> DataFrame:
    """Return one row per trade. Signals execute at the next bar's close, without fees; open trades end at the last bar."""
    day_slice = by_day("market_time")
    classified_bars = join_bars_to_bands(bars.filter(HAS_PRICE), bands).select(
        *BAR_KEY, "close_price", "direction"
    )
    should_hold = F.expr(
        "CASE direction WHEN 'below' THEN true WHEN 'above' THEN false END"
    )
    position_states = materialize(
        with_previous(
            classified_bars, ASSET_KEY, "market_time", day_slice, held=should_hold
        )
        .drop("direction")
        .fillna(False)
    )
    # All bars of a trade, including its exit, share the same preceding flat time, so `flat_at` is the grouping key.
    lag_exprs = {
        "was_held": F.col("held"),
        "flat_at": F.expr("if(held, NULL, market_time)"),
    }
    return (
        with_previous(position_states, ASSET_KEY, "market_time", day_slice, **lag_exprs)
        .filter("held OR was_held")
        .groupBy(*ASSET_KEY, "flat_at")
        .agg(
            F.expr("min(market_time) AS entry_time"),
            F.expr("min_by(close_price, market_time) AS entry_price"),
            F.expr("max(market_time) AS exit_time"),
            F.expr("max_by(close_price, market_time) AS exit_price"),
            F.expr("bool_and(held) AS is_open"),
            F.expr("(exit_price - entry_price) / entry_price AS trade_return"),
            F.expr("count(*) - 1 AS bars_held"),
            F.expr("min(close_price) AS worst_close"),
        )
        .drop("flat_at")
    )
