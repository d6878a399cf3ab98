"""Entry points that run the trading jobs and reports on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candleworks.plans.trading import backtest, bands, cash, execution, profit, signals
from candleworks.plans.trading.cycle import run_trading_cycle
from candleworks.plans.trading.events import (
    get_distinct_fills,
    deduplicate_signals,
    positions,
)
from candleworks.scratch import create_scratch_folder
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import BALANCES, BANDS, EVENTS, HISTORY, LAKE, SESSIONS

TRADING_SLOT = datetime(2026, 6, 19, 14, 0)


def _load_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_fills(EVENTS.load(spark, data_dir))


def _get_market_input_paths(data_dir: str) -> dict[str, str]:
    return {
        "history": HISTORY.path(data_dir),
        "bands": BANDS.path(data_dir),
        "events": EVENTS.path(data_dir),
    }


def band_signal_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buy and sell signals appended for one trading slot."""
    signals_path = create_scratch_folder(spark, "signals")
    return signals.raise_signals(
        spark,
        slot=TRADING_SLOT,
        signals=signals_path,
        **_get_market_input_paths(data_dir),
    )


def signal_fill_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all broker execution reports and return the updated signal table."""
    book_path = create_scratch_folder(spark, "signal-book")
    signals.update_signals(spark, events=EVENTS.path(data_dir), book=book_path)
    return (
        StoredTable(spark, f"{book_path}/signals")
        .read()
        .drop("rejected", "cancelled", "event_id", "signal_date")
    )


def trading_service_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full trading cycle and return its orders, with the cash and band each was based on."""
    book_path = create_scratch_folder(spark, "cycle")
    balances_path = BALANCES.path(data_dir)
    return run_trading_cycle(
        spark,
        slot=TRADING_SLOT,
        book=book_path,
        balances=balances_path,
        **_get_market_input_paths(data_dir),
    )


def orderable_cash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buy order with the account's available cash at order time."""
    return cash.audit_orders(
        EVENTS.load(spark, data_dir), BALANCES.load(spark, data_dir)
    )


def band_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the band strategy on the entire lake and return the simulated trades."""
    return backtest.simulate_band_trades(
        LAKE.load(spark, data_dir), BANDS.load(spark, data_dir)
    )


def holding_band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each open position against its asset's current band."""
    market_state = bands.build_market_state(
        HISTORY.load(spark, data_dir), BANDS.load(spark, data_dir)
    )
    return bands.check_holdings(positions(_load_fills(spark, data_dir)), market_state)


def band_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the lake's close prices fell within their band, per asset and day."""
    return bands.compute_hit_rates(
        LAKE.load(spark, data_dir), BANDS.load(spark, data_dir)
    )


def band_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contiguous period in which an asset closed outside its band."""
    return bands.find_breach_episodes(
        LAKE.load(spark, data_dir), BANDS.load(spark, data_dir)
    )


def fills_asof_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fill with the market price and band as of the fill time."""
    return execution.enrich_fills(
        _load_fills(spark, data_dir),
        LAKE.load(spark, data_dir),
        BANDS.load(spark, data_dir),
    )


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-, 30- and 60-minute forward returns for each signal."""
    return execution.compute_forward_returns(
        deduplicate_signals(EVENTS.load(spark, data_dir)), LAKE.load(spark, data_dir)
    )


def realized_profit_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed trades and their realized profit, using FIFO matching."""
    return profit.match_trades_fifo(_load_fills(spark, data_dir))


def average_cost_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position size and average cost after each fill."""
    return profit.compute_average_costs(_load_fills(spark, data_dir))


def account_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mark-to-market profit and drawdown per account and session."""
    return profit.compute_equity_curves(
        _load_fills(spark, data_dir),
        LAKE.load(spark, data_dir),
        SESSIONS.load(spark, data_dir),
    )
