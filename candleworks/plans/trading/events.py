"""Helpers for the event log of signals and broker execution reports. Any event may be delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.market import POSITION_KEY
from candleworks.operators.keyed import first_by_key

HAS_SIDE = "side IN ('BUY', 'SELL')"
HAS_AMOUNTS = "quantity > 0 AND price > 0"
IS_SIGNAL = "event_kind = 'signal'"
IS_TRADE = f"event_kind = 'fill' AND {HAS_AMOUNTS}"
SIGNED_QUANTITY = "if(side = 'BUY', quantity, -quantity)"
EVENT_ORDER = ["event_time", "event_id"]


def get_distinct_fills(events: DataFrame) -> DataFrame:
    """Return the deduplicated fills that change a position."""
    fills = events.filter(f"{IS_TRADE} AND {HAS_SIDE}")
    return fills.select(
        *EVENT_ORDER, *POSITION_KEY, "side", "quantity", "price"
    ).distinct()


def deduplicate_signals(events: DataFrame) -> DataFrame:
    """Return the earliest signal event for each `signal_id`."""
    return first_by_key(events.filter(IS_SIGNAL), ["signal_id"], *EVENT_ORDER)


def positions(fills: DataFrame) -> DataFrame:
    """Aggregate fills into a net holding (negative if short) and net cash flow per account and asset."""
    return fills.groupBy(*POSITION_KEY).agg(
        F.expr(f"sum({SIGNED_QUANTITY}) AS holding"),
        F.expr(f"sum(-{SIGNED_QUANTITY} * price) AS cash"),
        F.expr("count(*) AS fills"),
        F.expr("max(event_time) AS last_fill_time"),
    )


def add_positions(moves: DataFrame) -> DataFrame:
    """Merge partial `positions` aggregates computed from separate sets of fills."""
    sum_exprs = (F.sum(name).alias(name) for name in ["holding", "cash", "fills"])
    return moves.groupBy(*POSITION_KEY).agg(
        *sum_exprs, F.max("last_fill_time").alias("last_fill_time")
    )
