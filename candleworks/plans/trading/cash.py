"""Audit each account's buying power at the time it placed a buy order.

Payments, fills, orders, cancellations and rejections are all converted to deltas to an account's cash or reserved
balance. Running sums of the deltas give the balances for every order, without a self-join to earlier orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.operators.keyed import join_lookup
from candleworks.operators.ordered import by_period, union_by_name, with_running_sums
from candleworks.plans.trading.events import (
    HAS_AMOUNTS,
    HAS_SIDE,
    IS_TRADE,
    SIGNED_QUANTITY,
    deduplicate_signals,
)
from candleworks.scratch import materialize


def _to_decimal(amount_expr: str) -> str:
    """Cast to decimal so that a reservation and its release cancel exactly, regardless of summation order."""
    return f"CAST({amount_expr} AS decimal(36, 10))"


def deduplicate_payments(balances: DataFrame) -> DataFrame:
    """Return each account's distinct opening cash, deposit and withdrawal entries."""
    return (
        balances.filter("amount != 0")
        .select("entry_id", "account_id", "booked_at", "amount")
        .distinct()
    )


def audit_orders(events: DataFrame, balances: DataFrame) -> DataFrame:
    """Return the cash and reserved balances strictly before each buy order, and whether available cash covered it."""
    orders = materialize(
        deduplicate_signals(events)
        .filter(f"side = 'BUY' AND {HAS_AMOUNTS}")
        .selectExpr(
            "signal_id", "account_id", "event_time AS time", "quantity", "price"
        )
    )
    fills = events.filter(f"{IS_TRADE} AND {HAS_SIDE}").distinct()
    deltas = [
        deduplicate_payments(balances).selectExpr(
            "account_id", "booked_at AS time", f"{_to_decimal('amount')} AS paid"
        ),
        fills.selectExpr(
            "account_id",
            "event_time AS time",
            f"{_to_decimal(f'-{SIGNED_QUANTITY} * price')} AS paid",
        ),
        orders.selectExpr(
            "account_id",
            "time",
            f"{_to_decimal('quantity * price')} AS bound",
            "true AS has_order",
        ),
        _compute_releases(
            orders, fills, events.filter("event_kind IN ('cancel', 'reject')")
        ),
    ]
    agg_exprs = (
        F.expr("sum(paid) AS paid"),
        F.expr("sum(bound) AS bound"),
        F.expr("any(has_order) AS asked"),
    )
    net_deltas = materialize(
        union_by_name(*deltas).groupBy("account_id", "time").agg(*agg_exprs)
    )
    sum_cols = {"cash": F.col("paid"), "reserved": F.col("bound")}
    prior_balances = (
        with_running_sums(
            net_deltas,
            ["account_id"],
            ["time"],
            by_period("time"),
            inclusive=False,
            **sum_cols,
        )
        .filter("asked")
        .selectExpr(
            "account_id",
            "time",
            *(f"coalesce(double({name}), 0) AS {name}" for name in sum_cols),
        )
    )
    return join_lookup(orders, prior_balances, ["account_id", "time"]).selectExpr(
        "signal_id",
        "account_id",
        "time AS signal_time",
        "quantity * price AS order_value",
        "cash",
        "reserved",
        "cash - reserved AS orderable",
        "order_value <= orderable AS covered",
    )


def _compute_releases(
    orders: DataFrame, fills: DataFrame, terminal_events: DataFrame
) -> DataFrame:
    """Compute the reserved cash each report releases, capped at what remains. A cancel or reject releases all of it."""
    reports = fills.selectExpr(
        "signal_id", "event_id", "event_time", "quantity AS units"
    ).unionByName(
        terminal_events.select("signal_id", "event_id", "event_time"),
        allowMissingColumns=True,
    )
    # An execution report timestamped before its order takes effect at the order's time.
    clamped_reports = reports.join(orders, "signal_id").withColumns(
        {
            "time": F.greatest("time", "event_time"),
            "units": F.least("units", "quantity"),
        }
    )
    running_totals = with_running_sums(
        clamped_reports,
        ["signal_id"],
        ["time", "event_id"],
        by_period("time"),
        done=F.col("units"),
    )
    reserved_after, reserved_before = (
        _to_decimal(f"greatest(quantity - ({released_units}), 0) * price")
        for released_units in ("done", "done - units")
    )
    return running_totals.selectExpr(
        "account_id", "time", f"{reserved_after} - {reserved_before} AS bound"
    )
