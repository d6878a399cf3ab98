"""The trading cycle that follows each collection run: check cash, select bands, place orders and record results.

Orders are written to an outbox as signal events. The order gateway is responsible for sending them and for writing
the broker's execution reports to the event log that the next cycle reads.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.times import wall_clock
from candleworks.market import (
    ASSET_KEY,
    BAR_KEY,
    HAS_PRICE,
    HORIZON_MINUTES,
    POSITION_KEY,
)
from candleworks.operators.keyed import first_by_key, join_lookup
from candleworks.operators.ordered import union_by_name, with_running_sums
from candleworks.plans.analytics.bands import rolling_price_bands
from candleworks.plans.trading.bands import get_current_bands, build_market_state
from candleworks.plans.trading.cash import deduplicate_payments
from candleworks.plans.trading.events import (
    HAS_AMOUNTS,
    HAS_SIDE,
    IS_TRADE,
    add_positions,
    get_distinct_fills,
    deduplicate_signals,
    positions,
)
from candleworks.plans.trading.signals import (
    filter_as_of,
    open_ledger,
    record_events,
    find_new_events,
)
from candleworks.scratch import materialize
from candleworks.session import run_concurrently
from candleworks.sources.landed import UnreadFiles
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import BALANCES, BANDS, EVENTS, HISTORY


@dataclass(frozen=True)
class TradingPolicy:
    """Each account's opening cash, in addition to its booked payments, and its budget per new position."""

    opening_cash: float = 0.0
    order_budget: float = 2_000_000.0

    def __post_init__(self) -> None:
        if self.order_budget <= 0:
            raise ValueError("the order budget must be positive")


def select_cycle_bands(
    history: DataFrame, model_bands: DataFrame, slot: datetime
) -> DataFrame:
    """Select one band per asset: prefer a same-day model band, then a rolling band, then an older model band."""
    valid_bars = history.filter(HAS_PRICE).dropna(subset=BAR_KEY)
    closes = valid_bars.groupBy(*BAR_KEY).agg(F.max("close_price").alias("close_price"))
    latest_model_bands = get_current_bands(model_bands).selectExpr(
        "*",
        "'model' AS band_source",
        f"if(date(computed_at) = DATE '{slot.date()}', 1, 3) AS choice",
    )
    rolling_bands = rolling_price_bands(
        join_lookup(
            closes, latest_model_bands.filter("choice = 1"), ASSET_KEY, "left_anti"
        )
    ).selectExpr(
        *ASSET_KEY,
        "market_time AS computed_at",
        "lower_price",
        "upper_price",
        "'rolling' AS band_source",
        "2 AS choice",
    )
    candidates = latest_model_bands.unionByName(rolling_bands, allowMissingColumns=True)
    return first_by_key(candidates, ASSET_KEY, "choice", F.desc("computed_at")).drop(
        "choice"
    )


def get_working_orders(events: DataFrame, slot: datetime) -> DataFrame:
    """Return open orders placed earlier on the slot's date, with their `unfilled` quantity. Orders expire overnight."""
    day_events = events.filter(f"date(event_time) = DATE '{slot.date()}'")
    order_status = (
        day_events.distinct()
        .groupBy("signal_id")
        .agg(
            F.expr(f"sum(if({IS_TRADE}, quantity, 0)) AS filled"),
            F.expr("bool_or(event_kind IN ('cancel', 'reject')) AS ended"),
        )
    )
    return (
        deduplicate_signals(day_events)
        .filter(F.col("event_time") < wall_clock(slot))
        .join(order_status, "signal_id")
        .filter(f"{HAS_SIDE} AND {HAS_AMOUNTS} AND filled < quantity AND NOT ended")
        .selectExpr(*POSITION_KEY, "side", "price", "quantity - filled AS unfilled")
    )


def compute_account_states(
    holdings: DataFrame,
    working_orders: DataFrame,
    payments: DataFrame | None,
    policy: TradingPolicy,
) -> DataFrame:
    """Compute each account's `free_cash` and `mode`: 'scan' if it can afford an entry, else 'holdings' (exits only)."""
    reservations = working_orders.filter("side = 'BUY'").selectExpr(
        "account_id", "-unfilled * price AS cash"
    )
    cash_flows = holdings.select("account_id", "cash").union(reservations)
    if payments is not None:
        cash_flows = cash_flows.union(payments.select("account_id", "amount"))
    return (
        cash_flows.groupBy("account_id")
        .agg((F.sum("cash") + policy.opening_cash).alias("free_cash"))
        .withColumn(
            "mode",
            F.when(F.col("free_cash") >= policy.order_budget, "scan").otherwise(
                "holdings"
            ),
        )
    )


def plan_orders(
    accounts: DataFrame,
    holdings: DataFrame,
    working_orders: DataFrame,
    market_state: DataFrame,
    policy: TradingPolicy,
) -> DataFrame:
    """Plan at most one order per account and asset, skipping those that already have a working order.

    Every account closes longs above their band and shorts below it. Accounts in 'scan' mode also buy assets in which
    they have no position, starting with those furthest below their band, up to their available cash.
    """
    open_positions = holdings.filter("holding != 0")
    exits = (
        join_lookup(open_positions, market_state, ASSET_KEY, "inner")
        .filter("band_position = if(holding > 0, 'above', 'below')")
        .join(accounts, "account_id")
        .selectExpr(
            "*",
            "'exit' AS purpose",
            "if(holding > 0, 'SELL', 'BUY') AS side",
            "abs(holding) AS quantity",
        )
        .join(working_orders, POSITION_KEY, "left_anti")
    )
    excluded_keys = (
        open_positions.select(*POSITION_KEY)
        .union(working_orders.select(*POSITION_KEY))
        .distinct()
    )
    entries = _plan_entry_orders(
        accounts.filter("mode = 'scan'"),
        excluded_keys,
        market_state,
        policy.order_budget,
    )
    price_cols = ["close_price", "lower_price", "upper_price"]
    output_cols = [
        *POSITION_KEY,
        "mode",
        "free_cash",
        "purpose",
        "side",
        "quantity",
        *price_cols,
    ]
    return exits.select(*output_cols).union(entries.select(*output_cols))


def _plan_entry_orders(
    accounts: DataFrame,
    excluded_keys: DataFrame,
    market_state: DataFrame,
    budget: float,
) -> DataFrame:
    """Plan entries from one global ranking of candidates. Each account needs only the top (affordable + excluded) ranks."""
    discount = F.expr("1 - close_price / lower_price")
    candidates = market_state.filter(
        f"band_position = 'below' AND close_price <= {budget}D"
    ).withColumn("shallowness", -discount)
    discount_slice = F.floor(-discount * 10**5)
    ranked_candidates = materialize(
        with_running_sums(
            candidates, [], ["shallowness", *ASSET_KEY], discount_slice, rank=F.lit(1)
        )
    )
    excluded_ranks = excluded_keys.join(ranked_candidates, ASSET_KEY).select(
        "account_id", "rank"
    )
    max_rank_expr = (
        f"least(affordable + coalesce(count, 0), {max(ranked_candidates.count(), 1)})"
    )
    return (
        accounts.withColumn("affordable", F.floor(F.col("free_cash") / budget))
        .join(excluded_ranks.groupBy("account_id").count(), "account_id", "left")
        .withColumn("rank", F.expr(f"explode(sequence(1, {max_rank_expr}))"))
        .join(excluded_ranks, ["account_id", "rank"], "left_anti")
        .withColumn(
            "turn", F.expr("row_number() OVER (PARTITION BY account_id ORDER BY rank)")
        )
        .filter("turn <= affordable")
        .join(ranked_candidates, "rank")
        .selectExpr(
            "*",
            "'entry' AS purpose",
            "'BUY' AS side",
            f"floor({budget}D / close_price) AS quantity",
        )
    )


def _as_signal_events(orders: DataFrame, slot: datetime) -> DataFrame:
    """Convert orders to signal events, using the last close as the limit price.

    Ids increase with the slot so that lookups of recent signals can skip older files.
    """
    hash_slice = F.pmod(F.hash(*POSITION_KEY), F.lit(2**16))
    numbered_orders = with_running_sums(
        materialize(orders), [], POSITION_KEY, hash_slice, signal_id=F.lit(1)
    )
    id_offset = (slot - datetime.min) // timedelta(minutes=1) << 32
    return numbered_orders.withColumns(
        {
            **dict.fromkeys(["event_id", "signal_id"], F.col("signal_id") + id_offset),
            "event_kind": F.lit("signal"),
            "event_time": wall_clock(slot),
            "event_date": F.lit(slot.date()),
        }
    ).withColumnRenamed("close_price", "price")


def _update_holdings(
    position_table: StoredTable, ledger: StoredTable, new_events: DataFrame
) -> DataFrame:
    """Apply new events to the stored positions, or recompute them all if the ledger has changed since they were saved.

    Every ordered asset gets a row, so accounts with no fills are included too.
    """
    is_current = position_table.progress == ledger.version
    events = (
        new_events
        if is_current or not ledger.exists
        else new_events.unionByName(ledger.read())
    )
    zero_positions = events.selectExpr(
        *POSITION_KEY, "0L AS holding", "0D AS cash", "0L AS fills"
    )
    return add_positions(
        union_by_name(
            positions(get_distinct_fills(events)),
            zero_positions,
            *([position_table.read()] if is_current else []),
        )
    )


def run_trading_cycle(
    spark: SparkSession,
    *,
    slot: datetime,
    history: str,
    bands: str,
    events: str,
    book: str,
    balances: str | None = None,
    opening_cash: float = TradingPolicy.opening_cash,
    order_budget: float = TradingPolicy.order_budget,
) -> DataFrame:
    """Run the cycle for one slot and return its orders with their status. Only the latest slot places orders.

    Orders are never based on a close more than 30 minutes old. Only new event log files are read. In addition to the
    signal book tables, this writes `bands` (the bands in use), `positions` and `outbox` (orders to send) under `book`.
    """
    policy = TradingPolicy(opening_cash, order_budget)
    ledger = open_ledger(spark, book)
    outbox = StoredTable(spark, f"{book}/outbox", partition_by="event_date")
    band_table = StoredTable(spark, f"{book}/bands")
    position_table = StoredTable(spark, f"{book}/positions")
    bars = filter_as_of(HISTORY.read(spark, history), "market_time", slot)
    payments = (
        deduplicate_payments(
            filter_as_of(BALANCES.read(spark, balances), "booked_at", slot)
        )
        if balances
        else None
    )
    unread_files = UnreadFiles(spark, EVENTS, events, f"{book}/files")
    new_events = find_new_events(
        filter_as_of(unread_files.rows(), "event_time", slot), ledger
    )
    recorded_events = (
        table.read([slot.date()]).select(*new_events.columns)
        for table in (ledger, outbox)
        if table.exists
    )
    day_events = union_by_name(new_events, *recorded_events)

    def refresh_bands_and_market_state() -> DataFrame:
        band_table.replace(
            select_cycle_bands(
                bars, filter_as_of(BANDS.read(spark, bands), "computed_at", slot), slot
            )
        )
        recent_bars = bars.filter(
            F.col("market_time")
            >= wall_clock(slot - timedelta(minutes=HORIZON_MINUTES))
        )
        return materialize(build_market_state(recent_bars, band_table.read()))

    market_state, holdings, working_orders = run_concurrently(
        spark,
        refresh_bands_and_market_state,
        lambda: materialize(_update_holdings(position_table, ledger, new_events)),
        lambda: materialize(get_working_orders(day_events, slot)),
    )
    if not outbox.has_applied(slot.isoformat()):
        orders = plan_orders(
            compute_account_states(holdings, working_orders, payments, policy),
            holdings,
            working_orders,
            market_state,
            policy,
        )
        outbox.append(_as_signal_events(orders, slot), progress=slot.isoformat())
    placed_orders = outbox.read([slot.date()])
    record_events(
        new_events.unionByName(placed_orders.select(*new_events.columns)), book
    )
    run_concurrently(
        spark,
        lambda: position_table.replace(
            holdings, progress=open_ledger(spark, book).version
        ),
        lambda: unread_files.mark_read(through=slot),
    )
    signals = StoredTable(spark, f"{book}/signals").read([slot.date()])
    statuses = signals.select("signal_id", "filled_quantity", "status")
    slot_orders = placed_orders.filter(F.col("event_time") == wall_clock(slot))
    return slot_orders.join(statuses, "signal_id").drop(
        "event_id", "event_kind", "event_date"
    )
