"""Cost basis and P&L from fills: closed trades, moving average cost and daily equity curves per account."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.market import ASSET_KEY, POSITION_KEY
from candleworks.operators.keyed import broadcast_if_small
from candleworks.operators.ordered import asof_join, by_period, with_running_sums
from candleworks.operators.recurrence import with_recurrence
from candleworks.plans.trading.events import EVENT_ORDER, SIGNED_QUANTITY
from candleworks.scratch import materialize

MIN_LOTS_PER_SLICE = 64


def with_slice_widths(lots: DataFrame) -> DataFrame:
    """Add a slice `width`, in units, sized so that each slice holds about sqrt(n) of a position's n fills.

    The width scales with the position's harmonic mean lot size, which is robust to a few very large lots.
    """
    width_expr = f"ceil(greatest(sqrt(count(*)), {MIN_LOTS_PER_SLICE}) / avg(1 / (end_unit - first_unit)))"
    widths = lots.groupBy(*POSITION_KEY).agg(
        F.count("*").alias("lots"), F.expr(f"{width_expr} AS width")
    )
    large_position_widths = broadcast_if_small(
        widths.filter(f"lots > {MIN_LOTS_PER_SLICE}").drop("lots")
    )
    return lots.join(large_position_widths, POSITION_KEY, "left").fillna(2**62, "width")


def match_trades_fifo(fills: DataFrame) -> DataFrame:
    """Match each position's buys and sells in FIFO order, returning one row per matched pair of fills.

    Running totals map each fill to a range of unit offsets. When a buy range and a sell range overlap, one starts
    inside the other, so an as-of join of each fill's first unit to the opposite side finds every match.
    """
    position_side_key = [*POSITION_KEY, "side"]
    cumulative_fills = with_running_sums(
        fills,
        position_side_key,
        EVENT_ORDER,
        by_period("event_time"),
        end_unit=F.col("quantity"),
    )
    lots = materialize(
        cumulative_fills.selectExpr(
            *POSITION_KEY,
            "side",
            "end_unit - quantity AS first_unit",
            "end_unit",
            *EVENT_ORDER,
            "price",
        )
    )
    lots = with_slice_widths(lots)
    probe_lots = lots.selectExpr(
        "* EXCEPT (side)",
        "side = 'BUY' AS is_buy",
        "if(side = 'BUY', 'SELL', 'BUY') AS side",
    )
    is_earlier = "(event_time, event_id) < (other.event_time, other.event_id)"
    return (
        asof_join(
            probe_lots,
            [*position_side_key, "width"],
            "first_unit",
            lambda unit_col: F.expr(f"{unit_col} div width"),
            other=lots,
        )
        .filter(
            "other.end_unit > first_unit AND (is_buy OR other.first_unit < first_unit)"
        )
        .selectExpr(
            "if(is_buy, event_id, other.event_id) AS buy_event_id",
            "if(is_buy, other.event_id, event_id) AS sell_event_id",
            *POSITION_KEY,
            "least(end_unit, other.end_unit) - first_unit AS quantity",
            "quantity * if(is_buy, other.price - price, price - other.price) AS profit",
            f"if(is_buy = ({is_earlier}), 'long', 'short') AS direction",
            "abs(event_time - other.event_time) div INTERVAL 1 SECOND AS held_seconds",
        )
    )


def _compose_affine(earlier: Sequence, later: Sequence) -> tuple:
    """Compose two affine transforms of the form cost -> scale * cost + offset."""
    (prev_scale, prev_offset), (scale, offset) = earlier, later
    return prev_scale * scale, prev_offset * scale + offset


def compute_average_costs(fills: DataFrame) -> DataFrame:
    """Compute the holding and its moving average cost after each fill, for long and short positions.

    Opening or reversing a position resets the cost to the fill price, increasing it takes a quantity-weighted average,
    and reducing it leaves the cost unchanged.
    """
    time_slice = by_period("event_time")
    prior_cost_weight = """CASE
        WHEN sign(holding) != sign(held_before) THEN 0
        WHEN abs(holding) > abs(held_before) THEN held_before / holding
        ELSE 1 END"""
    cost_updates = (
        with_running_sums(
            fills,
            POSITION_KEY,
            EVENT_ORDER,
            time_slice,
            holding=F.expr(SIGNED_QUANTITY),
        )
        .selectExpr(
            "*",
            f"holding - {SIGNED_QUANTITY} AS held_before",
            f"{prior_cost_weight} AS kept",
        )
        .selectExpr(
            *EVENT_ORDER,
            *POSITION_KEY,
            "holding",
            "kept",
            "CASE kept WHEN 0 THEN price WHEN 1 THEN 0 ELSE price * quantity / abs(holding) END AS cost",
        )
    )
    costs = with_recurrence(
        cost_updates,
        POSITION_KEY,
        EVENT_ORDER,
        time_slice,
        _compose_affine,
        kept=F.col("kept"),
        cost=F.col("cost"),
    )
    return costs.selectExpr(
        "event_id",
        *POSITION_KEY,
        "holding",
        "if(holding = 0, NULL, cost) AS average_cost",
    )


def _forward_fill_days(
    keys: Sequence[str], first_day: Column, last_day: Column
) -> Column:
    """Return the dates in the range on which each row is the latest for its key. Expects one row per key and `day`."""
    next_day = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    start = F.greatest("day", first_day)
    end = F.least(next_day - 1, last_day)
    return F.when(start <= end, F.sequence(start, end))


def compute_equity_curves(
    fills: DataFrame, bars: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute each account's cash, holdings value, profit and drawdown at every session close since its first fill.

    Holdings are marked to the asset's latest close, falling back to the account's latest fill price. Fills and bars
    are pre-aggregated by day, so each window partition has at most one row per calendar day.
    """
    daily_deltas = materialize(
        fills.groupBy(*POSITION_KEY, F.to_date("event_time").alias("day")).agg(
            F.expr(f"sum({SIGNED_QUANTITY}) AS holding"),
            F.expr(f"sum(-{SIGNED_QUANTITY} * price) AS cash"),
            F.max_by("price", F.struct(*EVENT_ORDER)).alias("own_price"),
        )
    )
    first_day, last_day = (
        F.lit(day).cast("date")
        for day in daily_deltas.selectExpr("min(day)", "max(day)").first()
    )
    cumulative_window = Window.partitionBy(*POSITION_KEY).orderBy("day")
    daily_positions = (
        daily_deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ["holding", "cash"]}
        )
        .withColumn("days", _forward_fill_days(POSITION_KEY, first_day, last_day))
        .withColumn("market_date", F.explode("days"))
        .join(sessions, "market_date", "left_semi")
    )
    mark_prices = (
        bars.groupBy(*ASSET_KEY, F.to_date("market_time").alias("day"))
        .agg(F.max_by("close_price", "market_time").alias("mark"))
        .withColumn("days", _forward_fill_days(ASSET_KEY, first_day, last_day))
        .select(*ASSET_KEY, F.explode("days").alias("market_date"), "mark")
    )
    return (
        daily_positions.join(mark_prices, [*ASSET_KEY, "market_date"], "left")
        .groupBy("account_id", "market_date")
        .agg(
            F.sum("cash").alias("cash"),
            F.expr("sum(holding * coalesce(mark, own_price)) AS holdings_value"),
        )
        .withColumn("profit", F.expr("cash + holdings_value"))
        .withColumn(
            "peak",
            F.max("profit").over(
                Window.partitionBy("account_id").orderBy("market_date")
            ),
        )
        .selectExpr("* EXCEPT (peak)", "greatest(peak, 0) - profit AS drawdown")
    )
