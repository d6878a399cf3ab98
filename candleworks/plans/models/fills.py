"""Predict an order's fill probability from its limit price, its size and market conditions at submission."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.market import ASSET_KEY, BAR_KEY, HAS_PRICE, HORIZON_MINUTES
from candleworks.operators.ordered import asof_lookup, by_period
from candleworks.plans.models.linear import fit_logistic
from candleworks.plans.trading.events import (
    HAS_AMOUNTS,
    HAS_SIDE,
    IS_TRADE,
    deduplicate_signals,
)
from candleworks.scratch import materialize

# A close further than this from the limit price is treated as a bad print that carries no information about the order.
MAX_CONCESSION = 0.1

# The concession's effect saturates, and a small concession is only meaningful relative to a recent close.
_HAS_VALID_CONCESSION = f"abs(concession) <= {MAX_CONCESSION}"
_FEATURES = [
    f"if({_HAS_VALID_CONCESSION} AND is_fresh, tanh(concession / 0.002), 0)",
    f"if({_HAS_VALID_CONCESSION} AND is_fresh, tanh(concession / 0.01), 0)",
    f"if({_HAS_VALID_CONCESSION}, tanh(concession / 0.01), 0)",
    f"if({_HAS_VALID_CONCESSION}, 0, 1)",
    "ln(quantity)",
    "log1p(greatest(last_volume, 0))",
]


def build_order_examples(events: DataFrame, bars: DataFrame) -> DataFrame:
    """Build one example per order, with the `traded` label and `concession`: how far its limit crosses the last close."""
    orders = deduplicate_signals(events).filter(f"{HAS_SIDE} AND {HAS_AMOUNTS}")
    filled_signals = (
        events.filter(IS_TRADE)
        .select("signal_id")
        .distinct()
        .withColumn("traded", F.lit(True))
    )
    closes = bars.filter(HAS_PRICE).select(*BAR_KEY, "close_price", "volume")
    return (
        asof_lookup(orders, ASSET_KEY, "event_time", by_period, bar=closes)
        .join(filled_signals, "signal_id", "left")
        .selectExpr(
            "signal_id",
            "event_time AS signal_time",
            "coalesce(traded, false) AS traded",
            "quantity",
            "if(side = 'BUY', 1, -1) * ln(price / bar.close_price) AS concession",
            f"bar.market_time >= event_time - INTERVAL {HORIZON_MINUTES} MINUTES AS is_fresh",
            "bar.volume AS last_volume",
        )
    )


def predict_fills(examples: DataFrame, first_day: date) -> DataFrame:
    """Predict fill probabilities from `first_day` onward, using a logistic regression trained on earlier orders.

    If the training set doesn't contain both classes, fall back to a constant given by Laplace's rule of succession.
    """
    examples = materialize(examples)
    is_training = F.to_date("signal_time") < first_day
    num_orders, num_filled = (
        examples.filter(is_training).selectExpr("count(*)", "count_if(traded)").first()
    )
    if 0 < num_filled < num_orders:
        probability = fit_logistic(
            examples.filter(is_training), _FEATURES, "traded"
        ).probability()
    else:
        probability = F.lit((num_filled + 1) / (num_orders + 2))
    return examples.filter(~is_training).select(
        "signal_id", "signal_time", "traded", probability.alias("probability")
    )
