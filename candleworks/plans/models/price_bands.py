"""Price bands: prediction intervals for the next close, with configurable coverage.

A regression predicts the size of the next move (its absolute log return) from the asset's average and recent moves and
the time of day. Normalizing the training returns by their predicted size makes low- and high-volatility assets
comparable, and the quantiles of the normalized returns give the band's bounds as multiples of the predicted size.
"""

import json
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.errors import EmptyInputError
from candleworks.market import ASSET_KEY, BAR_KEY, BAR_MINUTES, HAS_PRICE, MARKET_OPEN
from candleworks.operators.keyed import broadcast_if_small
from candleworks.plans.analytics.bands import publish_bands
from candleworks.plans.analytics.clock import (
    off_the_clock,
    on_the_clock,
    trailing_mean,
    value_at,
)
from candleworks.plans.analytics.returns import last_return
from candleworks.plans.models.linear import LinearModel, fit_least_squares
from candleworks.scratch import materialize
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import LAKE, read_lake

# Moves above MAX_MOVE are clipped as bad prints rather than volatility. Predicted sizes are floored at MIN_MOVE.
MAX_MOVE = 0.02
MIN_MOVE = 1e-5

_RECENT_MINUTES = 60
_OPEN_DECAY = f"exp(-greatest(hour(market_time) * 60 + minute(market_time) - {MARKET_OPEN}, 0) / 60)"
_FEATURES = [
    "usual_move",
    f"usual_move * {_OPEN_DECAY}",
    "coalesce(recent_move, usual_move)",
]
_NEXT_RETURN = "ln(next_close / close_price)"
_NEXT_MOVE = f"least(abs({_NEXT_RETURN}), {MAX_MOVE}D)"


@dataclass(frozen=True)
class BandModel:
    """Per-asset mean moves, a market-wide fallback for unseen assets, the move-size regression and band multipliers."""

    usual_moves: DataFrame
    market_move: float
    size: LinearModel
    lower: float
    upper: float

    def save(self, location: str) -> None:
        """Save the model as a single table, so that retraining replaces all of its components together."""
        bounds = {"lower": self.lower, "upper": self.upper}
        settings = {
            "market_move": self.market_move,
            "size": asdict(self.size),
            **bounds,
        }
        spark = self.usual_moves.sparkSession
        settings_df = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(settings)).alias("settings")
        )
        StoredTable(spark, location).replace(
            self.usual_moves.unionByName(settings_df, allowMissingColumns=True)
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "BandModel":
        model_df = StoredTable(spark, location).read()
        settings = json.loads(model_df.agg(F.max("settings")).first()[0])
        usual_moves = model_df.filter("settings IS NULL").drop("settings")
        return cls(
            usual_moves, **(settings | {"size": LinearModel(**settings["size"])})
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        features = _with_usual_move(examples, self.usual_moves, self.market_move)
        return features.withColumn("size", _clip_to_min_move(self.size)).selectExpr(
            *BAR_KEY,
            "close_price",
            "next_close",
            f"close_price * exp({self.lower!r}D * size) AS lower_price",
            f"close_price * exp({self.upper!r}D * size) AS upper_price",
        )


def _with_usual_move(
    examples: DataFrame, usual_moves: DataFrame, market_move: float
) -> DataFrame:
    return examples.join(usual_moves, ASSET_KEY, "left").fillna(
        market_move, "usual_move"
    )


def _clip_to_min_move(size_model: LinearModel) -> Column:
    return F.greatest(size_model.value(), F.lit(MIN_MOVE))


def build_band_examples(bars: DataFrame) -> DataFrame:
    """Return each priced bar with its mean move size over the trailing hour and the next close, if any."""
    priced_bars = bars.filter(HAS_PRICE).select(*BAR_KEY, "close_price")
    clipped_move = F.expr(
        f"if(abs(last_return) > {MAX_MOVE}D, {MAX_MOVE}D, abs(last_return))"
    )
    return off_the_clock(
        on_the_clock(priced_bars, back=_RECENT_MINUTES + BAR_MINUTES, ahead=BAR_MINUTES)
        .withColumns(
            {
                "last_return": last_return(),
                "next_close": value_at("close_price", BAR_MINUTES),
            }
        )
        .withColumn("recent_move", trailing_mean(clipped_move, _RECENT_MINUTES))
        .drop("last_return")
    )


def fit_band_model(bars: DataFrame, coverage: float = 0.9) -> BandModel:
    """Fit the price-band model on all given bars."""
    examples = materialize(build_band_examples(bars).filter("next_close IS NOT NULL"))
    market_move = examples.selectExpr(f"avg({_NEXT_MOVE})").first()[0]
    if market_move is None:
        raise EmptyInputError(
            "no bar is directly followed by another, so there is nothing to train on"
        )
    # Shrink toward the market mean with ten pseudo-observations, to stabilize assets with few examples.
    smoothed_mean = F.expr(
        f"(sum({_NEXT_MOVE}) + 10 * {market_move!r}D) / (count(*) + 10) AS usual_move"
    )
    usual_moves = broadcast_if_small(examples.groupBy(*ASSET_KEY).agg(smoothed_mean))
    training = _with_usual_move(examples, usual_moves, market_move)
    size_model = fit_least_squares(training, _FEATURES, _NEXT_MOVE)
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    normalized_return = F.expr(_NEXT_RETURN) / _clip_to_min_move(size_model)
    lower, upper = training.agg(
        F.percentile_approx(normalized_return, quantile_levels, 2000)
    ).first()[0]
    return BandModel(usual_moves, market_move, size_model, lower, upper)


def train_band_model(
    spark: SparkSession, *, lake: str, model: str, before: date, coverage: float = 0.9
) -> dict:
    """Train the price-band model on bars dated earlier than `before`, and save it."""
    band_model = fit_band_model(
        LAKE.read(spark, lake).filter(f"date(market_time) < DATE '{before}'"), coverage
    )
    band_model.save(model)
    return {
        "weights": band_model.size.weights,
        "lower": band_model.lower,
        "upper": band_model.upper,
    }


def forecast_bands(
    spark: SparkSession,
    *,
    lake: str,
    model: str,
    first_day: date,
    band_history: str,
    current_bands: str,
) -> None:
    """Publish the saved model's next-close band for every bar from `first_day` onward, including the latest bars."""
    bars = read_lake(spark, lake, first_day - timedelta(days=1))
    examples = build_band_examples(bars).filter(
        f"date(market_time) >= DATE '{first_day}'"
    )
    publish_bands(
        BandModel.load(spark, model).predict(examples), band_history, current_bands
    )
