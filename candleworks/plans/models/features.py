"""The feature mart for price-band models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.market import BAR_KEY, BAR_MINUTES, HAS_PRICE
from candleworks.plans.analytics.clock import (
    off_the_clock,
    on_the_clock,
    trailing_count,
    trailing_mean,
    trailing_sum,
    value_at,
)
from candleworks.plans.analytics.returns import last_return
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import read_lake


def build_band_features(bars: DataFrame) -> DataFrame:
    """Compute trailing returns, volatility and relative volume for each priced bar. Only `next_close` looks ahead."""
    priced_bars = bars.filter(HAS_PRICE).select(*BAR_KEY, "close_price", "volume")
    windowed = (
        on_the_clock(priced_bars, back=60 + BAR_MINUTES, ahead=BAR_MINUTES)
        .withColumns(
            {
                "return_5m": last_return(),
                "close_30m_ago": value_at("close_price", -30),
                "next_close": value_at("close_price", BAR_MINUTES),
                "bars_1h": trailing_count("close_price", 60),
                "mean_volume": F.try_divide(
                    trailing_sum("volume", 60), trailing_count("volume", 60)
                ),
            }
        )
        .withColumn("mean_square", trailing_mean(F.expr("return_5m * return_5m"), 60))
    )
    return off_the_clock(windowed).selectExpr(
        *BAR_KEY,
        "close_price",
        "return_5m",
        "ln(close_price / close_30m_ago) AS return_30m",
        "int(bars_1h) AS bars_1h",
        "sqrt(mean_square) AS volatility_1h",
        "if(mean_volume > 0, volume / mean_volume, NULL) AS relative_volume",
        "next_close",
    )


def build_feature_mart(
    spark: SparkSession, *, lake: str, mart: str, first_day: date | None = None
) -> dict:
    """Write features to the mart, partitioned by day, for the whole lake or from `first_day` onward."""
    features = build_band_features(
        read_lake(spark, lake, first_day - timedelta(days=1) if first_day else date.min)
    )
    dated_features = features.withColumn("partition_date", F.to_date("market_time"))
    output_df = (
        dated_features.filter(F.col("partition_date") >= first_day)
        if first_day
        else dated_features
    )
    return {
        "days": StoredTable(spark, mart, partition_by="partition_date").replace_days(
            output_df
        )
    }
