"""Statistical price bands for each bar, computed from the current and preceding bars only (no look-ahead)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.market import ASSET_KEY, BAR_KEY, HAS_PRICE
from candleworks.operators.keyed import first_by_key
from candleworks.operators.ordered import by_day, rolling
from candleworks.operators.recurrence import with_recurrence
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import LAKE


def _band_expressions(deviations: float) -> list[str]:
    offset = f"{deviations}D * sqrt(variance)"
    return [
        "middle_price",
        f"middle_price - {offset} AS lower_price",
        f"middle_price + {offset} AS upper_price",
    ]


def rolling_price_bands(
    bars: DataFrame, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute Bollinger bands: the mean of the last `length` closes, plus or minus `deviations` standard deviations.

    The window spans data gaps and session boundaries.
    """
    rolling_stats = rolling(
        bars.filter(HAS_PRICE),
        ASSET_KEY,
        "market_time",
        "close_price",
        length,
        closes=F.count("close_price"),
        middle_price=F.avg("close_price"),
        variance=F.var_pop("close_price"),
    )
    return rolling_stats.filter(f"closes = {length}").selectExpr(
        *BAR_KEY, "close_price", *_band_expressions(deviations)
    )


def _merge_ewma_states(earlier: Sequence, later: Sequence) -> tuple:
    """Merge the EWMA states of two consecutive segments.

    A segment's decay (the `left` column) is the residual weight it assigns to older bars.
    """
    count_a, first_close, decay_a, mean_a, variance_a = earlier
    count_b, _, decay_b, mean_b, variance_b = later
    decay = decay_a * decay_b
    weight_a = (decay_b - decay) / (1 - decay)
    delta = mean_a - mean_b
    variance = weight_a * variance_a + (1 - weight_a) * (
        variance_b + weight_a * delta * delta
    )
    return count_a + count_b, first_close, decay, mean_b + weight_a * delta, variance


def exponential_price_bands(
    bars: DataFrame, weight: float = 0.1, deviations: float = 2.0
) -> DataFrame:
    """Compute bands from an exponentially weighted mean and variance.

    The state is initialized from each asset's first close and is never reset.
    """
    close = F.col("close_price")
    ewma_states = with_recurrence(
        bars.filter(HAS_PRICE).select(*BAR_KEY, "close_price"),
        ASSET_KEY,
        ["market_time"],
        by_day("market_time"),
        _merge_ewma_states,
        bars=F.lit(1),
        close_price=close,
        left=F.lit(1 - weight),
        mean=close,
        spread=F.lit(0),
    )
    # Assign the residual weight to the first close, which the scan propagates in `close_price`.
    return ewma_states.selectExpr(
        *BAR_KEY,
        "bigint(bars) AS bar_number",
        "mean + left * (close_price - mean) AS middle_price",
        "(1 - left) * (spread + left * pow(close_price - mean, 2)) AS variance",
    ).selectExpr(*BAR_KEY, "bar_number", *_band_expressions(deviations))


def publish_bands(bands: DataFrame, band_history: str, current_bands: str) -> None:
    """Overwrite the affected band history partitions and write each asset's latest bands to the current table."""
    history_table = StoredTable(
        bands.sparkSession, band_history, partition_by="partition_date"
    )
    current_table = StoredTable(bands.sparkSession, current_bands)
    replaced_dates = history_table.replace_days(
        bands.withColumn("partition_date", F.to_date("market_time"))
    )
    candidates = history_table.read(replaced_dates)
    if current_table.exists:
        candidates = candidates.unionByName(
            current_table.read().filter(~F.col("partition_date").isin(replaced_dates))
        )
    current_table.replace(first_by_key(candidates, ASSET_KEY, F.desc("market_time")))


def compute_rolling_bands(
    spark: SparkSession,
    *,
    lake: str,
    band_history: str,
    current_bands: str,
    length: int = 20,
    deviations: float = 2.0,
) -> None:
    """Compute rolling bands over the lake and publish them."""
    publish_bands(
        rolling_price_bands(LAKE.read(spark, lake), length, deviations),
        band_history,
        current_bands,
    )
