"""Aggregate minute readings into OHLCV bars.

A minute can have many readings, of which only one is used. Rather than deduplicating in one shuffle and rolling up in
another, each bar keeps one aggregate per minute: the highest-priority reading so far. This needs a single aggregation,
which combines map-side, tolerates duplicate rows, and runs unchanged on a stream.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions import ColumnOrName
from candleworks.functions.times import from_minute_index, to_period_index, wall_clock
from candleworks.market import BAR_MINUTES, OHLCV


@dataclass(frozen=True)
class BarGrid:
    """Bar windows labelled every `step` minutes from `anchor`, covering `width` minutes up to and including the label.

    The anchor is a timestamp or the name of a column with a per-row anchor. Bars overlap if the step is smaller than
    the width, and leave gaps if it is larger.
    """

    width: int = BAR_MINUTES
    step: int = BAR_MINUTES
    anchor: datetime | str = datetime(1970, 1, 1)

    def __post_init__(self) -> None:
        if not all(
            isinstance(length, int) and length >= 1
            for length in (self.width, self.step)
        ):
            raise ValueError(
                f"width and step must be whole minutes, at least one; got {self.width} and {self.step}"
            )


def with_bar_labels(
    readings: DataFrame, time_col: str, grid: BarGrid = BarGrid()
) -> DataFrame:
    """Return one row per reading and covering bar, adding the bar's `market_time` and the `minutes_left` until then."""
    anchor = (
        wall_clock(grid.anchor) if isinstance(grid.anchor, datetime) else grid.anchor
    )
    minute_index = to_period_index(time_col)
    labelled = readings.withColumn(
        "minutes_left", F.pmod(to_period_index(anchor) - minute_index, F.lit(grid.step))
    )
    if grid.step > grid.width:
        labelled = labelled.filter(f"minutes_left < {grid.width}")
    elif grid.step < grid.width:
        label_offsets = F.expr(f"sequence(minutes_left, {grid.width - 1}, {grid.step})")
        labelled = labelled.withColumn("minutes_left", F.explode(label_offsets))
    return labelled.withColumn(
        "market_time", from_minute_index(minute_index + F.col("minutes_left"))
    )


def best_per_minute(reading: str, width: int = BAR_MINUTES) -> Column:
    """Aggregate a bar's labelled rows into a struct holding the maximum `reading` for each minute, in time order."""
    agg_exprs = (
        f"max(if(minutes_left = {width - 1 - i}, {reading}, NULL)) AS minute_{i}"
        for i in range(width)
    )
    return F.expr(f"struct({', '.join(agg_exprs)})")


def aggregate_minutes(minutes_col: str, width: int = BAR_MINUTES) -> Column:
    """Roll up the output of `best_per_minute` into one bar: a struct of the OHLCV values and `n_minutes`."""
    minutes = [f"{minutes_col}.minute_{i}" for i in range(width)]

    def format_per_minute(template: str) -> list[str]:
        return [template.format(minute) for minute in minutes]

    return F.expr(f"""struct(
        coalesce({", ".join(format_per_minute("{}.open_price"))}) AS open_price,
        greatest(NULL, {", ".join(format_per_minute("{}.high_price"))}) AS high_price,
        least(NULL, {", ".join(format_per_minute("{}.low_price"))}) AS low_price,
        coalesce({", ".join(reversed(format_per_minute("{}.close_price")))}) AS close_price,
        try_cast({" + ".join(format_per_minute("coalesce({}.volume, 0)"))} AS bigint) AS volume,
        {" + ".join(format_per_minute("int({} IS NOT NULL)"))} AS n_minutes)""")


def build_bars(
    labelled: DataFrame,
    keys: Sequence[str],
    priority_cols: Sequence[ColumnOrName],
    width: int = BAR_MINUTES,
) -> DataFrame:
    """Build one bar per key and label from the output of `with_bar_labels`.

    Each minute is deduplicated to the reading that sorts highest by `priority_cols`. Missing minutes and empty bars
    are not filled. Fractional volume is truncated after summing.
    """
    return (
        labelled.withColumn("reading", F.struct(*priority_cols, *OHLCV))
        .groupBy(*keys, "market_time")
        .agg(best_per_minute("reading", width).alias("best"))
        .select(*keys, "market_time", aggregate_minutes("best", width).alias("bar"))
        .select(*keys, "market_time", "bar.*")
    )


def with_partition_columns(bars: DataFrame) -> DataFrame:
    """Add date and hour partition columns derived from `market_time`."""
    return bars.withColumns(
        {
            "partition_date": F.to_date("market_time"),
            "partition_hour": F.hour("market_time"),
        }
    )
