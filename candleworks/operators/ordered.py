"""Skew-resistant window calculations and as-of joins over each key's ordered rows.

A window partitioned by asset or account would sort a third of the data in a single task if that key is hot. Instead,
each key is split into slices (contiguous ranges of its sort order, such as hours or days) and windows are partitioned
by key and slice. State from earlier slices is computed from one summary row per slice and prepended to each slice as
a seed row. Slice size affects only how the work is distributed, never the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.functions import ColumnOrName
from candleworks.functions.times import to_microseconds, minutes, to_period_index
from candleworks.market import CLOSING_PRINT_MINUTE, MARKET_OPEN
from candleworks.operators.keyed import join_lookup
from candleworks.scratch import materialize

# Maps a column to slice IDs, which must be non-decreasing in the column's values.
Slicing = Callable[[str], Column]


def _shuffle_partitions() -> int:
    return int(SparkSession.active().conf.get("spark.sql.shuffle.partitions"))


def by_period(time: ColumnOrName) -> Column:
    """Return slice IDs for event data, where one key can have any number of rows per day.

    Slices span at most an hour and shrink as the number of shuffle partitions grows: for a key with a third of a
    day's rows, a slice holds no more rows than five average partitions.
    """
    slices_per_day = _shuffle_partitions() / (3 * 5)
    slice_minutes = min(60, (CLOSING_PRINT_MINUTE - MARKET_OPEN) / slices_per_day)
    return F.call_function(
        "div", to_microseconds(time), F.lit(math.ceil(slice_minutes * 60_000_000))
    )


def by_day(time: ColumnOrName) -> Column:
    """Return daily slice IDs for bars, where each asset has few rows per day."""
    return to_period_index(time, 24 * 60)


def estimate_slicing(rows: DataFrame, column: str) -> Slicing:
    """Estimate a slicing for integers of unknown density, such as IDs, with a few slices per shuffle partition."""
    low, high = rows.agg(F.percentile_approx(column, [0.05, 0.95], 100)).first()[0] or (
        0,
        0,
    )
    width = (high - low) // (4 * _shuffle_partitions()) + 1
    return lambda name: F.expr(f"{name} div {width}")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _accumulate(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_aggs: Mapping[str, Column],
    agg_func: Callable[[str], Column],
    frame_end: int,
) -> DataFrame:
    """Replace each column in `slice_aggs` with its cumulative `agg_func` per key, up to row offset `frame_end`."""
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(aggregate.alias(name) for name, aggregate in slice_aggs.items()))
        .withColumns(
            {name: agg_func(name).over(preceding_slices) for name in slice_aggs}
        )
        .dropna(how="all", subset=list(slice_aggs))
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_own", *order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        union_by_name(sliced.withColumn("_own", F.lit(True)), seeds)
        .withColumns({name: agg_func(name).over(running_window) for name in slice_aggs})
        .filter("_own")
        .drop("_own", "_slice")
    )


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_id: Column,
    inclusive: bool = True,
    **amounts: Column,
) -> DataFrame:
    """Add a running sum of each amount per key, including the current row if `inclusive`."""
    sliced = rows.withColumns({"_slice": slice_id, **amounts})
    return _accumulate(
        sliced,
        keys,
        order,
        {name: F.sum(name) for name in amounts},
        F.sum,
        0 if inclusive else -1,
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: str, slice_id: Column, **values: Column
) -> DataFrame:
    """Add each column's last non-null value from the key's preceding rows. `order` must be unique per key."""
    sliced = rows.withColumns({"_slice": slice_id, **values})
    last_non_null = {
        name: F.expr(f"max_by({name}, if({name} IS NULL, NULL, {order}))")
        for name in values
    }
    return _accumulate(
        sliced,
        keys,
        [order],
        last_non_null,
        lambda name: F.last(name, ignorenulls=True),
        -1,
    )


def asof_join(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    slicing: Slicing,
    **series: DataFrame,
) -> DataFrame:
    """Add one struct per named series with the key's latest record at or before `position`, or null if there is none.

    The first non-key column of a series is its position; the remaining columns break ties, highest first.
    Positions must not be null. The inputs are unioned and sorted rather than range-joined, so the cost doesn't depend
    on how many records a row could match.
    """
    key = F.struct(*keys).alias("_key")
    inputs = [
        rows.select(
            key,
            F.struct(*rows.columns).alias("_row"),
            slicing(position).alias("_slice"),
        )
    ]
    position_cols = [f"_row.{position}"]
    for name, series_df in series.items():
        fields = [column for column in series_df.columns if column not in keys]
        inputs.append(
            series_df.select(
                key, F.struct(*fields).alias(name), slicing(fields[0]).alias("_slice")
            )
        )
        position_cols.append(f"{name}.{fields[0]}")
    # Both consumers need all columns of this shuffle and cannot push filters below it, so Spark reuses the exchange.
    unioned = union_by_name(*inputs).fillna(0, "_slice").repartition("_key", "_slice")

    preceding_slices = (
        Window.partitionBy("_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        unioned.groupBy("_key", "_slice")
        .agg(
            F.count("_row").alias("_rows"),
            *(F.max(name).alias(name) for name in series),
        )
        .withColumns(
            {f"_seed_{name}": F.max(name).over(preceding_slices) for name in series}
        )
        .filter("_rows > 0")
        .drop(*series)
    )
    slice_window = Window.partitionBy("_key", "_slice").orderBy(
        F.coalesce(*position_cols), F.isnotnull("_row")
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        unioned.withColumns({name: F.max(name).over(running_window) for name in series})
        .filter("_row IS NOT NULL")
        .join(seeds, ["_key", "_slice"], "left")
        .select(
            "_row.*",
            *(F.coalesce(name, f"_seed_{name}").alias(name) for name in series),
        )
    )


def asof_lookup(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    slicing: Slicing,
    also_at: Mapping[str, Column] | None = None,
    **series: DataFrame,
) -> DataFrame:
    """Run `asof_join` on rows skewed towards a single position, which slicing cannot split. Keys must not be null.

    Each distinct key and position is looked up once, then joined back with an equi-join, where hot keys can be split.
    `also_at` names additional positions derived from `position`: a series `bar` and a name `later` add `bar_later`.
    """
    rows = materialize(rows)
    join_keys = [*keys, position]
    distinct_keys = rows.select(*join_keys).distinct()
    if also_at:
        # A downstream filter on the lookup columns makes this an inner join, for which Spark might broadcast `rows`.
        lookup = _asof_join_positions(
            distinct_keys, keys, position, slicing, also_at, series
        ).hint("merge")
    else:
        lookup = asof_join(distinct_keys, keys, position, slicing, **series)
    # The lookup table is partitioned by slice, so the join shuffles it even without a rebalance.
    return join_lookup(rows, lookup, join_keys, rebalance=False).select(
        *rows.columns, *lookup.drop(*join_keys).columns
    )


def _asof_join_positions(
    distinct_keys: DataFrame,
    keys: Sequence[str],
    position: str,
    slicing: Slicing,
    also_at: Mapping[str, Column],
    series: Mapping[str, DataFrame],
) -> DataFrame:
    """Look up all positions in a single `asof_join`, then pivot the matches to one row per key and `position`."""
    probes = distinct_keys.select(
        "*", F.posexplode(F.array(position, *also_at.values())).alias("_probe", "_at")
    )
    pivot_exprs = (
        F.max(F.when(F.col("_probe") == probe_index, F.col(name))).alias(name + suffix)
        for name in series
        for probe_index, suffix in enumerate(["", *(f"_{label}" for label in also_at)])
    )
    return (
        asof_join(probes, keys, "_at", slicing, **series)
        .dropna(how="all", subset=list(series))
        .withColumn("_slice", slicing(position))
        .repartition(*keys, "_slice")
        .groupBy(*keys, "_slice", position)
        .agg(*pivot_exprs)
        .drop("_slice")
    )


def rolling(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    length: int,
    **aggregates: Column,
) -> DataFrame:
    """Return each row's keys, time and value, with rolling aggregates over that row and the `length` - 1 before it."""
    sliced = rows.select(*keys, time, value, by_day(time).alias("_slice"))
    newest_first = Window.partitionBy(*keys, "_slice").orderBy(F.desc(time))
    tails = (
        sliced.withColumn("_age", F.row_number().over(newest_first))
        .filter(f"_age <= {length}")
        .groupBy(*keys, "_slice")
        .agg(F.collect_list(F.struct(time, value)).alias("_tail"))
    )
    # Every slice has at least one row, so a frame never looks back more than `length` slices.
    preceding_slices = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(-length, -1)
    )
    preceding_rows = F.sort_array(
        F.flatten(F.collect_list("_tail").over(preceding_slices)), asc=False
    )
    seeds = tails.withColumn("_tail", F.slice(preceding_rows, 1, length - 1)).select(
        *keys, "_slice", F.inline("_tail")
    )
    rolling_window = (
        Window.partitionBy(*keys, "_slice").orderBy(time).rowsBetween(1 - length, 0)
    )
    return (
        union_by_name(sliced.withColumn("_own", F.lit(True)), seeds)
        .withColumns(
            {
                name: aggregate.over(rolling_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter("_own")
        .drop("_own", "_slice")
    )


def with_day_overlap(
    rows: DataFrame, time: str, lookback: int, lookahead: int = 0
) -> DataFrame:
    """Add overlapping `window_day` partitions so windows can cross midnight by `lookback` and `lookahead` minutes.

    Rows near midnight are duplicated into the adjacent day; `in_margin` flags these copies.
    """
    days = F.sequence(
        by_day(F.col(time) - minutes(lookahead)),
        by_day(F.col(time) + minutes(lookback)),
    )
    return rows.withColumn("window_day", F.explode(days)).withColumn(
        "in_margin", F.col("window_day") != by_day(time)
    )
