"""Reconcile the short-term history table with the lake, by key or by daily checksum."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.text import join_matching_names
from candleworks.market import BAR_KEY, OHLCV
from candleworks.sources.stored import collect_distinct_days


def unconfirmed_rows(history: DataFrame, lake: DataFrame) -> DataFrame:
    """Return the history rows that have no lake row with the same key and OHLCV values."""
    lake_bars = lake.selectExpr(
        *(f"{name} AS lake_{name}" for name in [*BAR_KEY, *OHLCV])
    )
    join_conditions = [f"{name} = lake_{name}" for name in BAR_KEY] + [
        f"{name} <=> lake_{name}" for name in OHLCV
    ]
    return history.join(lake_bars, F.expr(" AND ".join(join_conditions)), "left_anti")


def find_mismatches(history: DataFrame, lake: DataFrame) -> DataFrame:
    """Compare the history with the same date partitions of the lake and return each mismatched key with the reason."""
    source = (
        history.dropna(subset=BAR_KEY)
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("source_rows"),
            *(F.max(name).alias(name) for name in OHLCV),
        )
    )
    lake_bars = lake.filter(
        F.col("partition_date").isin(collect_distinct_days(history, "partition_date"))
    )
    changed_columns = join_matching_names(
        {name: F.expr(f"NOT {name} <=> lake.{name}") for name in OHLCV}
    )
    difference_expr = """CASE
        WHEN lake IS NULL THEN 'missing_in_lake'
        WHEN source_rows = 0 THEN 'missing_in_source'
        WHEN source_rows > 1 THEN 'repeated_in_source'
        WHEN changed_columns IS NOT NULL THEN 'values_differ' END"""
    return (
        source.join(
            lake_bars.select(*BAR_KEY, F.struct(*OHLCV).alias("lake")), BAR_KEY, "full"
        )
        .fillna(0, "source_rows")
        .withColumn(
            "changed_columns",
            F.when(F.expr("lake IS NOT NULL AND source_rows = 1"), changed_columns),
        )
        .selectExpr(
            *BAR_KEY,
            f"{difference_expr} AS difference",
            "source_rows",
            "changed_columns",
        )
        .filter("difference IS NOT NULL")
    )


def compute_daily_checksums(bars: DataFrame) -> DataFrame:
    """Compute the row count and an order-independent checksum of keys and values for each date partition.

    Row hashes are summed because XOR would cancel out duplicates. xxhash64 skips nulls, so null flags are hashed too.
    """
    columns = [*BAR_KEY, *OHLCV]
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20, 0)")
    return bars.groupBy("partition_date").agg(
        F.count("*").alias("rows"), F.sum(row_hash).alias("checksum")
    )


def compare_days(history: DataFrame, lake: DataFrame) -> DataFrame:
    """Compare daily row counts and checksums between the history table and the lake.

    Only aggregates are shuffled, so this is cheap enough to run before every full reconciliation.
    """
    status_expr = """CASE
        WHEN lake.rows IS NULL THEN 'only_in_source'
        WHEN source.rows IS NULL THEN 'only_in_lake'
        WHEN source.rows = lake.rows AND source.checksum = lake.checksum THEN 'agrees'
        ELSE 'differs' END"""
    checksums = (
        compute_daily_checksums(history)
        .alias("source")
        .join(compute_daily_checksums(lake).alias("lake"), "partition_date", "full")
    )
    return checksums.selectExpr(
        "partition_date",
        "coalesce(source.rows, 0) AS source_rows",
        "coalesce(lake.rows, 0) AS lake_rows",
        f"{status_expr} AS status",
    )
