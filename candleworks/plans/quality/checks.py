"""Data quality checks that can block a load: nulls, duplicate keys and out-of-range values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.market import BAR_KEY, OHLCV
from candleworks.operators.keyed import broadcast_if_small

CHECKED_COLUMNS = (*BAR_KEY, *OHLCV, "created_at")
REQUIRED_COLUMNS = ("asset_code", "market_time", "close_price")

# Spark orders NaN above every number; nanvl keeps it out of the comparisons.
BLOCKING_RULES = {
    "close_not_positive": "close_price <= 0 OR isnan(close_price)",
    "negative_volume": "volume < 0",
}
WARNING_RULES = {
    "high_below_low": "high_price < nanvl(low_price, NULL)",
    "close_outside_range": (
        "low_price <= nanvl(high_price, NULL) AND nanvl(close_price, NULL) NOT BETWEEN low_price AND high_price"
    ),
}


def check_nulls(
    bars: DataFrame,
    columns: Sequence[str] = CHECKED_COLUMNS,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Count nulls per day and column in a single pass. Only required columns can fail the check."""
    stack_args = ", ".join(
        f"'{name}', total_rows - `{name}`, {name in required_columns}"
        for name in columns
    )
    return (
        bars.groupBy("partition_date")
        .agg(
            F.count("*").alias("total_rows"),
            *(F.count(name).alias(name) for name in columns),
        )
        .selectExpr(
            "*",
            f"stack({len(columns)}, {stack_args}) AS (column_name, null_rows, required)",
        )
        .selectExpr(
            "partition_date",
            "column_name",
            "total_rows",
            "null_rows",
            "null_rows / total_rows AS null_ratio",
            "required",
            "NOT required OR null_rows = 0 AS passed",
        )
    )


def find_duplicate_keys(bars: DataFrame) -> DataFrame:
    """Return duplicate non-null keys. They are usually few enough to broadcast, so joins avoid shuffling the bars."""
    key_counts = bars.dropna(subset=BAR_KEY).groupBy(*BAR_KEY).count()
    return broadcast_if_small(
        key_counts.filter("count > 1").selectExpr(*BAR_KEY, "true AS repeated")
    )


def check_duplicates(bars: DataFrame) -> DataFrame:
    """Return each duplicate key with its row count and whether the rows' OHLCV values conflict."""
    return (
        bars.join(find_duplicate_keys(bars), BAR_KEY, "left_semi")
        .groupBy(*BAR_KEY, *OHLCV)
        .agg(
            F.count("*").alias("copies"),
            F.min("created_at").alias("oldest"),
            F.max("created_at").alias("newest"),
        )
        .groupBy(*BAR_KEY)
        .agg(
            F.expr("sum(copies) AS copies"),
            F.expr("count(*) AS variants"),
            F.expr("count(*) > 1 AS conflicting"),
            F.expr("min(oldest) AS first_created_at"),
            F.expr("max(newest) AS last_created_at"),
        )
    )


def check_ranges(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated range rule."""
    rules = {**BLOCKING_RULES, **WARNING_RULES}
    stack_args = ", ".join(
        f"'{name}', {name in BLOCKING_RULES}, {condition}"
        for name, condition in rules.items()
    )
    return (
        bars.filter(" OR ".join(f"({condition})" for condition in rules.values()))
        .selectExpr(
            "partition_date",
            *BAR_KEY,
            f"stack({len(rules)}, {stack_args}) AS (rule_name, blocking, broken)",
        )
        .filter("broken")
        .drop("broken")
    )
