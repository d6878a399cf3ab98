"""The gold layer: a star schema of trading performance per day, account and asset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.market import ASSET_KEY, POSITION_KEY
from candleworks.operators.keyed import join_lookup
from candleworks.operators.ordered import asof_join, by_period
from candleworks.plans.master.targets import asset_names
from candleworks.plans.trading.events import SIGNED_QUANTITY, get_distinct_fills
from candleworks.scratch import materialize
from candleworks.session import run_concurrently
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import EVENTS, MASTER, read_lake

_ASSET_DAY_KEY = ["asset_code", "asset_type", "trade_date"]


def build_performance_facts(fills: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate daily volume, `slippage` against the as-of market price, and profit at the close for each position."""
    prices = bars.selectExpr(
        *ASSET_KEY, "date(market_time) AS trade_date", "market_time", "close_price"
    )
    daily_closes = prices.groupBy(*_ASSET_DAY_KEY).agg(
        F.max_by("close_price", "market_time").alias("day_close")
    )
    dated_fills = fills.withColumn("trade_date", F.to_date("event_time"))
    priced_fills = asof_join(
        dated_fills, _ASSET_DAY_KEY, "event_time", by_period, bar=prices
    )
    return (
        join_lookup(priced_fills, daily_closes, _ASSET_DAY_KEY)
        .groupBy("trade_date", *POSITION_KEY)
        .agg(
            F.expr("count(*) AS fills"),
            F.expr("sum(if(side = 'BUY', quantity, 0)) AS bought"),
            F.expr("sum(if(side = 'SELL', quantity, 0)) AS sold"),
            F.expr("sum(quantity * price) AS turnover"),
            F.expr("count(bar) AS priced_fills"),
            F.expr(f"sum({SIGNED_QUANTITY} * (price - bar.close_price)) AS slippage"),
            F.expr("max(day_close) AS day_close"),
            F.expr(f"sum({SIGNED_QUANTITY} * (day_close - price)) AS day_profit"),
        )
    )


def build_performance_mart(
    spark: SparkSession,
    *,
    events: str,
    lake: str,
    master: str,
    mart: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> dict:
    """Upsert the date, account and asset dimensions, then overwrite the fact partitions in a date range."""
    fills = materialize(
        get_distinct_fills(EVENTS.read(spark, events, first_day, last_day))
    )
    bars = read_lake(spark, lake, first_day, last_day)
    date_dim = (
        fills.selectExpr("date(event_time) AS trade_date")
        .distinct()
        .selectExpr(
            "*",
            *(
                f"{part}(trade_date) AS {part}"
                for part in ["year", "quarter", "month", "day", "dayname"]
            ),
        )
    )
    asset_dim = (
        fills.select(*ASSET_KEY)
        .distinct()
        .join(asset_names(MASTER.read(spark, master)), "asset_code", "left")
    )
    # Write the dimensions first so that readers never see a fact without its dimension rows.
    run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{mart}/dates").upsert(date_dim, ["trade_date"]),
        lambda: StoredTable(spark, f"{mart}/accounts").upsert(
            fills.select("account_id").distinct(), ["account_id"]
        ),
        lambda: StoredTable(spark, f"{mart}/assets").upsert(asset_dim, ASSET_KEY),
    )
    fact_table = StoredTable(spark, f"{mart}/facts", partition_by="trade_date")
    existing_days = [day for day in fact_table.days() if first_day <= day <= last_day]
    return {
        "days": fact_table.replace_days(
            build_performance_facts(fills, bars), existing_days
        )
    }


def read_performance(spark: SparkSession, mart: str) -> DataFrame:
    """Read the mart's fact table, joined with asset names."""
    facts = StoredTable(spark, f"{mart}/facts").read()
    keys = ["trade_date", *POSITION_KEY]
    enriched_facts = facts.join(
        StoredTable(spark, f"{mart}/assets").read(), ASSET_KEY, "left"
    )
    return enriched_facts.select(
        *keys, "asset_name", *(name for name in facts.columns if name not in keys)
    )
