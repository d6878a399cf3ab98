"""Bar listings and lookups on the lake, implemented as stored queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from candleworks.sources.stored_queries import run_stored_query
from candleworks.sources.tables import LAKE


def list_bars(
    spark: SparkSession,
    *,
    lake: str,
    asset_type: str,
    first_day: date,
    last_day: date,
    limit: int,
    ranked_by: str = "volume",
) -> DataFrame:
    """Return the top `limit` bars for an asset type and date range, ranked by `ranked_by` in descending order."""
    return run_stored_query(
        spark,
        "warehouse",
        "top_bars",
        tables={"bars": LAKE.read(spark, lake)},
        columns={"ranked_by": ranked_by},
        values={
            "asset_type": asset_type,
            "first_day": first_day,
            "last_day": last_day,
            "row_limit": limit,
        },
    )


def find_bar(
    spark: SparkSession,
    *,
    lake: str,
    asset_type: str,
    asset_code: str,
    market_time: datetime,
) -> DataFrame:
    """Look up a bar by its full key. Returns at most one row."""
    key = {
        "asset_type": asset_type,
        "asset_code": asset_code,
        "market_time": market_time.isoformat(),
    }
    return run_stored_query(
        spark,
        "warehouse",
        "bar_by_key",
        tables={"bars": LAKE.read(spark, lake)},
        values=key,
    )
