"""Compare prices with the bands in effect: current market state, per-bar classification and breach episodes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.times import to_microseconds
from candleworks.market import ASSET_KEY, BAR_KEY, HAS_PRICE, POSITION_KEY
from candleworks.operators.keyed import first_by_key, join_lookup
from candleworks.operators.ordered import asof_join, by_day, with_previous


def get_valid_bands(
    bands: DataFrame, keys: Sequence[str] = tuple(ASSET_KEY)
) -> DataFrame:
    """Return bands with non-null, ordered bounds as a time series for `asof_join`. The highest id breaks time ties."""
    valid_bands = bands.filter("lower_price <= upper_price")
    return valid_bands.select(
        *keys, "computed_at", "band_id", "lower_price", "upper_price"
    )


def band_position(price_col: str, band_col: str = "band") -> Column:
    """Classify a price as 'below', 'above' or 'inside' its band (bounds inclusive). Null if either is missing."""
    return F.expr(f"""CASE
        WHEN {price_col} < {band_col}.lower_price THEN 'below'
        WHEN {price_col} > {band_col}.upper_price THEN 'above'
        WHEN {price_col} <= {band_col}.upper_price THEN 'inside' END""")


def get_current_bands(bands: DataFrame) -> DataFrame:
    """Return the latest valid band for each asset."""
    return first_by_key(
        get_valid_bands(bands), ASSET_KEY, F.desc("computed_at"), F.desc("band_id")
    )


def build_market_state(history: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each asset's latest close, current band and `band_position`. The close or the band may be null."""
    valid_bars = history.filter(
        f"asset_code IS NOT NULL AND market_time IS NOT NULL AND {HAS_PRICE}"
    )
    latest_closes = first_by_key(
        valid_bars, ASSET_KEY, F.desc("market_time"), F.desc("close_price")
    ).select(*ASSET_KEY, "close_price")
    current_bands = get_current_bands(bands).select(
        *ASSET_KEY, F.struct("lower_price", "upper_price").alias("band")
    )
    return latest_closes.join(current_bands, ASSET_KEY, "full").select(
        *ASSET_KEY,
        "close_price",
        "band.*",
        band_position("close_price").alias("band_position"),
    )


def check_holdings(positions: DataFrame, market_state: DataFrame) -> DataFrame:
    """Return each open position with its market value and band status."""
    return join_lookup(
        positions.filter("holding != 0"), market_state, ASSET_KEY
    ).selectExpr(
        *POSITION_KEY,
        "holding",
        "close_price",
        "holding * close_price AS market_value",
        "lower_price",
        "upper_price",
        "coalesce(band_position, 'unknown') AS status",
    )


def join_bars_to_bands(bars: DataFrame, bands: DataFrame) -> DataFrame:
    """As-of join each bar's close to the `band` in effect and add its `direction` relative to that band."""
    bars_with_bands = asof_join(
        bars.select(*BAR_KEY, "close_price"),
        ASSET_KEY,
        "market_time",
        by_day,
        band=get_valid_bands(bands),
    )
    return bars_with_bands.withColumn("direction", band_position("close_price"))


def compute_hit_rates(bars: DataFrame, bands: DataFrame) -> DataFrame:
    """Compute how often the close was inside the band in effect, per asset and day."""
    return (
        join_bars_to_bands(bars, bands)
        .groupBy(*ASSET_KEY, F.to_date("market_time").alias("market_date"))
        .agg(
            F.expr("count(*) AS bars"),
            F.expr("count_if(direction IS NULL) AS unbanded"),
            *(
                F.expr(f"count_if(direction = '{direction}') AS {direction}")
                for direction in ["below", "above", "inside"]
            ),
            F.expr("avg(int(direction = 'inside')) AS hit_rate"),
            F.expr("avg(band.upper_price - band.lower_price) AS mean_width"),
        )
    )


def find_breach_episodes(bars: DataFrame, bands: DataFrame) -> DataFrame:
    """Return one row per run of an asset's consecutive bars that breach the same side of their bands.

    This is a gaps-and-islands grouping, keyed on the time of the next bar that is not on that side. That bar is found
    with a previous-value lookup in reverse time order.
    """
    bars_with_sort_key = join_bars_to_bands(bars, bands).withColumn(
        "countdown", -to_microseconds("market_time")
    )
    end_time_exprs = {
        f"next_not_{side}": F.expr(f"if(direction = '{side}', NULL, market_time)")
        for side in ["below", "above"]
    }
    return (
        with_previous(
            bars_with_sort_key,
            ASSET_KEY,
            "countdown",
            -by_day("market_time"),
            **end_time_exprs,
        )
        .filter("direction != 'inside'")
        .groupBy(
            *ASSET_KEY,
            "direction",
            F.expr(
                "if(direction = 'below', next_not_below, next_not_above) AS ended_at"
            ),
        )
        .agg(
            F.expr("min(market_time) AS started_at"),
            F.expr("max(market_time) AS last_at"),
            F.expr("count(*) AS bars"),
            F.expr(
                "max(greatest(band.lower_price - close_price, close_price - band.upper_price)) AS max_distance"
            ),
        )
        .select(
            *ASSET_KEY,
            "started_at",
            "direction",
            "last_at",
            "bars",
            "max_distance",
            "ended_at",
        )
    )
