"""DuckDB reference SQL for the feature mart. The models themselves are tested by their accuracy on later, held-out days."""

BAND_MODEL_FEATURES_SQL = """
WITH bars AS (SELECT asset_type, asset_code, market_time, close_price, volume FROM bronze_bars WHERE close_price > 0),
linked AS (
    SELECT asset_type, asset_code, market_time, close_price, volume, next_close,
        ln(close_price / close_5m) AS return_5m, ln(close_price / close_30m) AS return_30m
    FROM bars
    NATURAL LEFT JOIN (
        SELECT asset_type, asset_code, market_time + INTERVAL 5 MINUTE AS market_time, close_price AS close_5m
        FROM bars)
    NATURAL LEFT JOIN (
        SELECT asset_type, asset_code, market_time + INTERVAL 30 MINUTE AS market_time, close_price AS close_30m
        FROM bars)
    NATURAL LEFT JOIN (
        SELECT asset_type, asset_code, market_time - INTERVAL 5 MINUTE AS market_time, close_price AS next_close
        FROM bars))
SELECT asset_type, asset_code, market_time, close_price, return_5m, return_30m,
    CAST(count(*) OVER last_hour AS INT) AS bars_1h, sqrt(avg(return_5m * return_5m) OVER last_hour) AS volatility_1h,
    CASE WHEN avg(volume) OVER last_hour > 0 THEN volume / avg(volume) OVER last_hour END AS relative_volume, next_close
FROM linked
WINDOW last_hour AS (PARTITION BY asset_type, asset_code ORDER BY epoch_us(market_time) RANGE 3599999999 PRECEDING)"""
