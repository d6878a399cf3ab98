"""DuckDB SQL equivalents of the warehouse queries."""

from candleworks.plans.quality.queries_sql import CHECKED_HISTORY
from candleworks.plans.shared_sql import (
    ASSET_NAMES,
    DOCUMENTS,
    FILLS,
    OHLCV,
    same_values,
    json_string_at,
    strip_whitespace,
)

_IS_EXPIRED = "partition_date + 1 <= TIMESTAMP '2026-06-19 18:00:00' - INTERVAL 48 HOUR"
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN h.{name} IS DISTINCT FROM l.{name} THEN '{name}' END"
    for name in OHLCV.split(", ")
)

WAREHOUSE_MIGRATION_SQL = f"""
WITH {CHECKED_HISTORY},
days AS (SELECT partition_date, count(*) AS source_rows, count(reasons) AS bad_rows FROM checked GROUP BY 1),
lake AS (SELECT partition_date, count(*) AS stored FROM bronze_bars GROUP BY 1)
SELECT partition_date, source_rows, bad_rows, bad_rows = 0 AS passed,
    CASE WHEN passed THEN source_rows ELSE coalesce(stored, 0) END AS lake_rows, passed AND {_IS_EXPIRED} AS purged
FROM days LEFT JOIN lake USING (partition_date)"""

HISTORY_PURGE_SQL = f"""
WITH days AS (
    SELECT h.partition_date, count(*) AS source_rows,
        count(*) FILTER (l.partition_date IS NULL OR NOT {same_values("h", "l")}) AS unconfirmed_rows
    FROM ohlcv_history h LEFT JOIN bronze_bars l USING (asset_type, asset_code, market_time) GROUP BY 1)
SELECT partition_date, strftime(partition_date, 'p_%Y_%m_%d') AS partition_name, source_rows, unconfirmed_rows,
    CASE WHEN NOT {_IS_EXPIRED} THEN 'retained' WHEN unconfirmed_rows = 0 THEN 'purged' ELSE 'blocked' END AS outcome,
    CASE outcome WHEN 'purged' THEN 0 ELSE source_rows END AS rows_left
FROM days"""

LAKE_RECONCILE_SQL = f"""
WITH h AS (
    SELECT *, count(*) OVER bar AS copies FROM ohlcv_history WHERE asset_code IS NOT NULL AND market_time IS NOT NULL
    WINDOW bar AS (PARTITION BY asset_type, asset_code, market_time) QUALIFY row_number() OVER bar = 1),
l AS (SELECT * FROM bronze_bars SEMI JOIN ohlcv_history USING (partition_date))
SELECT asset_type, asset_code, market_time,
    CASE WHEN l.partition_date IS NULL THEN 'missing_in_lake' WHEN copies IS NULL THEN 'missing_in_source'
        WHEN copies > 1 THEN 'repeated_in_source'
        WHEN NOT {same_values("h", "l")} THEN 'values_differ' END AS difference,
    coalesce(copies, 0) AS source_rows,
    CASE WHEN difference = 'values_differ' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
FROM h FULL JOIN l USING (asset_type, asset_code, market_time)
WHERE difference IS NOT NULL"""

OHLCV_FACT_LOAD_SQL = f"""
WITH {DOCUMENTS},
ids AS (
    SELECT {json_string_at("object", "type")} AS asset_type, {strip_whitespace(json_string_at("object", "ticker"))} AS asset_code,
        arg_max({json_string_at("object", "id")}, change_id) AS id
    FROM documents WHERE entity_kind = 'asset' AND change_kind IN ('create', 'upsert') GROUP BY 1, 2)
SELECT asset_type, asset_code, market_time AS datetime, coalesce(id, '') AS asset_id, open_price AS "open",
    high_price AS high, low_price AS low, close_price AS "close", CAST(volume AS DOUBLE) AS volume,
    created_at AS modified_datetime
FROM bronze_bars LEFT JOIN ids USING (asset_type, asset_code)"""

BARS_JSON_EXPORT_SQL = f"""
WITH {ASSET_NAMES}
SELECT asset_type, asset_code, market_time, asset_name, {OHLCV}, partition_date
FROM bronze_bars LEFT JOIN asset_names USING (asset_code)"""

BAR_LISTING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY volume DESC, market_time DESC, asset_code) AS INT) AS list_rank,
    asset_code, market_time, close_price, volume
FROM bronze_bars
WHERE asset_type = 'STOCK' AND partition_date BETWEEN DATE '2026-06-08' AND DATE '2026-06-12' AND volume IS NOT NULL
QUALIFY list_rank <= 1000"""

BAR_ROLLUPS_SQL = """
SELECT grain, asset_type, asset_code, period, arg_min(open_price, market_time) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, market_time) AS close_price,
    CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM (
    SELECT *, unnest(['30m', '60m', '1d']) AS grain, unnest([
        time_bucket(INTERVAL 30 MINUTE, market_time - INTERVAL 1 MICROSECOND) + INTERVAL 30 MINUTE,
        time_bucket(INTERVAL 60 MINUTE, market_time - INTERVAL 1 MICROSECOND) + INTERVAL 60 MINUTE,
        CAST(CAST(market_time AS DATE) AS TIMESTAMP)]) AS period
    FROM bronze_bars)
GROUP BY 1, 2, 3, 4"""

GOLD_PERFORMANCE_MART_SQL = f"""
WITH {FILLS}, {ASSET_NAMES},
bars AS (SELECT *, CAST(market_time AS DATE) AS trade_date FROM bronze_bars),
closes AS (
    SELECT asset_type, asset_code, trade_date, arg_max(close_price, market_time) AS day_close
    FROM bars GROUP BY 1, 2, 3),
priced AS (
    SELECT f.*, CAST(event_time AS DATE) AS trade_date,
        CASE WHEN b.trade_date = CAST(event_time AS DATE) THEN close_price END AS market_price
    FROM fills f ASOF LEFT JOIN bars b
        ON f.asset_type = b.asset_type AND f.asset_code = b.asset_code AND f.event_time >= b.market_time)
SELECT trade_date, account_id, asset_type, asset_code, asset_name, count(*) AS fills,
    CAST(sum(greatest(signed, 0)) AS BIGINT) AS bought, CAST(sum(greatest(-signed, 0)) AS BIGINT) AS sold,
    sum(quantity * price) AS turnover, count(market_price) AS priced_fills,
    sum(signed * (price - market_price)) AS slippage, day_close, sum(signed * (day_close - price)) AS day_profit
FROM priced LEFT JOIN closes USING (asset_type, asset_code, trade_date) LEFT JOIN asset_names USING (asset_code)
GROUP BY trade_date, account_id, asset_type, asset_code, asset_name, day_close"""

LAKE_DAY_CHECKSUMS_SQL = f"""
WITH copies AS (
    SELECT partition_date, sum(in_source) AS in_source, sum(1 - in_source) AS in_lake
    FROM (SELECT *, 1 AS in_source FROM ohlcv_history UNION ALL SELECT *, 0 FROM bronze_bars)
    GROUP BY partition_date, asset_type, asset_code, market_time, {OHLCV})
SELECT partition_date, CAST(sum(in_source) AS BIGINT) AS source_rows, CAST(sum(in_lake) AS BIGINT) AS lake_rows,
    CASE WHEN lake_rows = 0 THEN 'only_in_source' WHEN source_rows = 0 THEN 'only_in_lake'
        WHEN bool_and(in_source = in_lake) THEN 'agrees' ELSE 'differs' END AS status
FROM copies GROUP BY partition_date"""
