"""DuckDB SQL equivalents of the history jobs."""

from candleworks.plans.shared_sql import (
    BAR_AGGREGATES,
    QUALIFY_LATEST_QUOTE,
    OHLCV,
    SESSION_LABELS,
    TARGETS,
    VALID_QUOTES,
    same_values,
)

_HISTORY_COLUMNS = f"""asset_type, asset_code, market_time, {OHLCV}, CAST(market_time AS DATE) AS partition_date,
    CAST(hour(market_time) AS INT) AS partition_hour, created_at"""

STAGED = f"""staged AS (
    SELECT {_HISTORY_COLUMNS} FROM ohlcv_staging
    QUALIFY row_number() OVER (PARTITION BY asset_type, asset_code, market_time ORDER BY stage_id DESC) = 1)"""

_MERGE_ACTION = f"""CASE WHEN count(h.partition_date) = 0 THEN 'insert'
    WHEN bool_and({same_values("s", "h")}) THEN 'unchanged' ELSE 'update' END"""

HISTORY_UPSERT_SQL = f"""
WITH {STAGED}
SELECT h.*, 'kept' AS merge_action FROM ohlcv_history h ANTI JOIN staged USING (asset_type, asset_code, market_time)
UNION ALL
SELECT s.*, 'insert' FROM staged s ANTI JOIN ohlcv_history USING (asset_type, asset_code, market_time)
UNION ALL
SELECT h.*, 'unchanged' FROM ohlcv_history h JOIN staged s USING (asset_type, asset_code, market_time)
WHERE {same_values("s", "h")}
UNION ALL
SELECT s.*, 'update' FROM ohlcv_history h JOIN staged s USING (asset_type, asset_code, market_time)
WHERE NOT {same_values("s", "h")}"""

HISTORY_INSERT_MISSING_SQL = f"""
SELECT {_HISTORY_COLUMNS} FROM ohlcv_staging ANTI JOIN ohlcv_history USING (asset_type, asset_code, market_time)
QUALIFY row_number() OVER (PARTITION BY asset_type, asset_code, market_time ORDER BY stage_id) = 1"""

HISTORY_BACKFILL_SQL = f"""
WITH {VALID_QUOTES}, {TARGETS}, {SESSION_LABELS},
rebuilt AS (
    SELECT asset_type, asset_code, label AS market_time, {BAR_AGGREGATES}
    FROM (SELECT * FROM usable_quotes {QUALIFY_LATEST_QUOTE}) JOIN targets USING (asset_code) JOIN session_labels USING (label)
    GROUP BY 1, 2, 3)
SELECT s.*, {_MERGE_ACTION} AS merge_action
FROM rebuilt s LEFT JOIN ohlcv_history h USING (asset_type, asset_code, market_time)
GROUP BY ALL"""

UPSERT_PARTITION_REPORT_SQL = f"""
WITH {STAGED},
actions AS (
    SELECT s.partition_date, {_MERGE_ACTION} AS action
    FROM staged s LEFT JOIN ohlcv_history h USING (asset_type, asset_code, market_time)
    GROUP BY s.partition_date, asset_type, asset_code, market_time),
days AS (SELECT CAST(market_time AS DATE) AS partition_date, count(*) AS staged_rows FROM ohlcv_staging GROUP BY 1)
SELECT partition_date, strftime(partition_date, 'p_%Y_%m_%d') AS partition_name, partition_date + 1 AS upper_bound,
    partition_date NOT IN (SELECT partition_date FROM ohlcv_history) AS is_new,
    staged_rows, staged_rows - count(*) AS superseded, count(*) FILTER (action = 'insert') AS inserts,
    count(*) FILTER (action = 'update') AS updates, count(*) FILTER (action = 'unchanged') AS unchanged,
    inserts + 2 * updates AS affected
FROM days JOIN actions USING (partition_date)
GROUP BY partition_date, staged_rows"""
