"""DuckDB reference SQL for the data quality queries."""

from candleworks.plans.shared_sql import OHLCV, SESSION_LABELS, TARGETS

CHECKED_HISTORY = """checked AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN asset_code IS NULL OR market_time IS NULL OR close_price IS NULL THEN 'null' END,
        CASE WHEN asset_code IS NOT NULL AND market_time IS NOT NULL
            AND count(*) OVER (PARTITION BY asset_type, asset_code, market_time) > 1 THEN 'duplicate' END,
        CASE WHEN close_price <= 0 OR isnan(close_price) OR volume < 0 THEN 'range' END), '') AS reasons
    FROM ohlcv_history)"""

_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT partition_date, '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows
    FROM ohlcv_history GROUP BY 1"""
    for name in f"asset_type, asset_code, market_time, {OHLCV}, created_at".split(", ")
)

DQ_NULL_CHECK_SQL = f"""
SELECT *, null_rows / total_rows AS null_ratio, column_name IN ('asset_code', 'market_time', 'close_price') AS required,
    NOT (required AND null_rows > 0) AS passed
FROM ({_NULL_COUNTS})"""

DQ_DUPLICATE_CHECK_SQL = f"""
SELECT asset_type, asset_code, market_time, count(*) AS copies, count(DISTINCT ({OHLCV})) AS variants,
    variants > 1 AS conflicting, min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM ohlcv_history WHERE asset_code IS NOT NULL AND market_time IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1"""

DQ_RANGE_CHECK_SQL = """
SELECT *, rule_name IN ('close_not_positive', 'negative_volume') AS blocking
FROM (
    SELECT partition_date, asset_type, asset_code, market_time, unnest([
        CASE WHEN close_price <= 0 OR isnan(close_price) THEN 'close_not_positive' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN high_price < low_price AND NOT isnan(low_price) THEN 'high_below_low' END,
        CASE WHEN low_price <= high_price AND (close_price < low_price OR close_price > high_price)
            AND NOT isnan(high_price) AND NOT isnan(close_price) THEN 'close_outside_range' END]) AS rule_name
    FROM ohlcv_history)
WHERE rule_name IS NOT NULL"""

DQ_GAP_RATIO_SQL = f"""
WITH {TARGETS}, {SESSION_LABELS},
wanted AS (
    SELECT market_date, label AS market_time, after_open, unnest((SELECT list(t) FROM targets t), recursive := true)
    FROM session_labels
    WHERE market_date >= (SELECT min(partition_date) FROM ohlcv_history)
        AND market_date <= (SELECT max(partition_date) FROM ohlcv_history))
SELECT market_date, asset_type, asset_code, CAST(count(*) FILTER (after_open) AS INT) AS expected,
    CAST(count(found) FILTER (after_open) AS INT) AS observed, (expected - observed) / nullif(expected, 0) AS gap_ratio
FROM wanted LEFT JOIN (SELECT DISTINCT asset_type, asset_code, market_time, true AS found FROM ohlcv_history)
    USING (asset_type, asset_code, market_time)
GROUP BY 1, 2, 3"""

DQ_QUARANTINE_SQL = f"""
WITH {CHECKED_HISTORY}
SELECT asset_type, asset_code, market_time, partition_date, volume,
    CASE WHEN reasons IS NULL THEN 'bronze' ELSE 'quarantine' END AS destination, reasons
FROM checked"""

LAKE_GAP_RUNS_SQL = f"""
WITH {SESSION_LABELS},
steps AS (
    SELECT asset_type, asset_code, market_date, market_time AS gap_before,
        lag(market_time) OVER (PARTITION BY asset_type, asset_code, market_date ORDER BY market_time) AS gap_after
    FROM bronze_bars JOIN session_labels ON label = market_time AND after_open)
SELECT asset_type, asset_code, gap_after, gap_before, CAST(count(*) AS INT) AS missing_bars
FROM steps JOIN session_labels USING (market_date)
WHERE label > gap_after AND label < gap_before
GROUP BY 1, 2, 3, 4"""

TARGET_FRESHNESS_SQL = f"""
WITH {TARGETS},
latest AS (
    SELECT * FROM ohlcv_history
    WHERE market_time <= TIMESTAMP '2026-06-19 14:00:00' AND close_price > 0 AND NOT isnan(close_price)
    QUALIFY row_number() OVER (
        PARTITION BY asset_type, asset_code
        ORDER BY market_time DESC, created_at DESC NULLS LAST, close_price DESC) = 1)
SELECT asset_type, asset_code, market_time, close_price,
    date_sub('minute', market_time, TIMESTAMP '2026-06-19 14:00:00') AS age_minutes,
    age_minutes IS NULL OR age_minutes > 30 AS stale, (SELECT max(updated_at) FROM asset_master) AS master_updated_at
FROM targets LEFT JOIN latest USING (asset_type, asset_code)"""
