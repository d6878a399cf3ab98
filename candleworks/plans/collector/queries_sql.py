"""DuckDB SQL equivalents of the collector queries."""

from candleworks.plans.collector.charts import FIELD_KEYS
from candleworks.plans.shared_sql import (
    BAR_AGGREGATES,
    QUALIFY_LATEST_QUOTE,
    OHLCV,
    RESPONSES,
    SESSION_LABELS,
    TARGETS,
    VALID_QUOTES,
    same_values,
    strip_whitespace,
)

_KEY_RANKS = ", ".join(
    f"('{field}', '{key}', {rank})"
    for field, keys in FIELD_KEYS.items()
    for rank, key in enumerate(keys)
)
_DECIMAL_PATTERN = r"([0-9]+\.?[0-9]*|\.[0-9]+)"
_MISSING_FIELD_CASES = " ".join(
    f"WHEN \"{field}\" IS NULL THEN '{field}'" for field in FIELD_KEYS
)
_NON_FINITE_FIELD_CASES = " ".join(
    f"WHEN NOT isfinite(\"{field}\") THEN '{field}'" for field in FIELD_KEYS
)
_FIELD_COLUMNS = ", ".join(
    f"max(number) FILTER (field_name = '{field}') AS \"{field}\""
    for field in FIELD_KEYS
)

PRICE_ROWS = f"""{RESPONSES},
charts AS (SELECT * FROM responses WHERE endpoint = 'minute_chart'),
elements AS (
    SELECT response_id, asset_code, slot, fetched_at, unnest(items) AS element,
        CAST(unnest(range(len(items))) AS INT) AS list_position
    FROM charts),
cells AS (
    SELECT response_id, list_position, source_key,
        {strip_whitespace("replace(json_extract_string(element, '/' || source_key), ',', '')")} AS text
    FROM (SELECT *, unnest(json_keys(element)) AS source_key FROM elements)),
fields AS (
    SELECT response_id, list_position, field_name, source_key,
        CASE WHEN regexp_full_match(text, '[+-]?({_DECIMAL_PATTERN}|(?i:nan|inf|infinity))')
            THEN CAST(ltrim(text, '+-') AS DOUBLE)
            WHEN regexp_full_match(text, '[+-]?{_DECIMAL_PATTERN}[eE][+-]?[0-9]+') THEN CAST(text AS DOUBLE) END AS number
    FROM cells JOIN (VALUES {_KEY_RANKS}) ranks(field_name, source_key, key_rank) USING (source_key)
    WHERE number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, list_position, field_name ORDER BY key_rank) = 1),
checked AS (
    SELECT *,
        regexp_extract({strip_whitespace("json_extract_string(element, '$.cntr_tm')")}, '^[0-9]{{14}}') AS digits,
        try_strptime(digits, '%Y%m%d%H%M%S') AS quote_time,
        CASE WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN coalesce(digits, '') = '' THEN 'no_time'
            WHEN quote_time IS NULL OR digits < '0001' THEN 'impossible_time'
            WHEN CASE {_MISSING_FIELD_CASES} END IS NOT NULL THEN 'missing_number'
            WHEN CASE {_NON_FINITE_FIELD_CASES} END IS NOT NULL THEN 'not_finite' END AS reason
    FROM elements LEFT JOIN (SELECT response_id, list_position, {_FIELD_COLUMNS} FROM fields GROUP BY 1, 2)
        USING (response_id, list_position)),
price_rows AS (
    SELECT response_id, list_position, asset_code, slot, fetched_at, quote_time,
        date_trunc('minute', quote_time) AS minute,
        "open" AS open_price, high AS high_price, low AS low_price, "close" AS close_price, volume
    FROM checked WHERE reason IS NULL)"""

CHART_BARS = f"""{PRICE_ROWS}, {TARGETS},
effective AS (
    SELECT response_id, slot, asset_code FROM charts WHERE status = 'ok' AND asset_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slot, asset_code ORDER BY fetched_at DESC, response_id DESC) = 1),
wanted AS (
    SELECT response_id, CAST(back AS INT) AS labels_back, slot - to_minutes(5 * back) AS market_time
    FROM (SELECT response_id, slot, unnest(range(7)) AS back FROM charts)),
kept AS (
    SELECT * FROM price_rows
    QUALIFY row_number() OVER (PARTITION BY response_id, minute ORDER BY quote_time DESC, list_position) = 1),
offers AS (
    SELECT response_id, asset_code, slot, fetched_at, market_time, {BAR_AGGREGATES}
    FROM kept JOIN wanted USING (response_id)
    WHERE minute BETWEEN market_time - INTERVAL 4 MINUTE AND market_time
    GROUP BY 1, 2, 3, 4, 5),
versions AS (
    SELECT *, [{OHLCV}] IS DISTINCT FROM lag([{OHLCV}]) OVER (PARTITION BY asset_code, market_time ORDER BY slot) AS new
    FROM offers SEMI JOIN effective USING (response_id))"""

_COVERAGE = f"""{CHART_BARS},
coverage AS (
    SELECT slot, asset_code, response_id,
        (SELECT count(*) FROM offers o WHERE o.response_id = e.response_id) AS bars,
        (SELECT count(reason) FROM checked c WHERE c.response_id = e.response_id) AS invalid,
        response_id IN (SELECT response_id FROM price_rows) AS has_rows
    FROM effective e),
calls AS (
    SELECT * FROM (SELECT *, unnest((SELECT list(DISTINCT slot) FROM charts)) AS slot FROM targets)
    LEFT JOIN coverage USING (slot, asset_code))"""

_RUNS = """runs AS (
    SELECT *, date_trunc('minute', logical_ts + INTERVAL 545 MINUTE) AS slot, CAST(slot AS TIME) AS clock,
        CAST(slot AS DATE) AS day, master_updated_at >= day AS fresh,
        CASE WHEN slot IS NULL THEN 'missing_schedule_slot'
            WHEN year(slot) NOT BETWEEN 2025 AND 2028 THEN 'missing_calendar_row'
            WHEN market_date IS NULL THEN 'not_a_trading_day' END AS calendar_reason
    FROM scheduler_runs LEFT JOIN exchange_sessions ON market_date = CAST(logical_ts + INTERVAL 545 MINUTE AS DATE))"""

CALENDAR_LOAD_SQL = """
SELECT market_date, CAST(open_time IS NOT NULL AS INT) AS is_market_open, open_time AS market_open_time,
    TIMESTAMP '2026-06-19 07:00:00' AS created_at, TIMESTAMP '2026-06-19 07:00:00' AS updated_at
FROM (SELECT DATE '2025-01-01' + CAST(unnest(range(1461)) AS INT) AS market_date)
LEFT JOIN exchange_sessions USING (market_date)"""

OHLCV_RUN_GATES_SQL = f"""
WITH {_RUNS}
SELECT run_id, slot,
    CASE WHEN calendar_reason IS NOT NULL THEN calendar_reason
        WHEN clock < TIME '09:00' OR clock > TIME '15:30' THEN 'outside_market_window'
        WHEN clock BETWEEN TIME '15:21' AND TIME '15:29' THEN 'closing_duplicate_window_1521_1529'
        ELSE 'market_window' END AS window_reason,
    CASE WHEN slot IS NULL THEN 'missing_schedule_slot'
        WHEN clock < TIME '09:00' THEN 'before_ohlcv_window_0900'
        WHEN master_updated_at IS NULL THEN 'no_asset_master_rows'
        WHEN fresh THEN 'asset_master_updated_today'
        ELSE 'asset_master_stale' END AS master_reason,
    window_reason = 'market_window' AND master_reason = 'asset_master_updated_today' AS allowed
FROM runs"""

MASTER_REFRESH_GATE_SQL = f"""
WITH {_RUNS}
SELECT run_id, slot,
    CASE WHEN calendar_reason IS NOT NULL THEN calendar_reason
        WHEN clock = TIME '08:10' THEN 'asset_master_schedule_0810'
        WHEN clock < TIME '08:10' OR clock > TIME '08:55' THEN 'outside_asset_master_window'
        WHEN fresh THEN 'asset_master_already_updated_today'
        ELSE 'asset_master_retry_before_0900' END AS reason,
    reason IN ('asset_master_schedule_0810', 'asset_master_retry_before_0900') AS allowed
FROM runs"""

MISSED_SLOT_PLAN_SQL = f"""
WITH {_RUNS}, {SESSION_LABELS},
due AS (
    SELECT label AS slot,
        EXISTS (SELECT 1 FROM runs r WHERE coalesce(r.slot, time_bucket(INTERVAL 5 MINUTE, started_at)) = label) AS ran
    FROM session_labels
    WHERE market_date BETWEEN (SELECT CAST(min(started_at) AS DATE) FROM runs) AND (SELECT max(started_at) FROM runs))
SELECT d.slot, min(later.slot) AS healed_by, min(later.slot) IS NULL AS needs_backfill
FROM due d LEFT JOIN (SELECT slot FROM due WHERE ran) later
    ON later.slot > d.slot AND later.slot <= d.slot + INTERVAL 30 MINUTE
WHERE NOT d.ran
GROUP BY d.slot"""

RESPONSE_TRIAGE_SQL = f"""
WITH {RESPONSES}
SELECT response_id, endpoint, status, CASE WHEN len(items) > 0 THEN member END AS list_key,
    CAST(len(items) AS INT) AS elements,
    CAST(len([item FOR item IN items IF json_type(item) = 'OBJECT']) AS INT) AS object_elements
FROM responses"""

PRICE_ROWS_EXTRACT_SQL = f"""
WITH {PRICE_ROWS}
SELECT response_id, list_position, asset_code, quote_time, {OHLCV} FROM price_rows"""

PRICE_ROW_QUARANTINE_SQL = f"""
WITH {PRICE_ROWS}
SELECT response_id, list_position, asset_code, slot, reason,
    CASE reason WHEN 'missing_number' THEN CASE {_MISSING_FIELD_CASES} END WHEN 'not_finite' THEN CASE {_NON_FINITE_FIELD_CASES} END END
        AS field_name
FROM checked WHERE reason IS NOT NULL"""

PRICE_KEY_USAGE_SQL = f"""
WITH {PRICE_ROWS},
dated AS (SELECT *, CAST(slot AS DATE) AS slot_date, count(*) OVER (PARTITION BY slot_date) AS day_rows FROM price_rows)
SELECT slot_date, field_name, source_key, count(*) AS price_rows, count(DISTINCT asset_code) AS assets,
    count(*) / max(day_rows) AS row_share, source_key IN ('acml_vol', 'acc_trde_qty') AS running_total
FROM dated JOIN fields USING (response_id, list_position)
GROUP BY 1, 2, 3"""

OHLCV_SNAPSHOT_FETCH_SQL = f"""
WITH {CHART_BARS}
SELECT asset_type, asset_code, market_time, {OHLCV}, slot AS created_at
FROM versions JOIN targets USING (asset_code) WHERE slot = TIMESTAMP '2026-06-19 15:30:00'"""

MARKET_COLLECTION_REPLAY_SQL = f"""
WITH {CHART_BARS}, {_RUNS},
collected AS (
    SELECT * REPLACE (
        [{OHLCV}] IS DISTINCT FROM lag([{OHLCV}]) OVER (PARTITION BY asset_code, market_time ORDER BY slot) AS new)
    FROM versions
    WHERE slot IN (
        SELECT slot FROM runs
        WHERE market_date IS NOT NULL AND fresh
            AND (clock BETWEEN TIME '09:00' AND TIME '15:20' OR clock = TIME '15:30')))
SELECT asset_type, asset_code, market_time, {OHLCV}, CAST(market_time AS DATE) AS partition_date,
    CAST(hour(market_time) AS INT) AS partition_hour, max(CASE WHEN new THEN slot END) OVER bar AS created_at
FROM collected JOIN targets USING (asset_code)
WINDOW bar AS (PARTITION BY asset_type, asset_code, market_time)
QUALIFY slot = max(slot) OVER bar"""

CLOSING_SLOT_CORRECTION_SQL = f"""
WITH {CHART_BARS},
extra AS (
    SELECT asset_type, asset_code, market_time, {OHLCV} FROM versions JOIN targets USING (asset_code)
    WHERE slot = TIMESTAMP '2026-06-19 15:35:00' AND market_time < slot)
SELECT extra.*,
    CASE WHEN {same_values("extra", "held")} THEN created_at ELSE TIMESTAMP '2026-06-19 15:35:00' END AS created_at,
    CASE WHEN held.created_at IS NULL THEN 'insert' WHEN {same_values("extra", "held")} THEN 'unchanged'
        ELSE 'update' END AS merge_action,
    held.close_price AS previous_close, held.volume AS previous_volume
FROM extra LEFT JOIN ({MARKET_COLLECTION_REPLAY_SQL}) held USING (asset_type, asset_code, market_time)"""

RUN_COUNTERS_SQL = f"""
WITH {_COVERAGE}
SELECT slot, count(*) AS targets, count(*) - count(response_id) AS fetch_errors,
    count(*) FILTER (bars > 0) AS assets_with_rows, count(*) FILTER (bars = 0) AS no_row,
    CAST(coalesce(sum(bars), 0) AS BIGINT) AS bars, CAST(coalesce(sum(invalid), 0) AS BIGINT) AS invalid_rows,
    CAST(coalesce(sum(7 - bars) FILTER (has_rows), 0) AS BIGINT) AS missing_labels
FROM calls GROUP BY slot"""

RUN_ERROR_SAMPLES_SQL = f"""
WITH {_COVERAGE},
troubles AS (
    SELECT slot, 'fetch_error' AS error_kind, asset_code FROM calls WHERE response_id IS NULL
    UNION SELECT slot, 'parse_error', asset_code FROM calls WHERE invalid > 0
    UNION SELECT slot, 'missing_label', asset_code FROM calls WHERE has_rows AND bars < 7)
SELECT slot, error_kind,
    CAST(row_number() OVER (PARTITION BY slot, error_kind ORDER BY asset_code) AS INT) AS sample_rank,
    asset_code, count(*) OVER (PARTITION BY slot, error_kind) AS affected_assets
FROM troubles QUALIFY sample_rank <= 5"""

MISSING_LABELS_SQL = f"""
WITH {_COVERAGE}
SELECT slot, asset_type, asset_code, market_time, labels_back
FROM calls JOIN wanted USING (response_id) ANTI JOIN offers USING (response_id, market_time)
WHERE has_rows"""

UNHEALED_LABELS_SQL = f"""
WITH {RESPONSES}, {TARGETS}, {SESSION_LABELS},
charts AS (SELECT * FROM responses WHERE endpoint = 'minute_chart'),
spans AS (SELECT min(slot) AS earliest, max(slot) AS latest FROM charts GROUP BY CAST(slot AS DATE)),
due AS (SELECT label FROM session_labels JOIN spans ON label BETWEEN earliest AND latest),
reached AS (SELECT asset_code, status, slot - to_minutes(5 * unnest(range(7))) AS market_time FROM charts)
SELECT asset_type, asset_code, market_time, count(status) AS failed_calls
FROM (SELECT *, unnest((SELECT list(label) FROM due)) AS market_time FROM targets)
LEFT JOIN reached USING (asset_code, market_time)
GROUP BY 1, 2, 3 HAVING count(*) FILTER (status = 'ok') = 0"""

BAR_REVISIONS_SQL = f"""
WITH {CHART_BARS}
SELECT asset_code, market_time, CAST(count(*) AS INT) AS versions, CAST(count(*) FILTER (new) - 1 AS INT) AS changes,
    min(slot) AS first_slot, max(slot) FILTER (new) AS settled_slot,
    arg_min(close_price, slot) AS first_close, arg_max(close_price, slot) AS final_close,
    arg_min(volume, slot) AS first_volume, arg_max(volume, slot) AS final_volume
FROM versions GROUP BY 1, 2"""

RUN_DURATIONS_SQL = """
WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY slot, date_trunc('second', fetched_at)) AS in_its_second
    FROM broker_responses WHERE endpoint = 'minute_chart')
SELECT slot, count(DISTINCT asset_code) AS assets, count(*) AS calls, max(in_its_second) AS peak_calls_per_second,
    (epoch_us(max(fetched_at)) - epoch_us(slot)) / 1e6 AS duration_seconds, duration_seconds / 300 AS cycle_share,
    duration_seconds <= 300 AS on_time
FROM calls GROUP BY slot"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN c.{name} != f.{name} THEN '{name}' END" for name in OHLCV.split(", ")
)

COLLECTED_BAR_AUDIT_SQL = f"""
WITH {CHART_BARS}, {VALID_QUOTES},
feed AS (
    SELECT asset_code, minute + to_minutes(ahead) AS market_time, {BAR_AGGREGATES}
    FROM (SELECT * FROM usable_quotes {QUALIFY_LATEST_QUOTE}), range(5) AS later(ahead) GROUP BY 1, 2),
collected AS (SELECT * FROM versions QUALIFY slot = max(slot) OVER (PARTITION BY asset_code, market_time))
SELECT asset_code, market_time, slot AS last_slot, slot = market_time AS was_provisional,
    CASE WHEN f.close_price IS NULL THEN 'missing_in_feed' ELSE 'values_differ' END AS difference,
    nullif(concat_ws(',', {_CHANGED_COLUMNS}), '') AS changed_columns,
    c.close_price AS collected_close, f.close_price AS feed_close
FROM collected c LEFT JOIN feed f USING (asset_code, market_time)
WHERE f.close_price IS NULL OR changed_columns IS NOT NULL"""
