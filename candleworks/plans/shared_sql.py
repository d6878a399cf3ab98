"""DuckDB common table expressions shared by the `queries_sql` modules.

The SQL computes each result in the most direct way, with plain joins and windows partitioned only by key, so the
tests can check the Spark plans against an independent reference implementation.
"""


def strip_whitespace(expr: str) -> str:
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def json_string_at(document: str, path: str) -> str:
    json_args = f"{document}, '$.{path}'"
    return f"CASE WHEN json_type({json_args}) = 'VARCHAR' THEN json_extract_string({json_args}) END"


def same_values(left: str, right: str) -> str:
    return (
        "("
        + " AND ".join(
            f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
            for name in OHLCV.split(", ")
        )
        + ")"
    )


OHLCV = "open_price, high_price, low_price, close_price, volume"

BAR_AGGREGATES = """arg_min(open_price, minute) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, minute) AS close_price, CAST(trunc(sum(volume ORDER BY minute)) AS BIGINT) AS volume"""

TARGETS = f"""targets AS (
    SELECT DISTINCT coalesce(nullif({strip_whitespace("asset_type")}, ''), 'STOCK') AS asset_type,
        {strip_whitespace("asset_code")} AS asset_code
    FROM asset_master
    WHERE is_tradable = 1 AND is_target = 1 AND {strip_whitespace("asset_code")} != '')"""

ASSET_NAMES = f"""asset_names AS (
    SELECT {strip_whitespace("asset_code")} AS asset_code, min(asset_name) AS asset_name FROM asset_master GROUP BY 1)"""

SESSION_LABELS = """session_labels AS (
    SELECT market_date, CAST(market_date AS TIMESTAMP) + to_minutes(minute) AS label,
        CAST(label AS TIME) >= CAST(open_time AS TIME) AS after_open
    FROM (SELECT *, unnest(range(540, 931, 5)) AS minute FROM exchange_sessions)
    WHERE minute != 925)"""

RESPONSES = """parsed AS (
    SELECT *, CASE WHEN body = '' THEN '{}' WHEN json_valid(body) THEN body END AS doc FROM broker_responses),
judged AS (
    SELECT *,
        CASE WHEN body IS NULL THEN 'no_body'
            WHEN doc IS NULL THEN 'broken_json'
            WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
            WHEN CAST(json_extract(doc, '$.return_code') AS VARCHAR) NOT IN ('null', '0', '0.0', '"0"') THEN 'api_error'
            ELSE 'ok' END AS status,
        CASE WHEN endpoint = 'asset_list' THEN 'list'
            WHEN CAST(json_extract(doc, '$.stk_min_pole_chart_qry') AS VARCHAR) NOT IN ('null', '[]', '{}', '""')
                THEN 'stk_min_pole_chart_qry'
            ELSE 'output' END AS member
    FROM parsed),
responses AS (
    SELECT * EXCLUDE (body, doc),
        CASE WHEN status = 'ok' AND json_type(doc, '$.' || member) = 'ARRAY'
            THEN json_extract(json_extract(doc, '$.' || member), '$[*]') ELSE [] END AS items
    FROM judged)"""

VALID_QUOTES = """usable_quotes AS (
    SELECT DISTINCT *, date_trunc('minute', quote_time) AS minute,
        time_bucket(INTERVAL 5 MINUTE, quote_time + INTERVAL 4 MINUTE) AS label
    FROM minute_quotes
    WHERE asset_code IS NOT NULL AND quote_time IS NOT NULL AND volume IS NOT NULL
        AND isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price))"""

QUALIFY_LATEST_QUOTE = """QUALIFY row_number() OVER (
    PARTITION BY asset_code, minute ORDER BY quote_time DESC, received_at DESC, quote_id) = 1"""

FILLS = """fills AS (
    SELECT DISTINCT *, CASE side WHEN 'BUY' THEN quantity ELSE -quantity END AS signed
    FROM signal_events
    WHERE event_kind = 'fill' AND side IN ('BUY', 'SELL') AND quantity > 0 AND price > 0)"""

SIGNALS = """signals AS (
    SELECT * FROM signal_events WHERE event_kind = 'signal'
    QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY event_time, event_id) = 1)"""

DOCUMENTS = """documents AS (
    SELECT *, CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT' THEN doc END END AS object
    FROM entity_changes)"""

GROUP_MEMBERS = f"""{DOCUMENTS},
last_documents AS (
    SELECT * FROM documents
    WHERE entity_kind IN ('sector', 'index', 'theme') AND entity_id IS NOT NULL
        AND change_kind IN ('create', 'upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY entity_kind, entity_id ORDER BY change_id DESC) = 1
        AND change_kind != 'delete'),
members AS (
    SELECT DISTINCT entity_kind, entity_id, json_extract_string(member, '$') AS asset_code
    FROM (SELECT *, unnest(json_extract(object, '$.details.members[*]')) AS member FROM last_documents)
    WHERE json_type(member) = 'VARCHAR')"""

RETURNS = """returns AS (
    SELECT b.asset_type, b.asset_code, b.market_time, ln(b.close_price / p.close_price) AS r
    FROM bronze_bars b JOIN bronze_bars p
        ON p.asset_type = b.asset_type AND p.asset_code = b.asset_code
        AND p.market_time = b.market_time - INTERVAL 5 MINUTE
    WHERE b.close_price > 0 AND p.close_price > 0)"""
