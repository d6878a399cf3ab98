"""DuckDB reference queries that compute exact results for the quote feed."""

from candleworks.plans.shared_sql import (
    BAR_AGGREGATES,
    QUALIFY_LATEST_QUOTE,
    OHLCV,
    VALID_QUOTES,
    same_values,
)


def _build_bars_sql(step: int, anchor: str) -> str:
    return f"""
WITH {VALID_QUOTES}, kept AS (SELECT * FROM usable_quotes {QUALIFY_LATEST_QUOTE})
SELECT asset_code, market_time, {BAR_AGGREGATES}, CAST(count(*) AS INT) AS n_minutes
FROM (SELECT *, minute + to_minutes(unnest(range(5))) AS market_time FROM kept)
WHERE date_diff('minute', TIMESTAMP '{anchor}', market_time) % {step} = 0
GROUP BY 1, 2"""


BARS_FIVE_MINUTE_SQL = _build_bars_sql(5, "2026-01-01 00:00:00")

BARS_OVERLAPPING_SQL = _build_bars_sql(2, "2026-01-01 00:00:00")

BARS_ANCHORED_WIDE_STEP_SQL = _build_bars_sql(7, "2026-06-22 12:32:00")

MINUTE_DEDUP_SQL = f"""
WITH {VALID_QUOTES}
SELECT asset_code, minute AS market_minute, quote_id, {OHLCV},
    count(*) OVER (PARTITION BY asset_code, minute) AS readings
FROM usable_quotes {QUALIFY_LATEST_QUOTE}"""

LATE_QUOTE_REPORT_SQL = f"""
WITH {VALID_QUOTES},
quotes AS (SELECT *, received_at > label + INTERVAL 30 MINUTE AS late FROM usable_quotes),
whole AS (SELECT asset_code, label, {BAR_AGGREGATES} FROM (SELECT * FROM quotes {QUALIFY_LATEST_QUOTE}) GROUP BY 1, 2),
timely AS (
    SELECT asset_code, label, {BAR_AGGREGATES} FROM (SELECT * FROM quotes WHERE NOT late {QUALIFY_LATEST_QUOTE}) GROUP BY 1, 2),
quote_counts AS (
    SELECT asset_code, CAST(label AS DATE) AS label_date, count(*) AS quotes, count(*) FILTER (late) AS late_quotes
    FROM quotes GROUP BY 1, 2),
bar_counts AS (
    SELECT asset_code, CAST(label AS DATE) AS label_date, count(*) AS bars,
        count(*) - count(timely.volume) AS bars_lost,
        count(timely.volume) FILTER (NOT {same_values("whole", "timely")}) AS bars_wrong
    FROM whole LEFT JOIN timely USING (asset_code, label) GROUP BY 1, 2)
SELECT * FROM quote_counts JOIN bar_counts USING (asset_code, label_date)"""
