"""DuckDB reference SQL that computes each stream's final table as a batch query over the full input."""

from candleworks.plans.collector.queries_sql import CHART_BARS
from candleworks.plans.shared_sql import (
    BAR_AGGREGATES,
    QUALIFY_LATEST_QUOTE,
    FILLS,
    OHLCV,
    RESPONSES,
    SIGNALS,
    VALID_QUOTES,
)

STREAM_LATEST_PRICE_SQL = f"""
WITH {VALID_QUOTES}
SELECT asset_code, quote_id, quote_time, received_at, close_price FROM usable_quotes WHERE close_price > 0
QUALIFY row_number() OVER (PARTITION BY asset_code ORDER BY quote_time DESC, received_at DESC, quote_id) = 1"""

STREAM_QUOTE_BARS_SQL = f"""
WITH {VALID_QUOTES}
SELECT asset_code, label AS market_time, {BAR_AGGREGATES}, CAST(count(*) AS INT) AS n_minutes
FROM (SELECT * FROM usable_quotes WHERE received_at <= label + INTERVAL 30 MINUTE {QUALIFY_LATEST_QUOTE})
GROUP BY 1, 2"""

STREAM_BAND_ALERTS_SQL = f"""
WITH {VALID_QUOTES},
bands AS (
    SELECT * FROM asset_bands WHERE lower_price <= upper_price
    QUALIFY band_id = max(band_id) OVER (PARTITION BY asset_code, computed_at))
SELECT band_id, CASE WHEN close_price < lower_price THEN 'below' ELSE 'above' END AS direction, q.asset_code,
    quote_id, quote_time, close_price, count(*) OVER (PARTITION BY band_id, direction) AS breaches
FROM usable_quotes q ASOF JOIN bands b ON q.asset_code = b.asset_code AND quote_time >= computed_at
WHERE close_price > 0 AND (close_price < lower_price OR close_price > upper_price)
QUALIFY row_number() OVER (PARTITION BY band_id, direction ORDER BY quote_time, quote_id) = 1"""

STREAM_FEED_SESSIONS_SQL = """
WITH quotes AS (
    SELECT asset_code, quote_time, count(DISTINCT quote_id) AS quotes,
        quote_time > lag(quote_time) OVER (PARTITION BY asset_code ORDER BY quote_time) + INTERVAL 10 MINUTE AS starts
    FROM minute_quotes WHERE asset_code IS NOT NULL AND received_at <= quote_time + INTERVAL 30 MINUTE GROUP BY 1, 2)
SELECT asset_code, min(quote_time) AS first_quote_time, max(quote_time) AS last_quote_time,
    CAST(sum(quotes) AS BIGINT) AS quotes
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY asset_code ORDER BY quote_time) AS stretch FROM quotes)
GROUP BY asset_code, stretch"""

STREAM_RESPONSES_TO_HISTORY_SQL = f"""
WITH {CHART_BARS}
SELECT asset_type, asset_code, market_time, {OHLCV}, response_id FROM offers JOIN targets USING (asset_code)
QUALIFY row_number() OVER (
    PARTITION BY asset_type, asset_code, market_time ORDER BY slot DESC, fetched_at DESC, response_id DESC) = 1"""

STREAM_FEED_HEALTH_SQL = f"""
WITH {RESPONSES}
SELECT endpoint, window_start, count(*) AS calls, count(*) FILTER (status != 'ok') AS failed,
    failed / calls AS failure_rate, count(DISTINCT asset_code) FILTER (status != 'ok') AS failed_assets,
    max(epoch_us(fetched_at) - epoch_us(slot)) / 1e6 AS max_delay_seconds
FROM (
    SELECT * EXCLUDE (items),
        time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(5 * unnest(range(6))) AS window_start
    FROM responses)
GROUP BY 1, 2"""

STREAM_POSITIONS_SQL = f"""
WITH {FILLS}
SELECT account_id, asset_type, asset_code, CAST(sum(signed) AS BIGINT) AS holding, sum(-signed * price) AS cash,
    count(*) AS fills, max(event_time) AS last_fill_time
FROM fills GROUP BY 1, 2, 3"""

STREAM_SIGNAL_TIMEOUTS_SQL = f"""
WITH {SIGNALS},
trades AS (SELECT DISTINCT * FROM signal_events WHERE event_kind = 'fill' AND quantity > 0 AND price > 0)
SELECT s.signal_id, s.event_time AS signal_time, s.quantity,
    CAST(coalesce(sum(t.quantity), 0) AS BIGINT) AS timely_quantity, min(t.event_time) AS first_fill_time,
    CASE WHEN timely_quantity >= s.quantity THEN 'completed' WHEN timely_quantity = 0 THEN 'timed_out'
        ELSE 'partial' END AS outcome
FROM signals s LEFT JOIN trades t
    ON t.signal_id = s.signal_id AND t.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 5 MINUTE
WHERE s.quantity > 0
GROUP BY 1, 2, 3"""
