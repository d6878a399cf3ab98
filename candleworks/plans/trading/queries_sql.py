"""DuckDB SQL equivalents of the trading queries."""

from candleworks.plans.shared_sql import FILLS, SIGNALS

_BANDS = """bands AS (
    SELECT * FROM asset_bands WHERE lower_price <= upper_price
    QUALIFY band_id = max(band_id) OVER (PARTITION BY asset_type, asset_code, computed_at))"""

_BANDED_BARS = f"""{_BANDS},
banded AS (
    SELECT b.asset_type, b.asset_code, market_time, close_price, lower_price, upper_price,
        CASE WHEN band_id IS NULL THEN 'none' WHEN close_price < lower_price THEN 'below'
            WHEN close_price > upper_price THEN 'above' ELSE 'inside' END AS direction
    FROM bronze_bars b ASOF LEFT JOIN bands d
        ON b.asset_type = d.asset_type AND b.asset_code = d.asset_code AND market_time >= computed_at)"""


def _build_state_sql(as_of: str) -> str:
    return f"""{FILLS}, {_BANDS},
closes AS (
    SELECT asset_type, asset_code, first(close_price ORDER BY market_time DESC, close_price DESC) AS close_price
    FROM ohlcv_history WHERE market_time <= {as_of} AND close_price > 0 AND NOT isnan(close_price) GROUP BY 1, 2),
bounds AS (
    SELECT asset_type, asset_code, arg_max(lower_price, computed_at) AS lower_price,
        arg_max(upper_price, computed_at) AS upper_price
    FROM bands WHERE computed_at <= {as_of} GROUP BY 1, 2),
holdings AS (
    SELECT account_id, asset_type, asset_code, CAST(sum(signed) AS BIGINT) AS holding
    FROM fills WHERE event_time <= {as_of} GROUP BY 1, 2, 3)"""


_SLOT = "TIMESTAMP '2026-06-19 14:00:00'"

BAND_SIGNAL_RUN_SQL = f"""
WITH {_build_state_sql(_SLOT)},
state AS (SELECT *, {_SLOT} AS signal_time FROM closes JOIN bounds USING (asset_type, asset_code))
SELECT asset_type, asset_code, 'SELL' AS side, account_id, holding AS quantity, signal_time,
    close_price, lower_price, upper_price
FROM state JOIN holdings USING (asset_type, asset_code) WHERE close_price > upper_price AND holding > 0
UNION ALL
SELECT asset_type, asset_code, 'BUY', NULL, NULL, signal_time, close_price, lower_price, upper_price
FROM state WHERE close_price < lower_price"""

HOLDING_BAND_BREACHES_SQL = f"""
WITH {_build_state_sql("TIMESTAMP 'infinity'")}
SELECT account_id, asset_type, asset_code, holding, close_price, holding * close_price AS market_value,
    lower_price, upper_price,
    CASE WHEN close_price IS NULL OR lower_price IS NULL THEN 'unknown' WHEN close_price < lower_price THEN 'below'
        WHEN close_price > upper_price THEN 'above' ELSE 'inside' END AS status
FROM holdings LEFT JOIN closes USING (asset_type, asset_code) LEFT JOIN bounds USING (asset_type, asset_code)
WHERE holding != 0"""

SIGNAL_FILL_UPDATE_SQL = f"""
WITH {SIGNALS},
traded AS (
    SELECT signal_id, sum(quantity) AS units, sum(quantity * price) / sum(quantity) AS average_price,
        max(event_time) AS last_fill_time
    FROM (SELECT DISTINCT * FROM signal_events WHERE event_kind = 'fill' AND quantity > 0 AND price > 0) GROUP BY 1)
SELECT signal_id, account_id, asset_type, asset_code, side, quantity, event_time AS signal_time,
    CAST(coalesce(units, 0) AS BIGINT) AS filled_quantity, average_price, last_fill_time,
    CASE WHEN quantity > 0 AND units >= quantity THEN 'filled'
        WHEN signal_id IN (SELECT signal_id FROM signal_events WHERE event_kind = 'reject') THEN 'rejected'
        WHEN signal_id IN (SELECT signal_id FROM signal_events WHERE event_kind = 'cancel') THEN 'cancelled'
        WHEN units > 0 THEN 'partial' ELSE 'open' END AS status
FROM signals LEFT JOIN traded USING (signal_id)"""

BAND_HIT_RATES_SQL = f"""
WITH {_BANDED_BARS}
SELECT asset_type, asset_code, CAST(market_time AS DATE) AS market_date, count(*) AS bars,
    count(*) FILTER (direction = 'none') AS unbanded, count(*) FILTER (direction = 'below') AS below,
    count(*) FILTER (direction = 'above') AS above, count(*) FILTER (direction = 'inside') AS inside,
    inside / nullif(bars - unbanded, 0) AS hit_rate, avg(upper_price - lower_price) AS mean_width
FROM banded GROUP BY 1, 2, 3"""

BAND_STRATEGY_BACKTEST_SQL = f"""
WITH RECURSIVE {_BANDED_BARS},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY asset_type, asset_code ORDER BY market_time) AS n
    FROM banded WHERE close_price > 0 AND NOT isnan(close_price)),
walk AS (
    SELECT *, false AS holding, CAST(NULL AS BIGINT) AS trade FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.*, CASE WHEN w.holding THEN w.direction != 'above' ELSE w.direction = 'below' END,
        CASE WHEN w.holding THEN w.trade WHEN w.direction = 'below' THEN b.n END
    FROM walk w JOIN numbered b ON b.asset_type = w.asset_type AND b.asset_code = w.asset_code AND b.n = w.n + 1)
SELECT asset_type, asset_code, min(market_time) AS entry_time, arg_min(close_price, n) AS entry_price,
    max(market_time) AS exit_time, arg_max(close_price, n) AS exit_price, arg_max(holding, n) AS is_open,
    (exit_price - entry_price) / entry_price AS trade_return, max(n) - trade AS bars_held,
    min(close_price) AS worst_close
FROM walk WHERE trade IS NOT NULL GROUP BY asset_type, asset_code, trade"""

ORDERABLE_CASH_AUDIT_SQL = f"""
WITH {SIGNALS}, {FILLS},
buys AS (SELECT * FROM signals WHERE side = 'BUY' AND quantity > 0 AND price > 0),
remainders AS (
    SELECT o.signal_id, e.price * greatest(0, e.quantity - (
        SELECT coalesce(sum(quantity), 0) FROM fills
        WHERE signal_id = e.signal_id AND event_time < o.event_time)) AS due
    FROM buys o JOIN buys e ON e.account_id = o.account_id AND e.event_time < o.event_time
    WHERE NOT EXISTS (
        FROM signal_events
        WHERE signal_id = e.signal_id AND event_kind IN ('cancel', 'reject') AND event_time < o.event_time))
SELECT *, cash - reserved AS orderable, order_value <= orderable AS covered FROM (
    SELECT signal_id, account_id, event_time AS signal_time, quantity * price AS order_value,
        (SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM account_balances)
            WHERE account_id = o.account_id AND booked_at < o.event_time)
        - (SELECT coalesce(sum(signed * price), 0) FROM fills
            WHERE account_id = o.account_id AND event_time < o.event_time) AS cash,
        (SELECT coalesce(sum(due), 0) FROM remainders WHERE signal_id = o.signal_id) AS reserved
    FROM buys o)"""

BAND_BREACH_EPISODES_SQL = f"""
WITH {_BANDED_BARS},
runs AS (
    SELECT *, lead(market_time) OVER asset AS next_time, row_number() OVER asset
        - row_number() OVER (PARTITION BY asset_type, asset_code, direction ORDER BY market_time) AS run
    FROM banded WINDOW asset AS (PARTITION BY asset_type, asset_code ORDER BY market_time))
SELECT asset_type, asset_code, min(market_time) AS started_at, direction, max(market_time) AS last_at, count(*) AS bars,
    max(CASE direction WHEN 'below' THEN lower_price - close_price ELSE close_price - upper_price END) AS max_distance,
    last(next_time ORDER BY market_time) AS ended_at
FROM runs WHERE direction IN ('below', 'above') GROUP BY asset_type, asset_code, direction, run"""

FILLS_ASOF_PRICE_SQL = f"""
WITH {FILLS}, {_BANDS}
SELECT event_id, f.asset_type, f.asset_code, event_time, price,
    CASE WHEN market_time >= event_time - INTERVAL 30 MINUTE THEN market_time END AS bar_time,
    CASE WHEN bar_time IS NOT NULL THEN close_price END AS bar_close, band_id,
    CASE WHEN price < lower_price THEN 'below' WHEN price > upper_price THEN 'above'
        WHEN band_id IS NOT NULL THEN 'inside' END AS band_position
FROM fills f
ASOF LEFT JOIN bronze_bars b
    ON f.asset_type = b.asset_type AND f.asset_code = b.asset_code AND event_time >= market_time
ASOF LEFT JOIN bands d ON f.asset_type = d.asset_type AND f.asset_code = d.asset_code AND event_time >= computed_at"""

SIGNAL_FORWARD_RETURNS_SQL = f"""
WITH {SIGNALS}
SELECT signal_id, horizon_minutes, side,
    arg_max(close_price, market_time) FILTER (market_time <= event_time) AS entry_close,
    arg_max(close_price, market_time) FILTER (market_time > event_time) AS exit_close,
    (exit_close - entry_close) / entry_close * CASE side WHEN 'BUY' THEN 1 ELSE -1 END AS forward_return
FROM (SELECT *, unnest([5, 30, 60]) AS horizon_minutes FROM signals WHERE side IN ('BUY', 'SELL'))
JOIN bronze_bars USING (asset_type, asset_code)
WHERE close_price > 0 AND CAST(market_time AS DATE) = CAST(event_time AS DATE)
    AND market_time <= event_time + to_minutes(horizon_minutes)
GROUP BY 1, 2, 3 HAVING entry_close IS NOT NULL"""

REALIZED_PROFIT_FIFO_SQL = f"""
WITH {FILLS},
lots AS (
    SELECT *, sum(quantity) OVER (
        PARTITION BY account_id, asset_type, asset_code, side ORDER BY event_time, event_id) AS through
    FROM fills),
matches AS (
    SELECT b, s, least(b.through, s.through) - greatest(b.through - b.quantity, s.through - s.quantity) AS units
    FROM lots b JOIN lots s USING (account_id, asset_type, asset_code) WHERE b.side = 'BUY' AND s.side = 'SELL')
SELECT b.event_id AS buy_event_id, s.event_id AS sell_event_id, b.account_id, b.asset_type, b.asset_code,
    CAST(units AS BIGINT) AS quantity, units * (s.price - b.price) AS profit,
    CASE WHEN (b.event_time, b.event_id) < (s.event_time, s.event_id) THEN 'long' ELSE 'short' END AS direction,
    abs(date_sub('second', b.event_time, s.event_time)) AS held_seconds
FROM matches WHERE units > 0"""

AVERAGE_COST_POSITIONS_SQL = f"""
WITH RECURSIVE {FILLS},
steps AS (
    SELECT *,
        lag(event_id) OVER (PARTITION BY account_id, asset_type, asset_code ORDER BY event_time, event_id) AS prior
    FROM fills),
states AS (
    SELECT event_id, account_id, asset_type, asset_code, signed AS holding, price AS average_cost
    FROM steps WHERE prior IS NULL
    UNION ALL
    SELECT f.event_id, f.account_id, f.asset_type, f.asset_code, holding + signed,
        CASE WHEN holding + signed = 0 THEN NULL
            WHEN sign(holding) != sign(holding + signed) THEN price
            WHEN sign(holding) = sign(signed)
                THEN (abs(holding) * average_cost + quantity * price) / abs(holding + signed)
            ELSE average_cost END
    FROM states s JOIN steps f ON f.prior = s.event_id)
SELECT * FROM states"""

ACCOUNT_EQUITY_CURVE_SQL = f"""
WITH {FILLS},
held AS (
    SELECT account_id, asset_type, asset_code, market_date, CAST(market_date + 1 AS TIMESTAMP) AS day_end,
        sum(-signed * price) AS cash, sum(signed) AS holding, last(price ORDER BY event_time, event_id) AS own_price
    FROM fills JOIN (SELECT * FROM exchange_sessions WHERE market_date <= (SELECT max(event_time) FROM fills))
        ON market_date >= CAST(event_time AS DATE)
    GROUP BY 1, 2, 3, 4),
valued AS (
    SELECT account_id, market_date, sum(cash) AS cash, sum(holding * coalesce(close_price, own_price)) AS holdings_value
    FROM held h ASOF LEFT JOIN bronze_bars b
        ON h.asset_type = b.asset_type AND h.asset_code = b.asset_code AND day_end > market_time
    GROUP BY 1, 2)
SELECT *, cash + holdings_value AS profit,
    greatest(0, max(profit) OVER (PARTITION BY account_id ORDER BY market_date)) - profit AS drawdown
FROM valued"""
