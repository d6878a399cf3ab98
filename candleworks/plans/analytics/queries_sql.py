"""DuckDB reference SQL for the exact lake statistics."""

from candleworks.plans.shared_sql import GROUP_MEMBERS, RETURNS

_DAILY_RATIOS = """ratios AS (
    SELECT asset_type, asset_code, CAST(market_time AS DATE) AS market_date,
        arg_max(close_price, market_time) AS day_close,
        lag(day_close) OVER (PARTITION BY asset_type, asset_code ORDER BY market_date) AS previous_close,
        day_close / previous_close AS price_ratio
    FROM bronze_bars WHERE close_price > 0 GROUP BY 1, 2, 3 QUALIFY previous_close IS NOT NULL)"""


def _correlation_ctes(entity_kinds: str) -> str:
    return f"""{GROUP_MEMBERS}, {RETURNS},
neighbours AS (
    SELECT DISTINCT a.asset_code AS code_a, b.asset_code AS code_b
    FROM members a JOIN members b USING (entity_kind, entity_id)
    WHERE entity_kind IN ({entity_kinds}) AND a.asset_code < b.asset_code),
correlations AS (
    SELECT code_a, code_b, count(*) AS shared_returns, corr(a.r, b.r) AS correlation
    FROM neighbours JOIN returns a ON a.asset_code = code_a
    JOIN returns b ON b.asset_code = code_b AND b.market_time = a.market_time
    WHERE a.asset_type = 'STOCK' AND b.asset_type = 'STOCK'
    GROUP BY 1, 2 HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))"""


ROLLING_BANDS_SQL = """
SELECT asset_type, asset_code, market_time, close_price, list_avg(closes) AS middle_price,
    middle_price - 2 * list_stddev_pop(closes) AS lower_price, middle_price + 2 * list_stddev_pop(closes) AS upper_price
FROM (
    SELECT *, list(close_price) OVER (
        PARTITION BY asset_type, asset_code ORDER BY market_time ROWS 19 PRECEDING) AS closes
    FROM bronze_bars WHERE close_price > 0)
WHERE len(closes) = 20"""

EWMA_BANDS_SQL = """
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY asset_type, asset_code ORDER BY market_time) AS bar_number
    FROM bronze_bars WHERE close_price > 0),
states AS (
    SELECT asset_type, asset_code, market_time, bar_number, close_price AS m, CAST(0 AS DOUBLE) AS v
    FROM numbered WHERE bar_number = 1
    UNION ALL
    SELECT b.asset_type, b.asset_code, b.market_time, b.bar_number,
        m + 0.1 * (close_price - m), 0.9 * (v + 0.1 * (close_price - m) * (close_price - m))
    FROM states s JOIN numbered b
        ON b.asset_type = s.asset_type AND b.asset_code = s.asset_code AND b.bar_number = s.bar_number + 1)
SELECT asset_type, asset_code, market_time, bar_number,
    m AS middle_price, m - 2 * sqrt(v) AS lower_price, m + 2 * sqrt(v) AS upper_price
FROM states"""

CLIPPED_RETURN_BANDS_SQL = f"""
WITH RECURSIVE {RETURNS},
passes AS (
    SELECT asset_type, asset_code, count(*) AS n_returns, list(r) AS remaining, 0 AS rounds
    FROM returns GROUP BY 1, 2 HAVING count(*) >= 30
    UNION ALL
    SELECT asset_type, asset_code, n_returns, [r FOR r IN remaining IF abs(r - mean) <= reach], rounds + 1
    FROM (SELECT *, list_avg(remaining) AS mean, 3 * (1 + 1e-12) * list_stddev_pop(remaining) AS reach FROM passes)
    WHERE list_min(remaining) < list_max(remaining)
        AND greatest(list_max(remaining) - mean, mean - list_min(remaining)) > reach)
SELECT asset_type, asset_code, n_returns, len(remaining) AS kept, rounds,
    exp(list_avg(remaining) - 3 * list_stddev_pop(remaining)) AS lower_ratio,
    exp(list_avg(remaining) + 3 * list_stddev_pop(remaining)) AS upper_ratio
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY asset_type, asset_code)"""

MARKET_BETA_FIT_SQL = f"""
WITH {RETURNS}
SELECT asset_type, asset_code, count(*) AS n_returns, regr_intercept(r, rest) AS alpha, regr_slope(r, rest) AS beta,
    pow(corr(r, rest), 2) AS r_squared
FROM (
    SELECT *, avg(r) OVER (
        PARTITION BY market_time ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS rest
    FROM returns)
WHERE rest IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 30 AND min(r) < max(r) AND min(rest) < max(rest)"""

DAILY_TOP_MOVERS_SQL = f"""
WITH {_DAILY_RATIOS}
SELECT market_date, asset_type, CASE WHEN price_ratio > 1 THEN 'up' ELSE 'down' END AS direction,
    CAST(row_number() OVER (PARTITION BY market_date, asset_type, direction
        ORDER BY sign(1 - price_ratio) * price_ratio, asset_code) AS INT) AS mover_rank,
    asset_code, day_close, previous_close, price_ratio
FROM ratios WHERE price_ratio != 1 QUALIFY mover_rank <= 10"""

GROUP_DAILY_RETURNS_SQL = f"""
WITH {GROUP_MEMBERS}, {_DAILY_RATIOS}
SELECT entity_kind, entity_id, market_date, count(*) AS assets, count(*) FILTER (price_ratio > 1) AS advancers,
    count(*) FILTER (price_ratio < 1) AS decliners, avg(price_ratio) AS mean_ratio,
    100 * product(mean_ratio) OVER (PARTITION BY entity_kind, entity_id ORDER BY market_date) AS level
FROM members JOIN ratios USING (asset_code) GROUP BY 1, 2, 3"""

SECTOR_PAIR_CORRELATION_SQL = f"""
WITH {_correlation_ctes("'sector'")}
SELECT * FROM correlations"""

COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {_correlation_ctes("'sector', 'theme'")},
links AS MATERIALIZED (
    SELECT unnest([code_a, code_b]) AS one, unnest([code_b, code_a]) AS other
    FROM correlations WHERE correlation >= 0.5),
reached AS (
    SELECT asset_code, asset_code AS peer FROM bronze_bars WHERE asset_type = 'STOCK'
    UNION
    SELECT asset_code, other FROM reached JOIN links ON one = peer)
SELECT asset_code, min(peer) AS cluster_code, count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE one = asset_code) AS links
FROM reached GROUP BY 1"""
