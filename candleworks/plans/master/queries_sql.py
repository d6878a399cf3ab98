"""DuckDB SQL equivalents of the asset master jobs."""

from candleworks.plans.shared_sql import RESPONSES, strip_whitespace

_LISTS = f"""{RESPONSES},
pages AS (SELECT * FROM responses WHERE endpoint = 'asset_list' AND status = 'ok'),
lists AS (
    SELECT slot,
        {strip_whitespace("coalesce(nullif(entry ->> 'code', ''), entry ->> 'stk_cd')")} AS asset_code,
        {strip_whitespace("coalesce(nullif(entry ->> 'name', ''), entry ->> 'stk_nm')")} AS asset_name,
        CASE WHEN contains(upper(entry ->> 'marketName'), 'ETF') THEN 'ETF'
            WHEN upper(entry ->> 'kind') = 'B' THEN 'BOND' ELSE 'STOCK' END AS asset_type
    FROM (SELECT slot, response_id, unnest(items) AS entry, unnest(range(len(items))) AS place FROM pages)
    WHERE asset_code != '' AND asset_name != ''
    QUALIFY row_number() OVER (PARTITION BY slot, asset_code ORDER BY response_id, place) = 1),
newest AS (SELECT * FROM lists WHERE slot = (SELECT max(slot) FROM pages))"""

_UNIVERSE = f"""universe AS (
    SELECT {strip_whitespace("asset_code")} AS asset_code, count(*) AS entries FROM target_universe GROUP BY 1)"""

ASSET_MASTER_REFRESH_SQL = f"""
WITH {_LISTS}, {_UNIVERSE}
SELECT asset_type, asset_code, asset_name, 1 AS is_tradable, CAST(entries IS NOT NULL AS INT) AS is_target,
    slot AS created_at, slot AS updated_at
FROM newest LEFT JOIN universe USING (asset_code)"""

ASSET_MASTER_CHANGES_SQL = f"""
WITH {_LISTS},
stored AS (
    SELECT {strip_whitespace("asset_code")} AS code, {strip_whitespace("asset_name")} AS old_name,
        coalesce(nullif({strip_whitespace("asset_type")}, ''), 'STOCK') AS old_type
    FROM asset_master WHERE code != '' QUALIFY row_number() OVER (PARTITION BY code ORDER BY asset_code) = 1)
SELECT coalesce(code, asset_code) AS asset_code,
    CASE WHEN code IS NULL THEN 'listed' WHEN slot IS NULL THEN 'delisted'
        WHEN old_type != asset_type THEN 'retyped' WHEN old_name != asset_name THEN 'renamed' END AS change,
    old_type, asset_type AS new_type, old_name, asset_name AS new_name
FROM stored FULL JOIN newest ON code = asset_code
WHERE change IS NOT NULL"""

ASSET_MASTER_HISTORY_SQL = f"""
WITH {_LISTS},
absences AS (
    SELECT asset_code, asset_type, asset_name, unnest((SELECT list(DISTINCT slot) FROM pages)) AS absent_at FROM lists
    EXCEPT SELECT asset_code, asset_type, asset_name, slot FROM lists),
ended AS (
    SELECT asset_code, asset_type, asset_name, slot, min(absent_at) FILTER (absent_at > slot) AS valid_to
    FROM lists LEFT JOIN absences USING (asset_code, asset_type, asset_name) GROUP BY 1, 2, 3, 4)
SELECT asset_code, min(slot) AS valid_from, valid_to, asset_type, asset_name FROM ended GROUP BY 1, 3, 4, 5"""

UNIVERSE_COVERAGE_SQL = f"""
WITH {_UNIVERSE},
stored AS (
    SELECT {strip_whitespace("asset_code")} AS asset_code, min(asset_name) AS asset_name, max(is_target) AS flagged,
        max(is_tradable) AS tradable, max(is_target * is_tradable) AS collected
    FROM asset_master GROUP BY 1)
SELECT asset_code, coalesce(entries, 0) AS universe_entries,
    CASE WHEN entries IS NULL THEN 'dropped_from_universe' WHEN flagged IS NULL THEN 'not_listed'
        WHEN collected = 1 THEN 'collected' WHEN tradable = 0 THEN 'not_tradable' ELSE 'not_flagged' END AS status,
    asset_name
FROM universe FULL JOIN stored USING (asset_code)
WHERE asset_code != '' AND (entries > 0 OR flagged = 1)"""
