-- The bars of one asset type and date range with the greatest value in one column, ranked from 1.
-- Each task keeps only its own best rows, so the ranking never sees more than the limit.
SELECT
    row_number() OVER (ORDER BY IDENTIFIER(:ranked_by) DESC, market_time DESC, asset_code) AS list_rank,
    asset_code,
    market_time,
    close_price,
    volume
FROM (
    SELECT *
    FROM {bars}
    WHERE asset_type = :asset_type
        AND partition_date BETWEEN :first_day AND :last_day
        AND IDENTIFIER(:ranked_by) IS NOT NULL
    ORDER BY IDENTIFIER(:ranked_by) DESC, market_time DESC, asset_code
    LIMIT :row_limit
)
