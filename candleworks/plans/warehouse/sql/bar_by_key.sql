-- The bar with one full key. The lake holds no key twice.
SELECT *
FROM {bars}
WHERE asset_type = :asset_type
    AND asset_code = :asset_code
    AND market_time = CAST(:market_time AS timestamp_ntz)
