"""Market hours and column names shared by all jobs."""

ASSET_KEY = ["asset_type", "asset_code"]
BAR_KEY = [*ASSET_KEY, "market_time"]
POSITION_KEY = ["account_id", *ASSET_KEY]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
OHLCV = [*PRICE_COLUMNS, "volume"]

# Predicate for bars with a valid close price. Spark orders NaN above every number, so it needs an explicit check.
HAS_PRICE = "close_price > 0 AND NOT isnan(close_price)"

# Every timestamp is wall-clock time in this zone, except the scheduler's logical time, which is UTC.
MARKET_ZONE = "+09:00"

# Trading hours in minutes after midnight. Nothing trades between the last continuous minute and the closing print.
MARKET_OPEN = 9 * 60
LAST_CONTINUOUS_MINUTE = 15 * 60 + 20
CLOSING_PRINT_MINUTE = 15 * 60 + 30

# Each collector run rebuilds its latest seven bars, so a bar can still be corrected for half an hour.
BAR_MINUTES = 5
BARS_PER_RUN = 7
HORIZON_MINUTES = (BARS_PER_RUN - 1) * BAR_MINUTES

# The bar labels of a regular trading day, in minutes after midnight.
DAY_LABELS = [
    *range(MARKET_OPEN, LAST_CONTINUOUS_MINUTE + 1, BAR_MINUTES),
    CLOSING_PRINT_MINUTE,
]
