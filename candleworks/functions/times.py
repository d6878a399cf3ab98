"""Wall-clock arithmetic on timestamps without a zone.

`date_trunc` and `unix_timestamp` pass through the session's time zone, which shifts times near its daylight-saving
changes. These functions count from a fixed midnight instead, so no session setting affects them.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions import ColumnOrName, as_column
from candleworks.functions.text import WHITESPACE_PATTERN
from candleworks.market import BAR_MINUTES, MARKET_ZONE

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_OFFSET = rf"(?:Z|[+-]{_HOUR_MINUTE})\z"
_ISO_TIME = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:{_OFFSET})?)?\z"


def wall_clock(moment: datetime) -> Column:
    """A literal timestamp without a zone."""
    if moment.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {moment.isoformat()}")
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def to_naive_utc(moment: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal in UTC. A naive datetime is assumed to be in UTC already."""
    return wall_clock(
        moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment
    )


def minutes(count: int | ColumnOrName) -> Column:
    """Build an interval of `count` minutes."""
    if isinstance(count, int):
        return F.expr(f"INTERVAL {count} MINUTES")
    return as_column(count).cast("interval minute")


def _since_origin(time: ColumnOrName) -> Column:
    return as_column(time) - F.expr(_ORIGIN)


def to_period_index(time: ColumnOrName, period_minutes: int = 1) -> Column:
    """Return the index of the period containing `time`. Periods that evenly divide a day align with midnight."""
    return F.call_function("div", _since_origin(time), minutes(period_minutes))


def from_minute_index(minute_index: ColumnOrName) -> Column:
    """Convert a minute index from `to_period_index` to the start time of that minute."""
    return F.expr(_ORIGIN) + minutes(minute_index)


def to_microseconds(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the origin, for use in window frame bounds."""
    return F.call_function(
        "div", _since_origin(time), F.expr("INTERVAL '0.000001' SECOND")
    )


def as_instant(time: ColumnOrName) -> Column:
    """The instant at which a clock in UTC shows this time, for watermarks, which refuse times without a zone."""
    return F.timestamp_micros(
        to_microseconds(time) - to_microseconds(wall_clock(datetime(1970, 1, 1)))
    )


def floor_time(time: ColumnOrName, period_minutes: int = 1) -> Column:
    """Round down to a multiple of `period_minutes`."""
    return from_minute_index(to_period_index(time, period_minutes) * period_minutes)


def ceil_time(time: ColumnOrName, period_minutes: int) -> Column:
    """Round up to a multiple of `period_minutes`, leaving exact multiples unchanged."""
    return floor_time(
        as_column(time) + F.expr(f"INTERVAL '{period_minutes * 60 - 1}.999999' SECOND"),
        period_minutes,
    )


def bar_label(time: ColumnOrName) -> Column:
    """Return the label of the bar containing `time`. Bars are labeled by their last minute: 09:05:59 gives 09:05."""
    return floor_time(as_column(time) + minutes(BAR_MINUTES - 1), BAR_MINUTES)


def minute_of_day(time: ColumnOrName) -> Column:
    return F.hour(time) * 60 + F.minute(time)


def at_minute(day: ColumnOrName, minute: int | ColumnOrName) -> Column:
    """Return the timestamp `minute` minutes after midnight on `day`."""
    return as_column(day).cast("timestamp_ntz") + minutes(minute)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (
        F.call_function(
            "div",
            as_column(end) - as_column(start),
            F.expr("INTERVAL '0.000001' SECOND"),
        )
        / 1e6
    )


def utc_to_market(time: ColumnOrName, zone: str = MARKET_ZONE) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), time)


def run_slot(
    logical_time: ColumnOrName, step: int = BAR_MINUTES, zone: str = MARKET_ZONE
) -> Column:
    """Return the market minute a scheduled run collects: the end of the interval starting at its logical time."""
    return floor_time(utc_to_market(logical_time, zone) + minutes(step))


def extract_compact_time_digits(text: ColumnOrName) -> Column:
    """Extract a broker timestamp's leading 14 digits, after any whitespace. Return an empty string on no match."""
    return F.regexp_extract(text, rf"\A{WHITESPACE_PATTERN}(\d{{14}})", 1)


def parse_compact_time(digits: ColumnOrName) -> Column:
    """Parse 14 digits as yyyyMMddHHmmss, returning null for an invalid timestamp."""
    field_positions = [(1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2)]
    year, *other_fields, second = (
        F.substring(digits, start, length).cast("int")
        for start, length in field_positions
    )
    is_valid = (year > 0) & (second < 60)
    return F.when(
        F.length(digits) == 14,
        F.when(is_valid, F.try_make_timestamp_ntz(year, *other_fields, second)),
    )


def iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO date or timestamp as market time, converting from any UTC offset. Return null if invalid."""
    text = as_column(text)
    local_time = F.regexp_replace(text, _OFFSET, "").try_cast("timestamp_ntz")
    offset = F.replace(
        F.regexp_substr(text, F.lit(_OFFSET)), F.lit("Z"), F.lit("+00:00")
    )
    market_time = utc_to_market(local_time - offset.cast("interval hour to minute"))
    return F.when(text.rlike(_ISO_TIME), F.coalesce(market_time, local_time))


def leading_date(value: ColumnOrName) -> Column:
    """Extract the date from a date, a timestamp or a string starting with an ISO date. Otherwise return null."""
    return F.regexp_substr(
        as_column(value).cast("string"), F.lit(r"\A\d{4}-\d\d-\d\d")
    ).try_cast("date")
