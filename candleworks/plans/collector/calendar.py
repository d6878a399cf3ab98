"""The trading calendar: one row per date, including non-trading days."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.times import at_minute, minutes, wall_clock
from candleworks.market import DAY_LABELS
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import SESSIONS


def year_range(
    today: date, years_back: int = 1, years_forward: int = 2
) -> tuple[date, date]:
    """Return the start and end dates of a range of full calendar years around `today`."""
    if years_back < 0 or years_forward < 0:
        raise ValueError(
            f"years must not be negative; got {years_back} back and {years_forward} forward"
        )
    return date(today.year - years_back, 1, 1), date(today.year + years_forward, 12, 31)


def build_calendar(
    sessions: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Build one row per date in the given range, which defaults to the date range of `sessions`.

    Dates without a session are marked as closed and have a null open time.
    """
    if first_day and last_day and last_day < first_day:
        raise ValueError(
            f"the calendar would end on {last_day}, before its start on {first_day}"
        )
    start = F.coalesce(F.lit(first_day), F.min("market_date"))
    end = F.coalesce(F.lit(last_day), F.max("market_date"))
    dates = sessions.agg(F.when(start <= end, F.sequence(start, end)).alias("days"))
    return (
        dates.selectExpr("explode(days) AS market_date")
        .join(sessions, "market_date", "left")
        .selectExpr(
            "market_date",
            "int(open_time IS NOT NULL) AS is_market_open",
            "open_time AS market_open_time",
        )
    )


def regular_labels() -> Column:
    """Return the bar labels of a regular trading day as an array of minutes after midnight."""
    return F.expr(f"array({', '.join(map(str, DAY_LABELS))})")


def expected_labels() -> Column:
    """Return the regular bar labels at or after each session row's `open_time`."""
    open_offset = F.expr("CAST(open_time AS INTERVAL HOUR TO SECOND)")
    return F.filter(regular_labels(), lambda label: minutes(label) >= open_offset)


def session_labels(sessions: DataFrame) -> DataFrame:
    """Return one row per expected bar of each session, numbered within the day."""
    labels = sessions.select(
        "market_date", F.posexplode(expected_labels()).alias("label_number", "minute")
    )
    return labels.select(
        "market_date",
        at_minute("market_date", "minute").alias("market_time"),
        "label_number",
    )


def filter_sessions_to_range(
    sessions: DataFrame, df: DataFrame, date_col: Column
) -> DataFrame:
    """Filter sessions to the inclusive range between the minimum and maximum `date_col` in `df`."""
    span = df.agg(
        F.struct(F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day"))
    ).scalar()
    return (
        sessions.withColumn("span", span)
        .filter("market_date BETWEEN span.first_day AND span.last_day")
        .drop("span")
    )


def load_calendar(
    spark: SparkSession,
    *,
    sessions: str,
    calendar: str,
    run_time: datetime,
    years_back: int = 1,
    years_forward: int = 2,
) -> dict:
    """Overwrite the calendar table with the full calendar years around the run date."""
    first_day, last_day = year_range(run_time.date(), years_back, years_forward)
    calendar_df = build_calendar(SESSIONS.read(spark, sessions), first_day, last_day)
    table = StoredTable(spark, calendar)
    table.replace(
        calendar_df.withColumns(
            dict.fromkeys(["created_at", "updated_at"], wall_clock(run_time))
        )
    )
    counts = table.read().selectExpr(
        "count(*) AS rows",
        "count_if(is_market_open = 1) AS open_days",
        "count_if(is_market_open = 0) AS closed_days",
    )
    return {"first_day": first_day, "last_day": last_day, **counts.first().asDict()}
