"""Generate signals from band breaches and update the signal table from broker execution reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.times import wall_clock
from candleworks.market import ASSET_KEY, POSITION_KEY
from candleworks.operators.keyed import (
    delete_by_key,
    join_lookup,
    update_by_key,
    filter_by_ids,
)
from candleworks.plans.trading.bands import build_market_state
from candleworks.plans.trading.events import (
    IS_SIGNAL,
    IS_TRADE,
    get_distinct_fills,
    deduplicate_signals,
    positions,
)
from candleworks.scratch import materialize
from candleworks.session import run_concurrently
from candleworks.sources.stored import StoredTable, collect_distinct_days
from candleworks.sources.tables import BANDS, EVENTS, HISTORY

_RESULT_AGGREGATES = {
    "filled_quantity": f"coalesce(sum(quantity) FILTER (WHERE {IS_TRADE}), 0)",
    "average_price": f"sum(quantity * price) FILTER (WHERE {IS_TRADE}) / sum(quantity) FILTER (WHERE {IS_TRADE})",
    "last_fill_time": f"max(event_time) FILTER (WHERE {IS_TRADE})",
    "rejected": "bool_or(event_kind = 'reject')",
    "cancelled": "bool_or(event_kind = 'cancel')",
}
_RESULT_DEFAULTS = {
    "filled_quantity": "0L",
    "average_price": "double(NULL)",
    "last_fill_time": "CAST(NULL AS timestamp_ntz)",
    "rejected": "false",
    "cancelled": "false",
}
_STATUS = """CASE
    WHEN quantity > 0 AND filled_quantity >= quantity THEN 'filled'
    WHEN rejected THEN 'rejected'
    WHEN cancelled THEN 'cancelled'
    WHEN filled_quantity > 0 THEN 'partial'
    ELSE 'open' END"""


def filter_as_of(df: DataFrame, time_col: str, slot: datetime) -> DataFrame:
    """Return the rows whose timestamp is at or before `slot`."""
    return df.filter(F.col(time_col) <= wall_clock(slot))


def generate_band_signals(
    market_state: DataFrame, holdings: DataFrame, slot: datetime
) -> DataFrame:
    """Generate a buy signal per asset below its band and a sell signal per long position in an asset above its band."""
    buys = market_state.filter("band_position = 'below'").withColumn(
        "side", F.lit("BUY")
    )
    sells = join_lookup(
        holdings.filter("holding > 0"),
        market_state.filter("band_position = 'above'"),
        ASSET_KEY,
        "inner",
    )
    return buys.unionByName(
        sells.withColumn("side", F.lit("SELL")), allowMissingColumns=True
    ).select(
        *ASSET_KEY,
        "side",
        "account_id",
        F.col("holding").alias("quantity"),
        wall_clock(slot).alias("signal_time"),
        "close_price",
        "lower_price",
        "upper_price",
    )


def raise_signals(
    spark: SparkSession,
    *,
    slot: datetime,
    history: str,
    bands: str,
    events: str,
    signals: str,
) -> DataFrame:
    """Append a slot's band signals to the signal table, skipping existing ones, and return the inserted rows."""
    market_state = build_market_state(
        filter_as_of(HISTORY.read(spark, history), "market_time", slot),
        filter_as_of(BANDS.read(spark, bands), "computed_at", slot),
    )
    holdings = positions(
        get_distinct_fills(filter_as_of(EVENTS.read(spark, events), "event_time", slot))
    )
    slot_signals = generate_band_signals(market_state, holdings, slot).withColumn(
        "signal_date", F.lit(slot.date())
    )
    signal_table = StoredTable(spark, signals, partition_by="signal_date")
    return signal_table.append_new(
        slot_signals, ["signal_time", *POSITION_KEY, "side"]
    ).drop("signal_date")


def initialize_signals(signal_events: DataFrame) -> DataFrame:
    """Convert signal events to signal table rows with an open status and default execution results."""
    return signal_events.selectExpr(
        "signal_id",
        *POSITION_KEY,
        "side",
        "quantity",
        "event_time AS signal_time",
        *(f"{expr} AS {name}" for name, expr in _RESULT_DEFAULTS.items()),
        "'open' AS status",
        "event_id",
        "date(event_time) AS signal_date",
    )


def with_results(signals: DataFrame, reports: DataFrame) -> DataFrame:
    """Update each signal's execution results and status. `reports` must contain all of its reports, deduplicated."""
    results = reports.groupBy("signal_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in _RESULT_AGGREGATES.items())
    )
    return update_by_key(signals, results, ["signal_id"]).withColumn(
        "status", F.expr(_STATUS)
    )


def open_ledger(spark: SparkSession, book: str) -> StoredTable:
    """Open a signal book's ledger, the table of all distinct events recorded so far."""
    return StoredTable(spark, f"{book}/events", partition_by="event_date")


def find_new_events(events: DataFrame, ledger: StoredTable) -> DataFrame:
    """Return distinct events not yet in the ledger, with `event_date` added. Reads only the matching date partitions."""
    dated_events = events.withColumn("event_date", F.to_date("event_time"))
    if ledger.folders:
        dated_events = dated_events.join(
            ledger.read_days_of(dated_events), "event_id", "left_anti"
        )
    return materialize(dated_events.distinct())


def record_events(events: DataFrame, book: str) -> None:
    """Record events in a signal book, a directory containing the `events`, `signals` and `unmatched` tables.

    Events may be duplicated or arrive out of order. Only signals referenced by a new event are recomputed, using their
    full event history. An execution report stays in `unmatched` until its signal arrives.
    """
    spark = events.sparkSession
    ledger = open_ledger(spark, book)
    signal_table = StoredTable(spark, f"{book}/signals", partition_by="signal_date")
    unmatched_table = StoredTable(spark, f"{book}/unmatched")

    new_events = related_events = find_new_events(events, ledger)
    if ledger.exists:
        related_events = materialize(
            filter_by_ids(ledger.read(), new_events, "signal_id")
        ).unionByName(new_events)
    signals = initialize_signals(deduplicate_signals(related_events))
    reports = related_events.filter(f"NOT {IS_SIGNAL}")
    existing_days = (
        collect_distinct_days(
            filter_by_ids(signal_table.read(), new_events, "signal_id"), "signal_date"
        )
        if signal_table.exists
        else []
    )
    unmatched_reports = join_lookup(
        reports, signals.select("signal_id"), ["signal_id"], "left_anti"
    )
    if unmatched_table.exists:
        unmatched_reports = unmatched_reports.unionByName(
            delete_by_key(unmatched_table.read(), new_events, ["signal_id"])
        )
    run_concurrently(
        spark,
        lambda: signal_table.upsert(
            with_results(signals, reports), ["signal_id"], moved_from=existing_days
        ),
        lambda: unmatched_table.replace(unmatched_reports),
    )
    # Write the ledger last so that a retry after an interrupted run reprocesses the same events.
    ledger.append(new_events)


def update_signals(spark: SparkSession, *, events: str, book: str) -> None:
    """Insert new signals into the signal book and update it with the broker's fills, cancels and rejects."""
    record_events(EVENTS.read(spark, events), book)
