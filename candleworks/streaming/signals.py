"""Streaming queries over signal and fill events. They tolerate unbounded lateness and at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleworks.market import BAR_MINUTES
from candleworks.operators.keyed import join_lookup, filter_by_ids
from candleworks.plans.trading.events import (
    IS_SIGNAL,
    IS_TRADE,
    get_distinct_fills,
    deduplicate_signals,
    positions,
)
from candleworks.session import run_concurrently
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import EVENTS
from candleworks.streaming.batches import deduplicate_across_batches, start_stream
from candleworks.streaming.journals import numbered

# Signals with adjacent IDs share a bucket, since they tend to be sent and filled together.
LEDGER_BUCKETS = 256
IDS_PER_RANGE = 2**16


def track_positions(
    spark: SparkSession,
    *,
    events: str,
    holdings: str,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Maintain a journal of each account's holdings and cash.

    A fill can be redelivered at any time, so deduplication state is stored in a table partitioned by date, not in
    executor memory.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(spark, holdings)
        if table.has_applied(batch_id):
            return
        state_table = StoredTable(
            spark, f"{checkpoint}/fills", partition_by="event_date"
        )
        fills = get_distinct_fills(batch_df).withColumn(
            "event_date", F.to_date("event_time")
        )
        position_deltas = positions(
            deduplicate_across_batches(state_table, fills, "event_id", batch_id, fills)
        )
        table.append_once(position_deltas, batch_id)

    return start_stream(EVENTS.stream(spark, events), process_batch, checkpoint, follow)


def classify_signal_outcomes(
    events: DataFrame, timeout_minutes: int = BAR_MINUTES
) -> DataFrame:
    """Classify each signal as 'completed', 'partial' or 'timed_out' by the quantity filled within the timeout."""
    valid_signals = deduplicate_signals(events).filter("quantity > 0")
    signals = valid_signals.selectExpr(
        "signal_id", "event_time AS signal_time", "quantity"
    )
    fills = (
        events.filter(IS_TRADE)
        .selectExpr("event_id", "signal_id", "event_time", "quantity AS traded")
        .distinct()
    )
    on_time_fills = join_lookup(fills, signals, ["signal_id"], "inner").filter(
        f"event_time BETWEEN signal_time AND signal_time + INTERVAL {timeout_minutes} MINUTES"
    )
    outcome_sql = "CASE WHEN timely_quantity >= quantity THEN 'completed' WHEN timely_quantity = 0 THEN 'timed_out' END"
    return (
        signals.unionByName(on_time_fills, allowMissingColumns=True)
        .groupBy("signal_id", "signal_time", "quantity")
        .agg(
            F.expr("coalesce(sum(traded), 0) AS timely_quantity"),
            F.expr("min(event_time) AS first_fill_time"),
        )
        .withColumn("outcome", F.expr(f"coalesce({outcome_sql}, 'partial')"))
    )


def watch_signal_timeouts(
    spark: SparkSession,
    *,
    events: str,
    outcomes: str,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Flag signals not fully filled within the five-minute cycle, even if signals and fills arrive out of order.

    Events are stored in a state table bucketed by signal ID. Each batch recomputes the outcomes of the signals it
    references from their full event history, and appends them to a journal.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table = StoredTable(spark, f"{checkpoint}/events", partition_by="bucket")
        all_events = batch_df = batch_df.withColumn(
            "bucket",
            F.expr(f"pmod(hash(signal_id div {IDS_PER_RANGE}), {LEDGER_BUCKETS})"),
        )
        if state_table.exists:
            (buckets,) = batch_df.agg(F.collect_set("bucket")).first()
            all_events = batch_df.unionByName(
                filter_by_ids(
                    state_table.read_folders(state_table.folders_of(buckets)),
                    batch_df,
                    "signal_id",
                )
            )
        # A null outcome is a tombstone: it retracts a signal whose earliest version turns out to have no positive quantity.
        outcome_updates = (
            batch_df.select("signal_id")
            .distinct()
            .join(classify_signal_outcomes(all_events), "signal_id", "left")
        )
        run_concurrently(
            spark,
            lambda: StoredTable(spark, outcomes).append_once(
                numbered(outcome_updates, batch_id), batch_id
            ),
            lambda: state_table.append_once(batch_df, batch_id),
        )

    signals_and_trades = EVENTS.stream(spark, events).filter(
        f"{IS_SIGNAL} OR ({IS_TRADE})"
    )
    projected_events = signals_and_trades.select(
        "event_id", "signal_id", "event_kind", "event_time", "quantity", "price"
    )
    return start_stream(projected_events, process_batch, checkpoint, follow)
