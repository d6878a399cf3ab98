"""Queries that replay a recorded input table through a stream in micro-batches and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candleworks.market import BAR_KEY, OHLCV
from candleworks.scratch import create_scratch_folder
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import BANDS, EVENTS, MASTER, QUOTES, RESPONSES
from candleworks.streaming import quotes, responses, signals
from candleworks.streaming.journals import JournalKind, read_journal
from candleworks.streaming.replay import replay


def _replay_stream(
    rows: DataFrame,
    arrival_col: str,
    start: Callable[[str, str, str], StreamingQuery],
    journal_kind: JournalKind | None = None,
) -> DataFrame:
    """Replay `rows` and return the output table's current rows. `start` takes the input, output and checkpoint paths."""
    work_dir = create_scratch_folder(rows.sparkSession, "stream")
    replay(
        rows,
        arrival_col,
        lambda input_path: start(
            input_path, f"{work_dir}/table", f"{work_dir}/checkpoint"
        ),
    )
    if journal_kind:
        return read_journal(
            rows.sparkSession, kind=journal_kind, table=f"{work_dir}/table"
        )
    table = StoredTable(rows.sparkSession, f"{work_dir}/table")
    return table.read().drop(table.partition_by) if table.partition_by else table.read()


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each asset."""

    def start_query(
        input_path: str, output_path: str, checkpoint: str
    ) -> StreamingQuery:
        return quotes.track_latest_prices(
            spark, quotes=input_path, prices=output_path, checkpoint=checkpoint
        )

    return _replay_stream(
        QUOTES.load(spark, data_dir), "received_at", start_query, "prices"
    )


def stream_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute bars built from quotes that arrived within the allowed lateness."""

    def start_query(
        input_path: str, output_path: str, checkpoint: str
    ) -> StreamingQuery:
        late_path = f"{output_path}_late"
        return quotes.maintain_quote_bars(
            spark,
            quotes=input_path,
            bars=output_path,
            late_counts=late_path,
            checkpoint=checkpoint,
        )

    return _replay_stream(QUOTES.load(spark, data_dir), "received_at", start_query)


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per breached price band and direction."""

    def start_query(
        input_path: str, output_path: str, checkpoint: str
    ) -> StreamingQuery:
        return quotes.watch_bands(
            spark,
            quotes=input_path,
            bands=BANDS.path(data_dir),
            alerts=output_path,
            checkpoint=checkpoint,
        )

    return _replay_stream(
        QUOTES.load(spark, data_dir), "received_at", start_query, "alerts"
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's sessions of continuous quote activity."""

    def start_query(
        input_path: str, output_path: str, checkpoint: str
    ) -> StreamingQuery:
        return quotes.track_feed_sessions(
            spark, quotes=input_path, stretches=output_path, checkpoint=checkpoint
        )

    return _replay_stream(QUOTES.load(spark, data_dir), "received_at", start_query)


def stream_responses_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target assets' bars, each with the ID of the response that supplied its final values."""

    def start_query(
        input_path: str, output_path: str, checkpoint: str
    ) -> StreamingQuery:
        return responses.collect_responses(
            spark,
            responses=input_path,
            master=MASTER.path(data_dir),
            history=output_path,
            quarantine=f"{output_path}_quarantine",
            batch_log=f"{output_path}_batches",
            checkpoint=checkpoint,
        )

    return _replay_stream(
        RESPONSES.load(spark, data_dir), "fetched_at", start_query
    ).select(*BAR_KEY, *OHLCV, "response_id")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broker's failure rate and latency per endpoint and 30-minute sliding window."""

    def start_query(
        input_path: str, output_path: str, checkpoint: str
    ) -> StreamingQuery:
        return responses.monitor_feed_health(
            spark, responses=input_path, windows=output_path, checkpoint=checkpoint
        )

    return _replay_stream(RESPONSES.load(spark, data_dir), "fetched_at", start_query)


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's holdings and cash."""

    def start_query(
        input_path: str, output_path: str, checkpoint: str
    ) -> StreamingQuery:
        return signals.track_positions(
            spark, events=input_path, holdings=output_path, checkpoint=checkpoint
        )

    return _replay_stream(
        EVENTS.load(spark, data_dir), "event_time", start_query, "positions"
    )


def stream_signal_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each signal was fully filled within five minutes."""

    def start_query(
        input_path: str, output_path: str, checkpoint: str
    ) -> StreamingQuery:
        return signals.watch_signal_timeouts(
            spark, events=input_path, outcomes=output_path, checkpoint=checkpoint
        )

    return _replay_stream(
        EVENTS.load(spark, data_dir), "event_time", start_query, "outcomes"
    )
