"""Streaming queries over the live quote feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleworks.functions.times import as_instant, bar_label, to_period_index
from candleworks.market import BAR_MINUTES, HORIZON_MINUTES, OHLCV
from candleworks.operators.bars import (
    aggregate_minutes,
    best_per_minute,
    with_bar_labels,
)
from candleworks.operators.keyed import broadcast_if_small, first_by_key, upsert_by_key
from candleworks.operators.ordered import asof_join, by_period
from candleworks.plans.history.merge import open_history
from candleworks.plans.quotes.bars import IS_LATE, quote_dedup_order, usable_quotes
from candleworks.plans.trading.bands import band_position, get_valid_bands
from candleworks.scratch import materialize
from candleworks.session import run_concurrently
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import BANDS, QUOTES
from candleworks.streaming.batches import (
    deduplicate_across_batches,
    merge_by_hour,
    start_stream,
)
from candleworks.streaming.journals import merge_alerts, numbered

SESSION_GAP_MINUTES = 10

# Quote columns stored in the deduplication state tables, including the partition date.
_QUOTE_RECEIPT_COLUMNS = [
    "quote_id",
    "asset_code",
    "quote_time",
    "date(received_at) AS received_date",
]


def track_latest_prices(
    spark: SparkSession,
    *,
    quotes: str,
    prices: str,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Maintain a journal of each asset's latest price. Corrections apply, but a late quote never replaces a newer one."""
    latest_prices = (
        usable_quotes(QUOTES.stream(spark, quotes))
        .filter("close_price > 0")
        .groupBy("asset_code")
        .agg(
            F.max(F.struct(*quote_dedup_order(), "quote_id", "close_price")).alias(
                "quote"
            )
        )
        .select(
            "asset_code",
            "quote.quote_id",
            "quote.quote_time",
            "quote.received_at",
            "quote.close_price",
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark requires every batch of a stateful query to be fully consumed; duplicate entries are harmless here.
        StoredTable(spark, prices).append(numbered(batch_df, batch_id))

    return start_stream(latest_prices, process_batch, checkpoint, follow)


def aggregate_streaming_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate a quote stream ordered by `received_at` into bars, and count late quotes.

    Late quotes are deduplicated and counted in rows with a null asset code, under the bar label of their arrival time.

    A watermark on the bar label alone would let a single future-dated quote close every open bar. Spark uses the
    minimum of a query's watermarks, so the arrival-time watermark caps it: a bar's state is evicted only once the
    feed itself has passed the bar's allowed lateness.
    """
    watermark_delay = f"{HORIZON_MINUTES + 2 * BAR_MINUTES} minutes"
    labelled_quotes = with_bar_labels(usable_quotes(quotes), "quote_time")
    on_time_quotes = (
        labelled_quotes.filter(f"NOT {IS_LATE}")
        .select(
            "asset_code",
            "market_time",
            "minutes_left",
            F.struct(*quote_dedup_order(), *OHLCV).alias("reading"),
        )
        .withColumn("instant", as_instant("market_time"))
        .withWatermark("instant", watermark_delay)
    )
    # Referencing `instant` prevents the filter from being pushed below the watermark, which must see every arrival.
    late_quotes = (
        labelled_quotes.select(
            "quote_id",
            F.expr(IS_LATE).alias("late"),
            bar_label("received_at").alias("market_time"),
        )
        .withColumn("instant", as_instant("market_time"))
        .withWatermark("instant", watermark_delay)
        .filter("late OR instant IS NULL")
        .dropDuplicates(["quote_id", "instant"])
    )
    return (
        on_time_quotes.unionByName(late_quotes, allowMissingColumns=True)
        .groupBy("asset_code", "market_time", "instant")
        .agg(
            best_per_minute("reading").alias("best"),
            F.count("late").alias("late_quotes"),
        )
        .select(
            "asset_code",
            "market_time",
            aggregate_minutes("best").alias("bar"),
            "late_quotes",
        )
    )


def maintain_quote_bars(
    spark: SparkSession,
    *,
    quotes: str,
    bars: str,
    late_counts: str,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Publish provisional five-minute bars immediately, upsert corrections for 30 minutes, and count later quotes."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_keys = ["asset_code", "market_time"]
        updates = materialize(batch_df).withColumn(
            "partition_date", F.to_date("market_time")
        )
        bar_updates = updates.filter("asset_code IS NOT NULL").select(
            *merge_keys, "bar.*", "partition_date"
        )
        late_count_updates = updates.filter("asset_code IS NULL").selectExpr(
            "market_time AS received_by", "late_quotes"
        )
        run_concurrently(
            spark,
            lambda: merge_by_hour(
                open_history(spark, bars),
                bar_updates,
                partial(upsert_by_key, keys=merge_keys),
            ),
            lambda: StoredTable(spark, late_counts).upsert(
                late_count_updates, ["received_by"]
            ),
        )

    return start_stream(
        aggregate_streaming_bars(QUOTES.stream(spark, quotes)),
        process_batch,
        checkpoint,
        follow,
    )


def filter_applicable_bands(bands: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each quoted asset's bands computed within its quotes' time range, plus the one in effect at the start."""
    time_ranges = quotes.groupBy("asset_code").agg(
        F.min("quote_time").alias("earliest"), F.max("quote_time").alias("latest")
    )
    candidate_bands = bands.join(broadcast_if_small(time_ranges), "asset_code").filter(
        "computed_at <= latest"
    )
    clamped_bands = candidate_bands.withColumn(
        "since", F.greatest("computed_at", "earliest")
    )
    return first_by_key(
        clamped_bands, ["asset_code", "since"], F.desc("computed_at"), F.desc("band_id")
    ).select(*bands.columns)


def find_band_breaches(quotes: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the distinct quotes whose close price is outside the asset's band as of the quote time."""
    applicable_bands = filter_applicable_bands(
        get_valid_bands(bands, ["asset_code"]), quotes
    )
    return (
        asof_join(
            quotes.distinct(),
            ["asset_code"],
            "quote_time",
            by_period,
            band=applicable_bands,
        )
        .withColumn("direction", band_position("close_price"))
        .filter("direction != 'inside'")
        .select(*quotes.columns, "band.band_id", "direction")
    )


def watch_bands(
    spark: SparkSession,
    *,
    quotes: str,
    bands: str,
    alerts: str,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Maintain a journal with one alert per breached band and direction, including its breach count."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(spark, alerts)
        if table.has_applied(batch_id):
            return
        state_table = StoredTable(
            spark, f"{checkpoint}/breaches", partition_by="received_date"
        )
        breaches = find_band_breaches(batch_df, BANDS.read(spark, bands))
        new_breaches = deduplicate_across_batches(
            state_table, breaches, "quote_id", batch_id, batch_df
        )
        table.append_once(
            merge_alerts(new_breaches.withColumn("breaches", F.lit(1))), batch_id
        )

    priced_quotes = usable_quotes(QUOTES.stream(spark, quotes)).filter(
        "close_price > 0"
    )
    return start_stream(
        priced_quotes.selectExpr(*_QUOTE_RECEIPT_COLUMNS, "close_price"),
        process_batch,
        checkpoint,
        follow,
    )


def sessionize_quotes(
    quotes: DataFrame, existing_sessions: DataFrame | None = None
) -> DataFrame:
    """Split each asset's quotes into sessions at gaps of over ten minutes, extending or merging existing sessions.

    Quotes in the same ten-minute bucket cannot exceed the session gap, so they are pre-aggregated before sorting. This
    reduces even the most active asset to six rows per hour.
    """
    partial_sessions = (
        quotes.groupBy(
            "asset_code",
            to_period_index("quote_time", SESSION_GAP_MINUTES).alias("period"),
        )
        .agg(
            F.expr("min(quote_time) AS first_quote_time"),
            F.expr("max(quote_time) AS last_quote_time"),
            F.expr("count(*) AS quotes"),
        )
        .drop("period")
    )
    if existing_sessions is not None:
        partial_sessions = partial_sessions.unionByName(
            existing_sessions.select(*partial_sessions.columns)
        )
    asset_window = Window.partitionBy("asset_code").orderBy("first_quote_time")
    preceding_window = asset_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_session = F.expr(
        f"first_quote_time > quiet_since + INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    )
    return (
        partial_sessions.withColumn(
            "quiet_since", F.max("last_quote_time").over(preceding_window)
        )
        .withColumn("stretch", F.count_if(is_new_session).over(asset_window))
        .groupBy("asset_code", "stretch")
        .agg(
            F.expr("min(first_quote_time) AS first_quote_time"),
            F.expr("max(last_quote_time) AS last_quote_time"),
            F.expr("sum(quotes) AS quotes"),
        )
        .drop("stretch")
    )


def track_feed_sessions(
    spark: SparkSession,
    *,
    quotes: str,
    stretches: str,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Maintain each asset's quote sessions, including open ones, so that halts are visible as they happen."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(spark, stretches, partition_by="last_date")
        if table.has_applied(batch_id):
            return
        state_table = StoredTable(
            spark, f"{checkpoint}/quotes", partition_by="received_date"
        )
        new_quotes, (lookback_date,) = run_concurrently(
            spark,
            lambda: deduplicate_across_batches(
                state_table, batch_df.distinct(), "quote_id", batch_id, batch_df
            ),
            batch_df.selectExpr(
                f"date(min(quote_time) - INTERVAL {SESSION_GAP_MINUTES} MINUTES)"
            ).first,
        )
        affected_days = [
            day for day in table.days() if lookback_date and day >= lookback_date
        ]
        sessions = sessionize_quotes(
            new_quotes, table.read(affected_days) if affected_days else None
        )
        table.replace_days(
            sessions.withColumn("last_date", F.to_date("last_quote_time")),
            affected_days,
            progress=batch_id,
        )

    on_time_quotes = QUOTES.stream(spark, quotes).filter(
        f"asset_code IS NOT NULL AND received_at <= quote_time + INTERVAL {HORIZON_MINUTES} MINUTES"
    )
    return start_stream(
        on_time_quotes.selectExpr(*_QUOTE_RECEIPT_COLUMNS),
        process_batch,
        checkpoint,
        follow,
    )
