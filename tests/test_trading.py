"""Tests for signal generation, the signal book and the end-to-end trading cycle."""

from candleworks.plans.trading import profit, signals
from candleworks.plans.trading.cycle import select_cycle_bands, run_trading_cycle
from candleworks.plans.trading.events import get_distinct_fills
from candleworks.plans.trading.queries import trading_service_cycle
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import BALANCES, BANDS, EVENTS, HISTORY
from tests.helpers import (
    assert_matches_sql,
    at,
    create_df,
    collect_sorted_rows,
    save,
    corrupt_file,
    get_reference_sql,
    stopped_before_publishing,
    read_stored_rows,
)
from tests.rows import band, bar, make_signal_event


def test_rerunning_slot_does_not_duplicate_signals(spark, tmp_path):
    bars = [
        bar("low", "14:00", 8.0),
        bar("high", "14:00", 12.0),
        bar("edge", "14:00", 9.0),
        bar("low", "14:05", 10.0),
    ]
    fills = [
        make_signal_event(1, 1, "fill", "10:00", 3, code="high"),
        make_signal_event(2, 2, "fill", "10:00", -3, code="high", account=2),
    ]
    bands = [
        band(i, code, "09:00", 9.0, 11.0)
        for i, code in enumerate(["low", "high", "edge"])
    ]
    options = {
        "slot": at("14:00"),
        "history": save(tmp_path, HISTORY, bars),
        "bands": save(tmp_path, BANDS, bands),
        "events": save(tmp_path, EVENTS, fills * 2),
        "signals": f"{tmp_path}/signals",
    }
    assert [signals.raise_signals(spark, **options).count() for _ in range(2)] == [2, 0]
    stored_signals = read_stored_rows(
        spark, options["signals"], "asset_code", "side", "account_id", "quantity"
    )
    assert stored_signals == [("high", "SELL", 1, 3), ("low", "BUY", None, None)]


def test_signal_book_handles_out_of_order_interrupted_and_replayed_batches(
    spark, odd_dir, tmp_path
):
    events_df = EVENTS.load(spark, odd_dir)
    first_batch_df = events_df.where("event_id > 200")
    late_batch_df = events_df.where("event_id <= 200")
    signals.record_events(first_batch_df, str(tmp_path))
    with stopped_before_publishing(tmp_path / "signals"):
        signals.record_events(late_batch_df, str(tmp_path))
    for batch_df in (late_batch_df, first_batch_df):
        signals.record_events(batch_df, str(tmp_path))

    book_df = (
        StoredTable(spark, f"{tmp_path}/signals")
        .read()
        .drop("rejected", "cancelled", "event_id", "signal_date")
    )
    assert_matches_sql(book_df, odd_dir, get_reference_sql("signal_fill_update"))
    unmatched_sql = """SELECT DISTINCT event_id FROM signal_events
        WHERE signal_id NOT IN (SELECT signal_id FROM signal_events WHERE event_kind = 'signal')"""
    unmatched_df = StoredTable(spark, f"{tmp_path}/unmatched").read().select("event_id")
    assert assert_matches_sql(unmatched_df, odd_dir, unmatched_sql) > 0


def test_fifo_matching_handles_lots_spanning_multiple_slices(spark):
    lot_size = 3 * 2**18
    quantities = {
        "09:00": lot_size,
        "10:00": lot_size,
        "11:00": -1,
        "12:00": -3 * lot_size,
        "13:00": 5,
    }
    fills = [
        make_signal_event(i, 0, "fill", time, quantity)
        for i, (time, quantity) in enumerate(quantities.items())
    ]
    trades_df = profit.match_trades_fifo(
        get_distinct_fills(create_df(spark, EVENTS, fills))
    )
    assert collect_sorted_rows(
        trades_df, "buy_event_id", "sell_event_id", "quantity", "direction"
    ) == [
        (0, 2, 1, "long"),
        (0, 3, lot_size - 1, "long"),
        (1, 3, lot_size, "long"),
        (4, 3, 5, "short"),
    ]


def test_cycle_prefers_same_day_model_band_then_rolling_then_stale(spark):
    bars = [
        bar(code, f"10:{minute:02d}", 10.0 + minute % 2)
        for code in ("fresh", "stale")
        for minute in range(20)
    ]
    bands = [
        band(1, "fresh", "09:00", 1, 2),
        band(2, "stale", "18 09:00", 3, 4),
        band(3, "thin", "18 09:00", 5, 6),
    ]
    selected_df = select_cycle_bands(
        create_df(spark, HISTORY, bars * 2), create_df(spark, BANDS, bands), at("14:00")
    )
    assert collect_sorted_rows(
        selected_df.selectExpr("asset_code", "band_source", "round(lower_price, 9)")
    ) == [
        ("fresh", "model", 1),
        ("stale", "rolling", 9.5),
        ("thin", "model", 5),
    ]


def test_cycle_closes_breached_positions_and_buys_within_available_cash(
    spark, tmp_path
):
    closes = {
        "deep": 4.0,
        "low": 8.0,
        "calm": 10.0,
        "high": 12.0,
        "stale": 1.0,
        None: 1.0,
        "unpriced": float("nan"),
    }
    events = [
        make_signal_event(1, 1, "fill", "10:00", 20, code="high", account=1),
        make_signal_event(2, 2, "fill", "10:00", 10, code="calm", account=2),
        make_signal_event(3, 3, "fill", "10:00", -1, code="deep", account=3),
        make_signal_event(
            4, 4, "signal", "13:55", 25, price=4.0, code="deep", account=4
        ),
    ]
    bars = [
        bar(code, "13:25" if code == "stale" else "14:00", close)
        for code, close in closes.items()
    ]
    options = {
        "history": save(tmp_path, HISTORY, bars),
        "bands": save(
            tmp_path,
            BANDS,
            [band(i, code, "09:00", 9, 11) for i, code in enumerate(closes) if code],
        ),
        "events": save(tmp_path, EVENTS, events * 2),
        "book": f"{tmp_path}/book",
        "opening_cash": 250.0,
        "order_budget": 100.0,
    }
    orders_df = run_trading_cycle(spark, slot=at("14:00"), **options)
    assert collect_sorted_rows(
        orders_df,
        "account_id",
        "mode",
        "asset_code",
        "purpose",
        "side",
        "quantity",
        "status",
    ) == [
        (1, "holdings", "high", "exit", "SELL", 20, "open"),
        (2, "scan", "deep", "entry", "BUY", 25, "open"),
        (3, "scan", "deep", "exit", "BUY", 1, "open"),
        (3, "scan", "low", "entry", "BUY", 12, "open"),
        (4, "scan", "low", "entry", "BUY", 12, "open"),
    ]
    assert collect_sorted_rows(
        run_trading_cycle(spark, slot=at("14:00"), **options)
    ) == collect_sorted_rows(orders_df)

    sell_signal_id = orders_df.where("account_id = 1").first().signal_id
    updated_events_path = save(
        tmp_path / "later",
        EVENTS,
        [
            *events,
            make_signal_event(
                5, sell_signal_id, "fill", "14:01", -20, price=3.0, code="high"
            ),
        ],
    )
    next_orders_df = run_trading_cycle(
        spark, slot=at("14:05"), **options | {"events": updated_events_path}
    )
    assert collect_sorted_rows(
        next_orders_df, "account_id", "asset_code", "free_cash"
    ) == [(1, "deep", 110)]
    assert (sell_signal_id, "filled") in read_stored_rows(
        spark, tmp_path / "book/signals", "signal_id", "status"
    )


def test_cycle_skips_held_assets_and_reads_events_incrementally(spark, tmp_path):
    closes = {code: 1.0 + i for i, code in enumerate("ABCDEFG")}
    initial_fills = [
        make_signal_event(i, i, "fill", "18 10:00", 1, code=code)
        for i, code in enumerate("ABC")
    ]
    opening_balances = [
        (1, 1, "opening", at("1 09:00"), 130),
        (2, 2, "opening", at("1 09:00"), 10**12),
    ]
    options = {
        "history": save(
            tmp_path,
            HISTORY,
            [bar(code, "14:00", close) for code, close in closes.items()],
        ),
        "bands": save(
            tmp_path,
            BANDS,
            [band(i, code, "09:00", 9, 11) for i, code in enumerate(closes)],
        ),
        "balances": save(
            tmp_path,
            BALANCES,
            [*opening_balances, *opening_balances, (3, 1, "deposit", at("15:00"), 900)],
        ),
        "events": f"{tmp_path}/log",
        "book": f"{tmp_path}/book",
        "order_budget": 100.0,
    }
    initial_events_path = save(
        tmp_path / "log/event_date=2026-06-18", EVENTS, initial_fills
    )
    orders_df = run_trading_cycle(spark, slot=at("14:00"), **options)
    assert collect_sorted_rows(orders_df, "account_id", "asset_code") == [
        (1, "D"),
        *((2, code) for code in closes),
    ]

    corrupt_file(initial_events_path)
    save(
        tmp_path / "log/event_date=2026-06-19",
        EVENTS,
        [make_signal_event(9, 9, "fill", "14:01", -1, price=100.0, code="B")],
    )
    with stopped_before_publishing(tmp_path / "book/positions"):
        run_trading_cycle(spark, slot=at("14:05"), **options)
    assert collect_sorted_rows(
        run_trading_cycle(spark, slot=at("14:05"), **options),
        "account_id",
        "asset_code",
    ) == [(1, "B")]
    positions = read_stored_rows(
        spark, tmp_path / "book/positions", "asset_code", "holding"
    )
    assert [row for row in positions if row[1]] == [("A", 1), ("C", 1)]


def test_entry_orders_do_not_exceed_account_free_cash_on_sample_data(spark, data_dir):
    orders_pdf = trading_service_cycle(spark, data_dir).toPandas()
    entries_pdf = orders_pdf[orders_pdf.purpose == "entry"].assign(
        cost=lambda pdf: pdf.quantity * pdf.price
    )
    assert 0 < len(entries_pdf) < len(orders_pdf) and orders_pdf.signal_id.is_unique
    assert (
        entries_pdf.groupby("account_id").cost.sum()
        <= entries_pdf.groupby("account_id").free_cash.first()
    ).all()
    assert (
        (orders_pdf.side == "BUY") == (orders_pdf.price < orders_pdf.lower_price)
    ).all()
