"""Test the standard queries against hand-computed results on small inputs, covering ties, boundaries and nulls.

All broker responses and documents are synthetic.
"""

import math
from collections.abc import Callable
from datetime import date, timedelta

import pytest

from candleworks.queries import QUERIES
from candleworks.sources.tables import (
    BALANCES,
    BANDS,
    CHANGES,
    EVENTS,
    HISTORY,
    LAKE,
    MASTER,
    QUOTES,
    RESPONSES,
    RUNS,
    SESSIONS,
    STAGING,
)
from tests.helpers import assert_same_rows, at, save
from tests.rows import (
    asset_list,
    band,
    bar,
    change,
    make_chart_response,
    make_signal_event,
    minute,
    quote,
    make_response,
    run,
    session,
    target,
)


@pytest.fixture
def expect(spark, tmp_path) -> Callable:
    def assert_query_result(
        query_name: str, tables: dict, columns: str, *expected: tuple
    ) -> None:
        for source, rows in tables.items():
            save(tmp_path / query_name, source, rows)
        assert_same_rows(
            QUERIES[query_name](spark, f"{tmp_path}/{query_name}")
            .select(*columns.split())
            .collect(),
            expected,
        )

    return assert_query_result


def make_bars_from_returns(code: str, log_returns: list[float]) -> list[tuple]:
    """Build bars at five-minute intervals with the given log returns."""
    times = [
        at("09:00") + timedelta(minutes=5 * step)
        for step in range(len(log_returns) + 1)
    ]
    return [
        bar(code, f"{time:%H:%M}", math.exp(sum(log_returns[:step])))
        for step, time in enumerate(times)
    ]


def test_missed_slot_is_recovered_by_run_within_30_minutes(expect):
    slots = [
        f"{minutes // 60:02d}:{minutes % 60:02d}" for minutes in range(575, 925, 5)
    ]
    runs = [run(i, slot) for i, slot in enumerate(["09:02", *slots])] + [
        (99, "manual", None, None, None)
    ]
    recovered = [
        (at(f"09:{minutes:02d}"), at("09:35"), False) for minutes in range(5, 35, 5)
    ]
    unrecovered = [(at("09:00"), None, True), (at("15:30"), None, True)]
    tables = {RUNS: runs, SESSIONS: [session(18), session(19)]}
    expect(
        "missed_slot_plan",
        tables,
        "slot healed_by needs_backfill",
        *recovered,
        *unrecovered,
    )


def test_field_uses_first_parseable_source_key(expect):
    drifted_record = minute("09:01", "5", volume="+") | {"open": "4", "acml_vol": "9"}
    expect(
        "price_key_usage",
        {
            RESPONSES: [
                make_chart_response(1, "09:05", "A", minute("09:00", "5"), "junk"),
                make_chart_response(2, "09:05", None, drifted_record),
            ]
        },
        "field_name source_key assets row_share running_total",
        *((field, "cur_prc", 1, 1.0, False) for field in ("high", "low", "close")),
        ("open", "cur_prc", 1, 0.5, False),
        ("open", "open", 0, 0.5, False),
        ("volume", "trde_qty", 1, 0.5, False),
        ("volume", "acml_vol", 0, 0.5, True),
    )


def test_reports_missing_labels_and_run_error_samples(expect):
    times = ["09:26", "09:35:59", "09:40", "09:45", "09:50", "10:01", "18 10:00"]
    tables = {
        RESPONSES: [
            make_chart_response(
                1, "10:00", "A", *(minute(time, "1") for time in times), "junk"
            )
        ],
        MASTER: [target(code) for code in "ABCDEFa"],
    }
    expect(
        "missing_labels",
        tables,
        "asset_code market_time labels_back",
        ("A", at("10:00"), 0),
        ("A", at("09:55"), 1),
    )
    fetch_errors = [
        ("fetch_error", rank, code, 6) for rank, code in enumerate("BCDEF", start=1)
    ]
    data_errors = [("parse_error", 1, "A", 1), ("missing_label", 1, "A", 1)]
    expect(
        "run_error_samples",
        tables,
        "error_kind sample_rank asset_code affected_assets",
        *fetch_errors,
        *data_errors,
    )


def test_only_successful_slot_aligned_calls_cover_labels(expect):
    failed_responses = [
        make_response(1, "10:00", "A", None),
        make_response(2, "10:30", "A", "<html>"),
    ]
    tables = {
        RESPONSES: [
            *failed_responses,
            make_chart_response(3, "10:02", "A"),
            make_chart_response(4, "10:35", "A"),
        ],
        MASTER: [target("A")],
    }
    expect(
        "unhealed_labels",
        tables | {SESSIONS: [session(19)]},
        "market_time failed_calls",
        (at("10:00"), 2),
    )


def test_reverted_bar_counts_as_two_changes(expect):
    closes = {"10:00": "1", "10:05": "2", "10:10": "1", "10:30": "1", "10:35": "9"}
    responses = [
        make_chart_response(i, slot, "A", minute("10:00", close))
        for i, (slot, close) in enumerate(closes.items())
    ]
    expect(
        "bar_revisions",
        {RESPONSES: responses},
        "versions changes settled_slot final_close",
        (4, 2, at("10:10"), 1.0),
    )


def test_run_deadline_is_inclusive(expect):
    responses = [
        make_chart_response(1, "10:00", "A"),
        make_chart_response(300, "10:00", "A"),
        make_chart_response(301, "10:05", None),
    ]
    expected = (2, 1, 300.0, True), (1, 0, 301.0, False)
    expect(
        "run_durations",
        {RESPONSES: responses},
        "calls assets duration_seconds on_time",
        *expected,
    )


def test_collected_bar_audit_covers_aligned_and_unaligned_slots(expect):
    calls = [("10:02", "A"), ("10:00", "B"), ("10:00", "A")]
    tables = {
        RESPONSES: [
            make_chart_response(i, *call, minute("09:59", "5"))
            for i, call in enumerate(calls)
        ],
        QUOTES: [
            quote(1, "A", "09:59", "09:59", 5),
            quote(2, "A", "10:02:59", "10:03", 5),
        ],
    }
    expected = ("A", at("10:02"), "values_differ", "volume"), (
        "B",
        at("10:00"),
        "missing_in_feed",
        None,
    )
    expect(
        "collected_bar_audit",
        tables,
        "asset_code market_time difference changed_columns",
        *expected,
    )


def test_asset_type_change_takes_precedence_over_rename(expect):
    assets = [{"code": code, "name": "other"} for code in "CE"] + [
        {"code": "B", "name": "other", "kind": "b"}
    ]
    assets += [{"code": "A ", "name": "name of A"}, {"code": "A", "name": "again"}]
    tables = {
        RESPONSES: [asset_list(1, "08:10", *assets)],
        MASTER: [target(code) for code in "ABCD "],
    }
    expected = ("B", "retyped"), ("C", "renamed"), ("D", "delisted"), ("E", "listed")
    expect("asset_master_changes", tables, "asset_code change", *expected)


def test_minute_dedup_keeps_latest_valid_quote(expect):
    quote_args = [
        ("10:00:10", "10:09", 1),
        ("10:00:59", "10:01", 2),
        ("10:00:59", "10:02", 0),
        ("10:00:59", "10:02", 4),
    ]
    quote_args.append(("10:00:59", "10:03", math.nan))
    quotes = [quote(i, "A", *args) for i, args in enumerate(quote_args, start=1)]
    columns = "market_minute quote_id close_price readings"
    expect("minute_dedup", {QUOTES: quotes * 2}, columns, (at("10:00"), 3, 0.0, 4))


def test_quote_is_late_only_after_30_minutes(expect):
    quote_args = [
        ("10:05:59", "10:35", 1),
        ("10:05:59", "10:35:01", 2),
        ("10:06", "10:41", 3),
    ]
    quotes = [quote(i, "A", *args) for i, args in enumerate(quote_args)]
    expect(
        "late_quote_report",
        {QUOTES: quotes * 2},
        "quotes late_quotes bars bars_lost bars_wrong",
        (3, 2, 2, 1, 1),
    )


def test_null_check_fails_only_for_required_columns(expect):
    bars = [bar(None, "10:00", math.nan), bar("", "10:00", 0.0, volume=None)]
    non_null_columns = "asset_type market_time open_price high_price low_price close_price created_at".split()
    expected = (
        ("asset_code", 0.5, False),
        ("volume", 0.5, True),
        *((name, 0.0, True) for name in non_null_columns),
    )
    expect("dq_null_check", {HISTORY: bars}, "column_name null_ratio passed", *expected)


def test_duplicate_check_uses_null_and_nan_safe_equality(expect):
    bars = [
        bar("A", "10:00", math.nan, None),
        bar(None, "10:00", 1.0),
        bar("B", "10:00", 1.0),
    ] * 2
    bars += [
        (*bar("B", "10:00", None)[:8], date(2026, 6, 1), 0, None),
        bar("b", "10:00", 1.0),
    ]
    expected = ("A", 2, 1, False, at("10:00")), ("B", 3, 2, True, at("10:00"))
    expect(
        "dq_duplicate_check",
        {HISTORY: bars},
        "asset_code copies variants conflicting first_created_at",
        *expected,
    )


def test_range_check_reports_rule_violations(expect):
    values = {
        "fine": (0.01, 0.01, 0.01, 0),
        "nulls": (None, 5.0, None, None),
        "nan low": (1.0, math.nan, 9.0, 1),
        "nan close": (2.0, 1.0, math.nan, 1),
        "swapped": (1.0, 2.0, 9.0, -1),
        None: (2.0, 1.0, 0.0, 1),
    }
    expect(
        "dq_range_check",
        {
            HISTORY: [
                (*bar(code, "10:00", 1.0)[:4], *row, date(2026, 6, 19), 10, None)
                for code, row in values.items()
            ]
        },
        "asset_code rule_name blocking",
        ("nan close", "close_not_positive", True),
        ("swapped", "negative_volume", True),
        ("swapped", "high_below_low", False),
        (None, "close_not_positive", True),
        (None, "close_outside_range", False),
    )


def test_detects_gaps_between_expected_labels_within_a_day(expect):
    times = [
        "18 15:30",
        "09:00",
        "10:00",
        "10:07",
        "10:15",
        "15:20",
        "15:30",
        "20 10:00",
        "20 11:00",
    ]
    tables = {
        LAKE: [bar("A", time, 1.0) for time in times],
        SESSIONS: [session(18), session(19, "10:00:00")],
    }
    expect(
        "lake_gap_runs",
        tables,
        "gap_after missing_bars",
        (at("10:00"), 2),
        (at("10:15"), 60),
    )


def test_target_is_stale_when_age_exceeds_30_whole_minutes(expect):
    bars = [
        bar("A", "13:29:01", 1.0),
        (*bar("A", "13:29:01", 7.0)[:10], None),
        bar("A", "13:29:01", 2.0),
    ]
    bars += [
        bar("B", "13:29", 3.0),
        bar("B", "14:00", math.nan),
        bar("C", "14:01", 4.0),
    ]
    expected = ("A", 2.0, 30, False), ("B", 3.0, 31, True), ("C", None, None, True)
    tables = {HISTORY: bars, MASTER: [target(code) for code in "ABC"]}
    expect(
        "target_freshness",
        tables,
        "asset_code close_price age_minutes stale",
        *expected,
    )


def test_lake_reconciliation_reports_each_mismatch_type(expect):
    history = [
        bar(code, "10:00", 1.0, None)
        for code in ["same", "lost", "lost", "twice", "twice", "other", None]
    ]
    lake = [bar(code, "10:00", 1.0, None) for code in ["same", "twice", "extra"]]
    expect(
        "lake_reconcile",
        {
            HISTORY: history,
            LAKE: [*lake, bar("other", "10:00", 1.0), bar("older", "1 10:00", 1.0)],
        },
        "asset_code difference source_rows changed_columns",
        ("lost", "missing_in_lake", 2, None),
        ("extra", "missing_in_source", 0, None),
        ("twice", "repeated_in_source", 2, None),
        ("other", "values_differ", 1, "volume"),
    )


def test_rollups_round_timestamps_up_and_ignore_nulls(expect):
    null_open_bar = (
        "STOCK",
        "A",
        at("09:05"),
        None,
        *bar("A", "09:05", 2.0, 2**40)[4:],
    )
    expect(
        "bar_rollups",
        {LAKE: [bar("A", "09:00", 1.0, None), null_open_bar, bar("A", "09:30", 3.0)]},
        "grain period open_price close_price volume bars",
        ("30m", at("09:00"), 1.0, 1.0, None, 1),
        ("60m", at("09:00"), 1.0, 1.0, None, 1),
        ("30m", at("09:30"), 3.0, 3.0, 2**40 + 1, 2),
        ("60m", at("10:00"), 3.0, 3.0, 2**40 + 1, 2),
        ("1d", at("00:00"), 1.0, 3.0, 2**40 + 1, 3),
    )


def test_asset_dimension_uses_latest_valid_document(expect):
    asset = {"id": "a", "source": "s", "name": " n ", "ticker": "007", "type": "ETF"}
    valid_doc = asset | {
        "region": 5,
        "created_datetime": "2026-06-18T23:30:00Z",
        "listed_datetime": "",
        "_x": 1,
    }
    invalid_doc = asset | {"listed_datetime": "2026-02-30"}
    changes = [
        change(i, "asset", "a", doc)
        for i, doc in enumerate([asset, valid_doc, invalid_doc])
    ]
    columns = "name description region created_datetime listed_datetime details"
    expect(
        "asset_dimension_load",
        {CHANGES: changes},
        columns,
        (" n ", "", None, at("08:30"), None, "{}"),
    )


def test_entity_change_outcomes_and_final_state(expect):
    steps = [
        ("update", {"name": "early"}, "not_found"),
        ("create", {"name": "one", "source": "s"}, "inserted"),
        ("create", {"name": "two"}, "duplicate_key"),
        ("upsert", {"name": "one", "description": 5}, "unchanged"),
        ("delete", None, "deleted"),
        ("upsert", {}, "invalid"),
        ("upsert", {"name": "three", "description": "d"}, "inserted"),
        ("update", {"description": None}, "changed"),
    ]
    tables = {
        CHANGES: [
            change(i, "theme", "t", doc, operation)
            for i, (operation, doc, _) in enumerate(steps)
        ]
    }
    expect(
        "entity_change_outcomes",
        tables,
        "change_id outcome",
        *enumerate(step[2] for step in steps),
    )
    expect(
        "entity_changes_apply",
        tables,
        "name source description inserted_by",
        ("three", None, None, 6),
    )


def test_signal_status_follows_precedence_order(expect):
    reports = [
        (1, "fill", 1, 6.0),
        (1, "fill", 3, 10.0),
        (1, "reject", 1, 1.0),
        (2, "cancel", 1, 1.0),
    ]
    reports += [(9, "fill", 1, 1.0)]
    reports += [
        (2, "reject", 1, 1.0),
        (3, "cancel", 1, 1.0),
        (4, "fill", 3, 5.0),
        (5, "fill", 4, 0.0),
    ]
    events = [
        make_signal_event(signal_id, signal_id, "signal", "10:00", 4)
        for signal_id in range(1, 6)
    ] + [make_signal_event(6, 4, "signal", "10:00", 3)]
    events += [
        make_signal_event(10 + i, signal_id, kind, "09:00", quantity, price)
        for i, (signal_id, kind, quantity, price) in enumerate(reports)
    ]
    expected = (
        (1, 9.0, "filled"),
        (2, None, "rejected"),
        (3, None, "cancelled"),
        (4, 5.0, "partial"),
        (5, None, "open"),
    )
    expect(
        "signal_fill_update",
        {EVENTS: events * 2},
        "signal_id average_price status",
        *expected,
    )


def test_reports_band_status_for_open_holdings(expect):
    trades = [("edge", 1), ("high", -2), ("unbanded", 3), ("flat", 1), ("flat", -1)]
    tables = {
        EVENTS: [
            make_signal_event(i, 0, "fill", "10:00", quantity, code=code)
            for i, (code, quantity) in enumerate(trades)
        ],
        HISTORY: [
            bar("edge", "10:00", 9.0),
            bar("high", "10:00", 10.0),
            bar("high", "10:00", 12.0),
        ],
        BANDS: [
            band(1, "edge", "09:00", 9, 11),
            band(2, "high", "09:00", 9, 11),
            band(3, "high", "09:30", 13, 12),
        ],
    }
    expected = (
        ("edge", 9.0, "inside"),
        ("high", -24.0, "above"),
        ("unbanded", None, "unknown"),
    )
    expect("holding_band_breaches", tables, "asset_code market_value status", *expected)


def test_band_hit_rates_breach_episodes_and_backtest_for_single_asset(expect):
    closes = {"18 09:00": 1, "18 10:00": 9, "18 15:30": 8, "09:00": 6, "09:05": 12}
    closes |= {"09:10": 8, "09:15": 10, "09:20": 15}
    tables = {
        LAKE: [bar("A", time, close) for time, close in closes.items()],
        BANDS: [band(1, "A", "18 10:00", 0, 99), band(2, "A", "18 10:00", 9, 11)],
    }
    expected_daily_stats = (1, 1, 0, 0.5, 2.0), (0, 2, 2, 0.2, 2.0)
    expect(
        "band_hit_rates",
        tables,
        "unbanded below above hit_rate mean_width",
        *expected_daily_stats,
    )
    expect(
        "band_breach_episodes",
        tables,
        "direction started_at bars max_distance ended_at",
        ("below", at("18 15:30"), 2, 3.0, at("09:05")),
        ("above", at("09:05"), 1, 1.0, at("09:10")),
        ("below", at("09:10"), 1, 1.0, at("09:15")),
        ("above", at("09:20"), 1, 4.0, None),
    )
    expect(
        "band_strategy_backtest",
        tables,
        "entry_time exit_time is_open trade_return bars_held worst_close",
        (at("09:00"), at("09:10"), False, 1 / 3, 2, 6.0),
        (at("09:15"), at("09:20"), True, 0.5, 1, 10.0),
    )


def test_fill_asof_join_matches_bar_within_30_minutes(expect):
    fills = [
        make_signal_event(i, 0, "fill", time, 1, 9.0 + i)
        for i, time in enumerate(["09:59", "10:00", "10:30", "10:30:01"])
    ]
    bands = [band(1, "A", "10:00", 10, 10), band(2, "A", "10:00", 10, 11)]
    tables = {EVENTS: fills * 2, LAKE: [bar("A", "10:00", 7.0)], BANDS: bands}
    expected = (
        (0, None, None, None),
        (1, 7.0, 2, "inside"),
        (2, 7.0, 2, "inside"),
        (3, None, 2, "above"),
    )
    expect(
        "fills_asof_price",
        tables,
        "event_id bar_close band_id band_position",
        *expected,
    )


def test_forward_returns_use_only_same_day_bars(expect):
    closes = {"18 15:30": 1.0, "10:00": 10.0, "10:05": 0.0, "10:30": 8.0, "11:05": 20.0}
    signals = [
        make_signal_event(1, 1, "signal", "10:00", -1),
        make_signal_event(2, 2, "signal", "09:59", 1),
    ]
    tables = {
        EVENTS: signals,
        LAKE: [bar("A", time, close) for time, close in closes.items()],
    }
    expected = (1, 5, None), (1, 30, 0.2), (1, 60, 0.2)
    expect(
        "signal_forward_returns",
        tables,
        "signal_id horizon_minutes forward_return",
        *expected,
    )


def test_average_cost_when_position_is_increased_reduced_reversed_and_closed(expect):
    trades = [(1, 10.0), (3, 14.0), (-2, 99.0), (-3, 20.0), (1, 5.0)]
    fills = [
        make_signal_event(i, 0, "fill", "10:00", *trade)
        for i, trade in enumerate(trades)
    ]
    expected = (1, 10.0), (4, 13.0), (2, 13.0), (-1, 20.0), (0, None)
    expect(
        "average_cost_positions", {EVENTS: fills * 2}, "holding average_cost", *expected
    )


def test_equity_is_marked_at_fill_price_until_close_is_available(expect):
    tables = {
        EVENTS: [
            make_signal_event(1, 1, "fill", "15 10:00", 2),
            make_signal_event(2, 2, "fill", "10:00", -1, code="B", account=2),
        ],
        LAKE: [bar("A", "16 10:00", 13.0), bar("A", "17 10:00", 9.0)],
        SESSIONS: [session(day) for day in (12, 15, 16, 19, 22)],
    }
    expected = (1, 0.0, 0.0), (1, 6.0, 0.0), (1, -2.0, 8.0), (2, 0.0, 0.0)
    expect("account_equity_curve", tables, "account_id profit drawdown", *expected)


def test_order_coverage_uses_cash_available_strictly_before_order(expect):
    events = [
        make_signal_event(1, 1, "signal", "10:00", 10),
        make_signal_event(2, 2, "signal", "10:00", 11),
        make_signal_event(3, 1, "fill", "10:01", 4, 9.0),
    ]
    events += [
        make_signal_event(4, 2, "cancel", "10:02", 1),
        make_signal_event(5, 3, "signal", "10:02", 1),
        make_signal_event(6, 1, "fill", "10:03", 9, 1.0),
    ]
    balance_events = [
        (1, 1, "opening", at("09:00"), 100),
        (2, 1, "deposit", at("10:00"), 50),
    ]
    balance_events += [(3, 1, "deposit", at("09:00"), None)]
    expect(
        "orderable_cash_audit",
        {
            EVENTS: [*events, make_signal_event(7, 4, "signal", "10:04", 1)] * 2,
            BALANCES: balance_events * 2,
        },
        "signal_id cash reserved covered",
        (1, 100.0, 0.0, True),
        (2, 100.0, 0.0, False),
        (3, 114.0, 170.0, False),
        (4, 105.0, 10.0, True),
    )


def test_ewma_bands_carry_state_across_days(expect):
    bars = [bar("A", "18 15:30", 10.0), bar("A", "09:00", 0.0), bar("A", "09:05", 20.0)]
    expected = (1, 10.0, 10.0, 10.0), (2, 11.0, 5.0, 17.0)
    expect(
        "ewma_bands",
        {LAKE: bars},
        "bar_number middle_price lower_price upper_price",
        *expected,
    )


def test_clipping_iterates_until_no_outliers_remain(expect):
    lake = make_bars_from_returns(
        "A", [0.0] * 28 + [1.0, 0.01]
    ) + make_bars_from_returns("too short", [0.0] * 29)
    expect(
        "clipped_return_bands",
        {LAKE: lake},
        "n_returns kept rounds lower_ratio upper_ratio",
        (30, 28, 2, 1.0, 1.0),
    )


def test_features_use_time_based_windows(expect):
    bars = [
        ("09:00", 1.0, 0),
        ("09:30", 1.0, None),
        ("09:55", 1.0, 2),
        ("10:00", math.e, 6),
    ]
    expect(
        "band_model_features",
        {LAKE: [bar("A", *values) for values in bars]},
        "return_5m return_30m bars_1h volatility_1h relative_volume next_close",
        (None, None, 1, None, None, None),
        (None, 0.0, 2, None, None, None),
        (None, None, 3, None, 2.0, math.e),
        (1.0, 1.0, 3, 1.0, 1.5, None),
    )
