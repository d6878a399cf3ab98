"""Tests for run gating, the trading calendar, chart parsing and collector jobs. Malformed responses are synthetic."""

import json
from datetime import date, datetime

import pytest

from candleworks.errors import EmptyInputError, InvalidRowsError
from candleworks.plans.collector import calendar, charts, gates, jobs
from candleworks.plans.collector.cycle import run_collection_cycle
from candleworks.plans.collector.responses import triage_responses
from candleworks.plans.collector.schedule import Schedule
from candleworks.plans.history.jobs import upsert_history
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import MASTER, RESPONSES, RUNS, SESSIONS, UNIVERSE
from tests.helpers import (
    at,
    create_df,
    collect_sorted_rows,
    save,
    stopped_before_publishing,
    read_stored_rows,
)
from tests.rows import (
    asset_list,
    make_chart_response,
    minute,
    make_response,
    run,
    session,
    target,
)


def collect_run_decisions(spark, gate_fn, runs):
    calendar_df = calendar.build_calendar(
        create_df(spark, SESSIONS, [session(19)]), date(2026, 6, 19), date(2026, 6, 20)
    )
    rows = [run(run_id, *run_args) for run_id, run_args in enumerate(runs)] + [
        (99, "manual", None, None, None)
    ]
    return [
        row[2:]
        for row in collect_sorted_rows(
            gate_fn(create_df(spark, RUNS, rows), calendar_df)
        )
    ]


def test_price_collection_requires_trading_hours_and_fresh_master(spark):
    cases = {
        ("08:55", "08:10"): (
            "outside_market_window",
            "before_ohlcv_window_0900",
            False,
        ),
        ("09:00", "00:00"): ("market_window", "asset_master_updated_today", True),
        ("09:00", "18 23:59"): ("market_window", "asset_master_stale", False),
        ("15:20", None): ("market_window", "no_asset_master_rows", False),
        ("15:21", "08:10"): (
            "closing_duplicate_window_1521_1529",
            "asset_master_updated_today",
            False,
        ),
        ("15:30", "08:10"): ("market_window", "asset_master_updated_today", True),
        ("15:31", "08:10"): (
            "outside_market_window",
            "asset_master_updated_today",
            False,
        ),
        ("20 10:00", "20 08:10"): (
            "not_a_trading_day",
            "asset_master_updated_today",
            False,
        ),
        ("21 10:00", "21 08:10"): (
            "missing_calendar_row",
            "asset_master_updated_today",
            False,
        ),
    }
    missing_slot_decision = ("missing_schedule_slot", "missing_schedule_slot", False)
    assert collect_run_decisions(spark, gates.price_gates, cases) == [
        *cases.values(),
        missing_slot_decision,
    ]


def test_master_refresh_runs_at_0810_and_retries_while_stale(spark):
    cases = {
        ("08:05", None): ("outside_asset_master_window", False),
        ("08:10", "07:00"): ("asset_master_schedule_0810", True),
        ("08:55", None): ("asset_master_retry_before_0900", True),
        ("08:55", "08:10"): ("asset_master_already_updated_today", False),
        ("08:56", None): ("outside_asset_master_window", False),
        ("20 08:10", None): ("not_a_trading_day", False),
    }
    assert collect_run_decisions(spark, gates.master_gate, cases) == [
        *cases.values(),
        ("missing_schedule_slot", False),
    ]


def test_build_calendar_rejects_end_before_start(spark):
    with pytest.raises(ValueError, match="before its start"):
        calendar.build_calendar(
            create_df(spark, SESSIONS, []), date(2026, 1, 2), date(2026, 1, 1)
        )


@pytest.mark.parametrize(
    "neighbour", ["", ", 7"], ids=["among objects", "beside a non-object"]
)
def test_json_numbers_are_parsed_from_raw_text(spark, neighbour):
    cases = {
        "-70": 70,
        "-2.5": 2.5,
        "-12345678.5": 12345678.5,
        "-2e2": -200,
        " -2.5E0": -2.5,
        "1e2": 100,
        "1.50": 1.5,
    }
    template = '{{"output": [{{"cntr_tm": 20260619090000, "cur_prc": 1, "cur_prc":{}, "volume": 1}}{}]}}'
    responses = [
        make_response(index, "09:00", "A", template.format(text, neighbour))
        for index, text in enumerate(cases)
    ]
    valid_df = charts.successful_chart_rows(
        create_df(spark, RESPONSES, responses)
    ).filter(charts.IS_VALID)
    assert collect_sorted_rows(valid_df, "response_id", "close_price") == list(
        enumerate(cases.values())
    )


def test_invalid_elements_are_quarantined_once_with_raw_content(spark, tmp_path):
    cases = [
        (None, "not_object", None),
        (json.dumps(minute("09:00", "5")), "not_object", None),
        ({"unknown": 1}, "no_time", None),
        ({"cntr_tm": "20260631090000"}, "impossible_time", None),
        (minute("09:00", "nan", volume="+"), "missing_number", "volume"),
        (minute("09:00", 5) | {"low": "-inf"}, "not_finite", "low"),
    ]
    responses_path = save(
        tmp_path,
        RESPONSES,
        [
            make_chart_response(
                1, "09:00", "A", minute("09:00", "5"), *(case[0] for case in cases)
            )
        ],
    )
    for _ in range(2):
        jobs.quarantine_price_rows(
            spark, responses=responses_path, quarantine=f"{tmp_path}/bad"
        )
    quarantined_rows = read_stored_rows(
        spark, tmp_path / "bad", "list_position", "content", "reason", "field_name"
    )
    assert [
        (json.loads(content), *error) for _, content, *error in quarantined_rows
    ] == cases


def test_triage_partitions_responses_by_outcome_and_preserves_bodies(spark, tmp_path):
    ok_bodies = ["", ' {"return_code": "0"} ']
    failed_bodies = [
        None,
        '{"return_code": 1}',
        '{"return_code": false}',
        "[]",
        "{} {}",
    ]
    responses_path = save(
        tmp_path,
        RESPONSES,
        [
            make_response(index, "09:00", "007", body)
            for index, body in enumerate(ok_bodies + failed_bodies)
        ],
    )
    triage_responses(spark, responses=responses_path, output=f"{tmp_path}/sorted")
    for outcome, bodies in {"ok": ok_bodies, "failed": failed_bodies}.items():
        (partition_dir,) = (tmp_path / "sorted").glob(f"*/outcome={outcome}")
        rows = collect_sorted_rows(
            spark.read.parquet(str(partition_dir)), "response_id", "asset_code", "body"
        )
        assert [row[1:] for row in rows] == [("007", body) for body in bodies]


@pytest.fixture
def snapshot(tmp_path) -> dict:
    elements = [
        minute("12:26", "-4", "0.6"),
        minute("12:29:50", "3", "0.6"),
        minute("12:29:50", "9"),
        "junk",
    ]
    responses = [
        make_chart_response(1, "12:30", "A", minute("12:30", "99")),
        make_chart_response(
            2,
            "12:30",
            "A",
            *elements,
            minute("12:29:10", "8"),
            minute("11:55", "7"),
            minute("12:31", "7"),
        ),
        make_response(3, "12:30", "A", "<html>"),
        make_response(4, "12:30", "B", None),
        make_chart_response(5, "12:30", "not a target", minute("12:30", "1")),
    ]
    return {
        "logical_time": at("03:25"),
        "responses": save(tmp_path, RESPONSES, responses),
        "master": save(tmp_path, MASTER, [target("A"), target("B")]),
        "staging": f"{tmp_path}/staging",
        "quarantine": f"{tmp_path}/quarantine",
    }


def test_fetch_snapshot_loads_valid_rows_and_reports_error_counts(spark, snapshot):
    assert jobs.fetch_snapshot(spark, **snapshot) == {
        "slot": at("12:30"),
        "targets": 2,
        "fetch_errors": 1,
        "assets_with_rows": 1,
        "no_row": 0,
        "bars": 1,
        "invalid_rows": 1,
        "missing_labels": 6,
    }
    (bar,) = read_stored_rows(spark, snapshot["staging"])
    assert bar[1:] == ("STOCK", "A", at("12:30"), 4, 4, 3, 3, 1, at("12:30"))
    quarantined_rows = read_stored_rows(
        spark, snapshot["quarantine"], "response_id", "reason"
    )
    assert quarantined_rows == [(2, "not_object"), (3, "broken_json"), (4, "no_body")]


def test_failed_fetch_preserves_previous_snapshot(spark, snapshot, tmp_path):
    StoredTable(spark, snapshot["staging"]).replace(spark.range(1))
    with pytest.raises(EmptyInputError, match="no target"):
        jobs.fetch_snapshot(
            spark,
            **snapshot | {"master": save(tmp_path / "idle", MASTER, [target("A", 0)])},
        )
    with pytest.raises(EmptyInputError, match="no rows"):
        jobs.fetch_snapshot(spark, **snapshot | {"logical_time": at("03:30")})
    with pytest.raises(InvalidRowsError, match="element 3 of response 2: not_object"):
        jobs.fetch_snapshot(spark, **snapshot, on_invalid_row="fail")
    assert read_stored_rows(spark, snapshot["staging"]) == [(0,)]


def test_interrupted_incremental_replay_backfills_skipped_runs_and_is_idempotent(
    spark, tmp_path
):
    responses = [
        make_chart_response(1, "10:00", "A", minute("10:00", "1")),
        make_chart_response(
            2, "10:05", "A", minute("10:00", "2"), minute("10:05", "3"), "junk"
        ),
        make_chart_response(
            3,
            "10:15",
            "A",
            minute("10:00", "2"),
            minute("10:05", "4"),
            minute("10:10", "5"),
        ),
        make_chart_response(4, "10:20", "A", minute("10:10", "66")),
    ]
    runs = [
        run(1, "10:00"),
        run(2, "10:05"),
        run(3, "10:15"),
        run(4, "10:20", master_updated=None),
    ]
    paths = {
        "runs": save(tmp_path, RUNS, runs),
        "sessions": save(tmp_path, SESSIONS, [session(19)]),
        "master": save(tmp_path, MASTER, [target("A")]),
        "responses": save(tmp_path, RESPONSES, responses),
        **{
            name: f"{tmp_path}/{name}"
            for name in ["history", "staging", "quarantine", "gate_log"]
        },
    }
    jobs.replay_collection(spark, **paths, last_slot=at("10:05"))
    with stopped_before_publishing(paths["history"]):
        jobs.replay_collection(spark, **paths, first_slot=at("10:10"))
    jobs.replay_collection(spark, **paths, first_slot=at("10:10"))
    folders_before_rerun = StoredTable(spark, paths["history"]).folders
    jobs.replay_collection(spark, **paths)

    assert StoredTable(spark, paths["history"]).folders == folders_before_rerun
    assert read_stored_rows(
        spark, paths["history"], "market_time", "close_price", "created_at"
    ) == [
        (at("10:00"), 2, at("10:05")),
        (at("10:05"), 4, at("10:15")),
        (at("10:10"), 5, at("10:15")),
    ]
    assert (
        read_stored_rows(spark, paths["staging"], "created_at") == [(at("10:15"),)] * 3
    )
    assert read_stored_rows(spark, paths["quarantine"], "response_id") == [(2,)]
    assert read_stored_rows(spark, paths["gate_log"], "allowed") == [
        (False,),
        (True,),
        (True,),
        (True,),
    ]


def test_collection_cycle_refreshes_master_then_collects_prices(spark, tmp_path):
    paths = {
        name: f"{tmp_path}/{name}"
        for name in ["calendar", "master", "staging", "history", "quarantine"]
    }
    paths["universe"] = save(tmp_path, UNIVERSE, [("A",)])
    sessions_path = save(tmp_path, SESSIONS, [session(19)])
    calendar.load_calendar(
        spark, sessions=sessions_path, calendar=paths["calendar"], run_time=at("07:00")
    )

    def run_cycle(slot: str, *responses: tuple, **options) -> dict:
        responses_path = save(tmp_path / slot.replace(":", ""), RESPONSES, responses)
        return run_collection_cycle(
            spark,
            logical_time=run(0, slot)[2],
            responses=responses_path,
            **paths,
            **options,
        )

    listed_asset = {"code": "A", "name": "a"}
    with pytest.raises(EmptyInputError):
        run_cycle("08:10", asset_list(1, "18 08:10", listed_asset))
    assert (
        run_cycle("08:15", asset_list(2, "08:15", listed_asset))["master"]["targets"]
        == 1
    )
    assert run_cycle("08:20") == {
        "slot": at("08:20"),
        "refresh_reason": "asset_master_already_updated_today",
        "window_reason": "outside_market_window",
        "master_reason": "before_ohlcv_window_0900",
    }
    assert (
        run_cycle("09:00", make_chart_response(3, "09:00", "A", minute("09:00", "5")))[
            "history"
        ]["inserted"]
        == 1
    )
    assert read_stored_rows(spark, paths["history"], "asset_code", "close_price") == [
        ("A", 5)
    ]

    run_cycle("15:30", make_chart_response(4, "15:30", "A", minute("15:30", "6")))
    after_close_response = make_chart_response(
        5, "15:35", "A", minute("15:30:40", "7"), minute("15:33", "8")
    )
    assert (
        run_cycle("15:35", after_close_response)["window_reason"]
        == "outside_market_window"
    )
    assert (
        run_cycle("15:35", after_close_response, closing_slot=True)["window_reason"]
        == "closing_correction"
    )
    assert (
        run_cycle("15:40", closing_slot=True)["window_reason"]
        == "outside_market_window"
    )
    close_prices = read_stored_rows(
        spark, paths["history"], "market_time", "close_price"
    )
    assert close_prices == [(at("09:00"), 5), (at("15:30"), 7)]


@pytest.mark.parametrize(
    "logical_time, zone",
    [
        ("2026-06-18T23:25:30-04:00", "Asia/Seoul"),
        ("2026-06-19T10:25:00Z", "Europe/Paris"),
    ],
)
def test_logical_time_with_any_utc_offset_resolves_to_market_slot(
    spark, snapshot, logical_time, zone
):
    options = snapshot | {
        "logical_time": datetime.fromisoformat(logical_time),
        "market_zone": zone,
    }
    assert jobs.fetch_snapshot(spark, **options)["slot"] == at("12:30")


def test_replay_with_ten_minute_interval_matches_individual_runs(spark, tmp_path):
    times = ["09:40", "09:50", "09:55", "10:00", "10:10", "10:20"]
    slots = {"10:00": "00:50", "10:20": "01:10"}
    responses = [
        make_chart_response(n, slot, "A", *(minute(time, str(n + 1)) for time in times))
        for n, slot in enumerate(slots)
    ]
    runs = [
        (n, "scheduled", at(logical_time), at(slot), at("08:10"))
        for n, (slot, logical_time) in enumerate(slots.items())
    ]
    options = {
        "responses": save(tmp_path, RESPONSES, responses),
        "master": save(tmp_path, MASTER, [target("A")]),
    }
    options |= {
        "staging": f"{tmp_path}/staging",
        "quarantine": f"{tmp_path}/quarantine",
        "step": 10,
        "bars": 3,
    }
    for logical_time in slots.values():
        jobs.fetch_snapshot(spark, logical_time=at(logical_time), **options)
        upsert_history(spark, staging=options["staging"], history=f"{tmp_path}/singly")
    options |= {
        "runs": save(tmp_path, RUNS, runs),
        "sessions": save(tmp_path, SESSIONS, [session(19)]),
    }
    jobs.replay_collection(
        spark,
        history=f"{tmp_path}/replayed",
        gate_log=f"{tmp_path}/gate_log",
        **options,
    )

    assert read_stored_rows(spark, tmp_path / "replayed") == read_stored_rows(
        spark, tmp_path / "singly"
    )
    assert [
        row[1]
        for row in read_stored_rows(
            spark, tmp_path / "singly", "market_time", "close_price"
        )
    ] == [1, 1, 2, 2, 2]
    missed_slots_df = gates.find_missed_slots(
        create_df(spark, RUNS, runs),
        create_df(spark, SESSIONS, [session(19)]),
        Schedule(10, 3),
    )
    assert collect_sorted_rows(
        missed_slots_df.filter("NOT needs_backfill"), "slot"
    ) == [(at("09:40"),), (at("09:50"),), (at("10:10"),)]


def test_closing_correction_preserves_bars_of_failed_targets_and_is_idempotent(
    spark, tmp_path
):
    responses = [
        make_chart_response(
            n, "15:30", code, minute("15:20", "1"), minute("15:30", "2")
        )
        for n, code in enumerate("AB")
    ]
    late_elements = [
        minute("15:15", "5"),
        minute("15:20", "1"),
        minute("15:30", "3"),
        minute("15:31", "9"),
    ]
    responses += [
        make_chart_response(2, "15:35", "A", *late_elements),
        make_response(3, "15:35", "B", None),
    ]
    options = {
        "responses": save(tmp_path, RESPONSES, responses),
        "master": save(tmp_path, MASTER, map(target, "AB")),
    }
    options |= {
        "history": f"{tmp_path}/history",
        "quarantine": f"{tmp_path}/quarantine",
    }
    jobs.correct_closing_bars(spark, logical_time=at("06:25"), **options)
    corrected_df = jobs.correct_closing_bars(spark, logical_time=at("06:30"), **options)
    assert collect_sorted_rows(
        corrected_df,
        "market_time",
        "close_price",
        "created_at",
        "merge_action",
        "previous_close",
    ) == [
        (at("15:15"), 5, at("15:35"), "insert", None),
        (at("15:20"), 1, at("15:30"), "unchanged", 1),
        (at("15:30"), 3, at("15:35"), "update", 2),
    ]
    jobs.correct_closing_bars(spark, logical_time=at("06:30"), **options)
    assert (
        StoredTable(spark, options["history"]).version == 2
        and len(read_stored_rows(spark, options["history"])) == 5
    )
    assert read_stored_rows(spark, options["quarantine"], "response_id") == [(3,)]
