"""Tests for data quality checks, lake migration, retention, the data mart, exports and listings."""

import json
from datetime import date
from pathlib import Path

import pytest

from candleworks.errors import JobError
from candleworks.plans.quality.gaps import compute_gap_ratios
from candleworks.plans.quality.gate import load_with_quarantine
from candleworks.plans.warehouse import (
    listing,
    migration,
    performance,
    publish,
    reconcile,
)
from candleworks.sources.tables import CHANGES, EVENTS, HISTORY, LAKE, MASTER, SESSIONS
from tests.helpers import at, create_df, collect_sorted_rows, save, read_stored_rows
from tests.rows import bar, make_signal_event, session, target


def make_june_dates(*days: int) -> list[date]:
    return [date(2026, 6, day) for day in days]


def test_day_expires_exactly_at_end_of_day_plus_retention_period():
    assert migration.find_expired_days(
        make_june_dates(15, 16, 17), at("00:00"), 48
    ) == make_june_dates(15, 16)
    assert migration.find_expired_days(
        make_june_dates(15, 16, 17), at("18 23:59"), 48
    ) == make_june_dates(15)
    with pytest.raises(ValueError, match="negative"):
        migration.find_expired_days([], at("00:00"), -1)


def test_gap_ratios_adjust_for_late_open_and_ignore_off_grid_timestamps(spark):
    bars = [
        bar("A", time, 1.0)
        for time in [
            "18 09:00",
            "18 15:30",
            "09:00",
            "09:00",
            "09:02",
            "15:25",
            "15:30",
        ]
    ]
    sessions_df = create_df(
        spark, SESSIONS, [session(17), session(18, "10:00:00"), session(19)]
    )
    targets_df = create_df(
        spark, "asset_type string, asset_code string", [("STOCK", "A"), ("STOCK", "B")]
    )
    bar_counts = collect_sorted_rows(
        compute_gap_ratios(create_df(spark, HISTORY, bars), targets_df, sessions_df),
        "asset_code",
        "expected",
        "observed",
    )
    assert bar_counts == [("A", 66, 1), ("A", 78, 2), ("B", 66, 0), ("B", 78, 0)]


def test_quarantine_load_overwrites_loaded_days_in_both_tables(spark, tmp_path):
    valid_bar = bar("A", "10:00", 0.01, volume=0)
    invalid_bar = bar("B", "10:00", 0.0)
    output_paths = {
        name: f"{tmp_path}/{name}" for name in ["lake", "quarantine", "report"]
    }
    load_with_quarantine(
        spark,
        history=save(tmp_path, HISTORY, [valid_bar, invalid_bar, invalid_bar]),
        **output_paths,
    )
    assert (
        read_stored_rows(spark, output_paths["quarantine"], "reasons")
        == [("duplicate,range",)] * 2
    )
    assert read_stored_rows(
        spark, output_paths["report"], "source_rows", "clean_rows", "bad_rows"
    ) == [(3, 1, 2)]

    load_with_quarantine(
        spark, history=save(tmp_path / "mended", HISTORY, [valid_bar]), **output_paths
    )
    assert read_stored_rows(spark, output_paths["lake"]) == [valid_bar]
    assert read_stored_rows(spark, output_paths["quarantine"]) == []


def test_checksums_detect_shifted_nulls_and_differing_duplicate_rows(spark):
    base_bar = bar("A", "1 10:00", 1.0)
    history_rows = [
        (*base_bar[:3], None, *base_bar[4:]),
        *[bar("A", "2 10:00", 1.0)] * 2,
        bar("A", "3 10:00", None),
    ]
    lake_rows = [
        (*base_bar[:4], None, *base_bar[5:]),
        *[bar("B", "2 10:00", 1.0)] * 2,
        bar("A", "3 10:00", None),
    ]
    comparison_df = reconcile.compare_days(
        create_df(spark, HISTORY, history_rows), create_df(spark, LAKE, lake_rows)
    )
    assert [row[-1] for row in collect_sorted_rows(comparison_df)] == [
        "differs",
        "differs",
        "agrees",
    ]


def test_partial_mart_rebuild_preserves_other_days_and_their_dimensions(
    spark, tmp_path
):
    paths = {
        "lake": save(
            tmp_path, LAKE, [bar("A", "18 09:55", 9.0), bar("A", "18 15:30", 12.0)]
        ),
        "master": save(tmp_path, MASTER, [target("A")]),
        "mart": f"{tmp_path}/mart",
    }
    fills = [
        make_signal_event(1, 1, "fill", "18 10:00", 2),
        make_signal_event(2, 2, "fill", "10:00", 5, code="B"),
    ]
    performance.build_performance_mart(
        spark, events=save(tmp_path, EVENTS, fills), **paths
    )
    corrected_events_path = save(
        tmp_path / "corrected",
        EVENTS,
        [make_signal_event(3, 3, "fill", "10:00", 7, code="C", account=2)],
    )
    performance.build_performance_mart(
        spark, events=corrected_events_path, first_day=date(2026, 6, 19), **paths
    )
    facts_df = performance.read_performance(spark, paths["mart"])
    metrics = collect_sorted_rows(
        facts_df, "bought", "asset_name", "slippage", "day_profit"
    )
    assert metrics == [(2, "name of A", 2, 4), (7, None, None, None)]
    assert read_stored_rows(spark, tmp_path / "mart/accounts") == [(1,), (2,)]


def test_publishing_is_idempotent(spark, tmp_path):
    lake_path = save(
        tmp_path, LAKE, [bar("A", "18 10:00", 1.0), bar("A", "10:00", 2.0)]
    )
    master_path = save(tmp_path, MASTER, [target("A")])
    changes_path = save(tmp_path, CHANGES, [])
    output_paths = {"facts": f"{tmp_path}/facts", "unmatched": f"{tmp_path}/unmatched"}
    for _ in range(2):
        export = publish.export_bars(
            spark,
            lake=lake_path,
            master=master_path,
            root=str(tmp_path),
            prefix="/out/",
            key="bars/",
        )
        report = publish.load_price_facts(
            spark, lake=lake_path, changes=changes_path, **output_paths
        )
    assert (export["location"], len(export["folders"])) == (f"{tmp_path}/out/bars", 2)
    for export_path in (export["location"], export["previous"]):
        lines = [
            line
            for file in Path(export_path).rglob("*.json")
            for line in file.read_text().splitlines()
        ]
        assert sorted(json.loads(line)["close_price"] for line in lines) == [1, 2]
    assert read_stored_rows(spark, output_paths["facts"], "close") == [(1,), (2,)]
    with pytest.raises(JobError, match="other than an export"):
        publish.export_bars(
            spark, lake=lake_path, master=master_path, root=str(tmp_path), key="facts"
        )
    assert (
        report["assets_without_id"],
        read_stored_rows(spark, output_paths["unmatched"]),
    ) == (1, [("STOCK", "A", 2)])


def test_listing_queries_prevent_sql_injection(spark, tmp_path):
    lake_path = save(
        tmp_path, LAKE, [bar("A", "10:00", 1.0, volume=9), bar("B", "10:00", 2.0)]
    )
    options = {
        "lake": lake_path,
        "first_day": date(2026, 6, 19),
        "last_day": date(2026, 6, 19),
        "limit": 1,
    }
    highest_close_df = listing.list_bars(
        spark, asset_type="STOCK", ranked_by="close_price", **options
    )
    assert collect_sorted_rows(highest_close_df, "list_rank", "asset_code") == [
        (1, "B")
    ]
    # These SQL injection payloads are synthetic test inputs.
    assert listing.list_bars(spark, asset_type="x' OR '1' = '1", **options).isEmpty()
    with pytest.raises(ValueError, match="plain identifier"):
        listing.list_bars(
            spark, asset_type="STOCK", ranked_by="volume; DROP TABLE bars", **options
        )
    lookup_options = {"lake": lake_path, "asset_type": "STOCK", "asset_code": "A"}
    assert [
        listing.find_bar(spark, **lookup_options, market_time=at(time)).count()
        for time in ("10:00", "10:05")
    ] == [1, 0]
