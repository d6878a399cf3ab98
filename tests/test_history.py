"""Tests for upserts, insert-only loads and backfills of the history table."""

from datetime import date

import pytest

from candleworks.plans.history import jobs
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import HISTORY, MASTER, QUOTES, SESSIONS, STAGING
from tests.helpers import (
    at,
    collect_sorted_rows,
    save,
    stopped_before_publishing,
    read_stored_rows,
)
from tests.rows import bar, quote, session, staged, target

STORED_BARS = [
    bar("A", "17 10:00", 1.0),
    bar("A", "18 10:00", 2.0, volume=None),
    bar("A", "10:00", 3.0),
]
STAGED_BARS = [
    staged(1, "A", "18 10:00", 2.0, volume=None),
    staged(2, "A", "10:00", 4.0),
    staged(3, "A", "10:00", 5.0),
    staged(4, "A", "1 10:00", 6.0),
    staged(5, "A", "1 10:00", 7.0),
]


def store(spark, base_dir, bars) -> str:
    jobs.import_bars(
        spark, bars=save(base_dir, HISTORY, bars), table=f"{base_dir}/history"
    )
    return f"{base_dir}/history"


def list_history_files(spark, history_path, *days) -> list[str]:
    return sorted(
        StoredTable(spark, history_path)
        .read([date(2026, 6, day) for day in days] or None)
        .inputFiles()
    )


@pytest.mark.parametrize(
    "policy, stamp", [("last_changed", "16:00"), ("first_seen", "10:00")]
)
def test_upsert_modifies_only_changed_rows_and_partitions(
    spark, tmp_path, policy, stamp
):
    history_path = store(spark, tmp_path, STORED_BARS)
    staging_path = save(tmp_path, STAGING, STAGED_BARS)
    unchanged_files = list_history_files(spark, history_path, 17, 18)
    result = jobs.upsert_history(
        spark, staging=staging_path, history=history_path, created_at=policy
    )
    assert result.report == {
        "staged": 3,
        "inserted": 1,
        "updated": 1,
        "days_written": [date(2026, 6, 1), date(2026, 6, 19)],
        "days_added": [date(2026, 6, 1)],
    }
    assert collect_sorted_rows(
        result.merged, "close_price", "created_at", "merge_action"
    ) == [
        (1, at("17 10:00"), "kept"),
        (2, at("18 10:00"), "unchanged"),
        (5, at(stamp), "update"),
        (7, at("16:00"), "insert"),
    ]
    assert read_stored_rows(spark, history_path) == collect_sorted_rows(
        result.merged.drop("merge_action")
    )
    assert list_history_files(spark, history_path, 17, 18) == unchanged_files
    assert sorted(result.merged.inputFiles()) == list_history_files(spark, history_path)


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    paths = {
        "history": store(spark, tmp_path, STORED_BARS),
        "staging": save(tmp_path, STAGING, STAGED_BARS),
    }
    with stopped_before_publishing(paths["history"]):
        jobs.upsert_history(spark, **paths)
    assert read_stored_rows(spark, paths["history"]) == STORED_BARS
    assert jobs.upsert_history(spark, **paths).report["updated"] == 1
    files = list_history_files(spark, paths["history"])
    rerun_report = jobs.upsert_history(spark, **paths).report
    assert (
        rerun_report["inserted"],
        rerun_report["updated"],
        list_history_files(spark, paths["history"]),
    ) == (0, 0, files)


def test_upsert_moves_updated_bar_to_correct_partition(spark, tmp_path):
    history_path = store(
        spark, tmp_path, [(*bar("A", "10:00", 3.0)[:8], date(2026, 6, 5), 0, None)]
    )
    jobs.upsert_history(
        spark, staging=save(tmp_path, STAGING, STAGED_BARS[1:2]), history=history_path
    )
    assert read_stored_rows(spark, history_path, "close_price", "partition_date") == [
        (4, date(2026, 6, 19))
    ]


def test_first_upsert_creates_history_table(spark, tmp_path):
    jobs.upsert_history(
        spark,
        staging=save(tmp_path, STAGING, STAGED_BARS),
        history=f"{tmp_path}/history",
    )
    assert read_stored_rows(spark, tmp_path / "history", "close_price") == [
        (2,),
        (5,),
        (7,),
    ]


def test_insert_only_load_preserves_existing_bars(spark, tmp_path):
    paths = {
        "history": store(spark, tmp_path, STORED_BARS),
        "staging": save(tmp_path, STAGING, STAGED_BARS),
    }
    files = list_history_files(spark, paths["history"])
    assert collect_sorted_rows(
        jobs.insert_missing_bars(spark, **paths), "close_price"
    ) == [(6,)]
    assert jobs.insert_missing_bars(spark, **paths).isEmpty()
    assert list_history_files(spark, paths["history"], 17, 18, 19) == files


def test_backfill_updates_only_its_date_range_and_is_idempotent(spark, tmp_path):
    quotes = [
        quote(1, "A", "09:58", "14:00", 8.0),
        quote(2, "A", "15:24", "15:24", 9.0),
        quote(3, "A", "18 10:00", "18 10:00", 9.0),
        quote(4, "B", "10:00", "10:00", 9.0),
    ]
    options = {
        "quotes": save(tmp_path, QUOTES, quotes),
        "master": save(tmp_path, MASTER, [target("A")]),
        "sessions": save(tmp_path, SESSIONS, [session(18), session(19)]),
        "history": store(spark, tmp_path, STORED_BARS),
        "first_day": date(2026, 6, 19),
    }
    assert (
        jobs.backfill_history(spark, **options, run_time=at("20:00")).report["updated"]
        == 1
    )
    assert (
        jobs.backfill_history(spark, **options, run_time=at("21:00")).report[
            "days_written"
        ]
        == []
    )
    assert read_stored_rows(spark, options["history"], "close_price") == [
        (1,),
        (2,),
        (8,),
    ]
