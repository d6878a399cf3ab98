"""Test stored tables, JSON Lines I/O, stored queries and the shared folder."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from candleworks.errors import ConcurrentWriteError, EmptyInputError, JobError
from candleworks.plans.warehouse.upkeep import compact_table
from candleworks.scratch import create_scratch_folder, get_shared_folder
from candleworks.sources.folders import object_location
from candleworks.sources.json_lines import read_json_lines, write_json_lines
from candleworks.sources.stored import StoredTable
from tests.helpers import (
    at,
    create_df,
    collect_sorted_rows,
    stopped_before_publishing,
    read_stored_rows,
)

SCHEMA = "id int, name string, day date"
MONDAY, TUESDAY, WEDNESDAY = (date(2026, 6, day) for day in (15, 16, 17))
ROWS = [(1, "a", MONDAY), (2, "b", TUESDAY)]


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, f"{tmp_path}/table", partition_by="day")
    stored_table.replace(create_df(spark, SCHEMA, ROWS))
    return stored_table


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    snapshot_df = table.read()
    table.replace(create_df(spark, SCHEMA, [(3, "c", WEDNESDAY)]))
    assert collect_sorted_rows(snapshot_df) == ROWS
    assert read_stored_rows(spark, table.location) == [(3, "c", WEDNESDAY)]


def test_interrupted_or_rejected_write_leaves_table_unchanged(spark, table):
    with stopped_before_publishing(table.location):
        table.replace(create_df(spark, SCHEMA, [(3, "c", MONDAY)]))
    with pytest.raises(EmptyInputError):
        table.replace(create_df(spark, SCHEMA, []), allow_empty=False)
    assert read_stored_rows(spark, table.location) == ROWS


def test_second_concurrent_writer_is_rejected(spark, table):
    StoredTable(spark, table.location).drop_days([MONDAY])
    with pytest.raises(ConcurrentWriteError):
        table.drop_days([TUESDAY])
    assert read_stored_rows(spark, table.location) == ROWS[1:]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    monday_files = table.read([MONDAY]).inputFiles()
    table.upsert(
        create_df(spark, SCHEMA, [(2, "moved", WEDNESDAY)]),
        ["id"],
        moved_from=[TUESDAY],
    )
    assert collect_sorted_rows(table.read()) == [ROWS[0], (2, "moved", WEDNESDAY)]
    assert table.days() == [MONDAY, WEDNESDAY]
    assert table.read([MONDAY]).inputFiles() == monday_files


def test_appends_are_idempotent(spark, table):
    for _ in range(2):
        table.append_once(create_df(spark, SCHEMA, [(3, "c", MONDAY)]), batch_id=0)
        table.append_new(
            create_df(spark, SCHEMA, [(1, "again", MONDAY), (4, "d", MONDAY)]), ["id"]
        )
    assert read_stored_rows(spark, table.location, "name") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


@pytest.mark.parametrize("partition_by, folders", [("day", 2), (None, 1)])
def test_compaction_preserves_rows_and_batch_progress(
    spark, tmp_path, partition_by, folders
):
    for batch_id in range(3):
        StoredTable(spark, str(tmp_path), partition_by).append_once(
            create_df(spark, SCHEMA, ROWS), batch_id
        )
    assert compact_table(spark, table=str(tmp_path)) == {
        "folders_before": 3 * folders,
        "folders": folders,
    }
    assert read_stored_rows(spark, tmp_path) == sorted(ROWS * 3) and StoredTable(
        spark, str(tmp_path)
    ).has_applied(2)


def test_dropped_partitions_are_listed_for_cleanup_but_not_deleted(table):
    table.drop_days([MONDAY])
    (dropped_path,) = table.retired_folders()
    assert dropped_path.endswith("day=2026-06-15") and any(
        Path(dropped_path).glob("*.parquet")
    )


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table is stored"):
        StoredTable(spark, f"{tmp_path}/nothing").read()


def test_json_lines_round_trip_is_lossless(spark, tmp_path):
    schema = "code string, time timestamp_ntz, volume bigint"
    rows = [(None, None, None), ('007, "한글"\n', at("09:00:00.000001"), 2**63 - 1)]
    write_json_lines(create_df(spark, schema, rows), f"{tmp_path}/out")
    assert (
        collect_sorted_rows(read_json_lines(spark, f"{tmp_path}/out", schema)) == rows
    )
    assert any(
        "한글" in file.read_text(encoding="utf-8")
        for file in (tmp_path / "out").glob("*.json")
    )


def test_json_lines_support_very_long_strings(spark, tmp_path):
    write_json_lines(
        spark.sql("SELECT repeat('x', 21000000) AS body"), f"{tmp_path}/out"
    )
    assert read_json_lines(spark, f"{tmp_path}/out", "body string").selectExpr(
        "length(body)"
    ).first() == (21_000_000,)


def test_object_location_strips_extra_slashes_around_segments():
    assert object_location("s3a://bucket/", "/a/b/", "/c/") == "s3a://bucket/a/b/c"
    assert object_location("/data", "", "c") == "/data/c"


def test_scratch_folder_is_created_under_configured_shared_folder(spark, tmp_path):
    get_shared_folder(spark)
    with patch.object(type(spark.conf), "get", return_value=str(tmp_path)):
        assert Path(create_scratch_folder(spark, "work")).parent == tmp_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
