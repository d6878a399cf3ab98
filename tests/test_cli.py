"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from candleworks.cli import JOBS, main
from candleworks.sources.tables import LAKE, SESSIONS
from tests.helpers import save, read_stored_rows
from tests.rows import bar, session


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_help_lists_options(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__.replace("_", "-"), "--help"])
    assert "--" in capsys.readouterr().out


def test_load_calendar_rejects_negative_years_and_reports_date_range(
    spark, tmp_path, capsys
):
    sessions_path = save(tmp_path, SESSIONS, [session(18), session(19)])
    calendar_path = tmp_path / "calendar"
    command = [
        "load-calendar",
        "--sessions",
        sessions_path,
        "--calendar",
        str(calendar_path),
        "--run-time",
        "2026-06-19T07:00",
    ]
    assert main([*command, "--years-back", "-1"], spark) == 1
    assert (
        "must not be negative" in capsys.readouterr().err and not calendar_path.exists()
    )

    assert main([*command, "--years-back", "0", "--years-forward", "0"], spark) == 0
    assert json.loads(capsys.readouterr().out) == {
        "first_day": "2026-01-01",
        "last_day": "2026-12-31",
        "rows": 365,
        "open_days": 2,
        "closed_days": 363,
    }


def test_run_query_executes_named_query_and_writes_result(
    spark, odd_dir, tmp_path, capsys
):
    command = [
        "run-query",
        "--data-dir",
        odd_dir,
        "--output",
        f"{tmp_path}/result",
        "--name",
    ]
    assert main([*command, "absent"], spark) == 1
    assert main([*command, "universe_coverage"], spark) == 0
    assert "not_listed" in capsys.readouterr().out
    assert ("7777", "not_listed") in read_stored_rows(
        spark, tmp_path / "result", "asset_code", "status"
    )


def test_list_bars_can_write_more_rows_than_it_displays(spark, tmp_path):
    lake_path = save(
        tmp_path, LAKE, [bar(str(code), "10:00", 1.0) for code in range(70)]
    )
    command = [
        "list-bars",
        "--lake",
        lake_path,
        "--asset-type",
        "STOCK",
        "--limit",
        "60",
        "--output",
        f"{tmp_path}/listed",
    ]
    assert (
        main([*command, "--first-day", "2026-06-19", "--last-day", "2026-06-19"], spark)
        == 0
    )
    assert len(read_stored_rows(spark, tmp_path / "listed")) == 60


def test_missing_input_reports_one_line_error(spark, tmp_path, capsys):
    assert (
        main(
            [
                "upsert-history",
                "--staging",
                f"{tmp_path}/absent",
                "--history",
                f"{tmp_path}/history",
            ],
            spark,
        )
        == 1
    )
    assert "candleworks: [PATH_NOT_FOUND]" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        job.__name__ for job in JOBS if job.__name__.replace("_", "-") not in readme
    ] == []
