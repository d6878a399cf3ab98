"""Test that recurring jobs neither shadow existing tables nor read unrelated date partitions."""

from datetime import date
from pathlib import Path

import pytest
from candleworks.plans.collector.jobs import fetch_snapshot
from candleworks.sources.tables import (
    EVENTS,
    HISTORY,
    LAKE,
    MASTER,
    QUOTES,
    RESPONSES,
    SESSIONS,
    STAGING,
)
from tests.helpers import at, create_df, save, corrupt_file
from tests.rows import bar, make_chart_response, minute, session, target

OLD_BARS = [bar("A", "1 10:00", 1.0), bar("B", "10:00", 2.0)]
WRONG_PARTITION_BAR = (*bar("A", "10:00", 3.0)[:8], date(2026, 6, 5), 0, None)


def create_plain_table(spark, base_dir: Path, *partition_by: str) -> str:
    create_df(spark, HISTORY, OLD_BARS).write.partitionBy(*partition_by).parquet(
        f"{base_dir}/plain"
    )
    return f"{base_dir}/plain"


def create_partitioned_landing_dir(base_dir: Path, source, rows: list) -> str:
    """Create a landing directory with `rows` in the 2026-06-19 partition and a corrupt file in the previous day's."""
    corrupt_file(
        save(base_dir / source.name / f"{source.day_folder}=2026-06-18", source, [])
    )
    save(base_dir / source.name / f"{source.day_folder}=2026-06-19", source, rows)
    return f"{base_dir}/{source.name}"


def test_snapshot_reads_only_its_date_partition(spark, tmp_path):
    responses_path = create_partitioned_landing_dir(
        tmp_path,
        RESPONSES,
        [make_chart_response(1, "10:00", "A", minute("10:00", "5"))],
    )
    output_paths = {
        "staging": f"{tmp_path}/staging",
        "quarantine": f"{tmp_path}/quarantine",
    }
    master_path = save(tmp_path, MASTER, [target("A")])
    assert (
        fetch_snapshot(
            spark,
            logical_time=at("00:55"),
            responses=responses_path,
            master=master_path,
            **output_paths,
        )["bars"]
        == 1
    )
