"""Helpers for building small test tables and comparing results against reference SQL."""

import importlib
import io
import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from candleworks.queries import QUERIES
from candleworks.sources.folders import Folder
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import Source

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    """Parse a June 2026 timestamp such as '22 09:05' or '09:05'. The day defaults to Friday the 19th."""
    day, _, time_of_day = text.rpartition(" ")
    return datetime.fromisoformat(f"2026-06-{int(day or 19):02d} {time_of_day}")


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, schema: str | Source, rows: Iterable[Sequence]
) -> DataFrame:
    schema_ddl = schema if isinstance(schema, str) else schema.schema
    return spark.createDataFrame(_to_arrow_table(schema_ddl, rows), schema_ddl)


def save(data_dir: Path, source: Source, rows: Iterable[Sequence]) -> str:
    """Write an input table to `data_dir` and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(source.schema, rows), source.path(str(data_dir)))
    return source.path(str(data_dir))


def corrupt_file(path: str) -> None:
    """Zero out a file, preserving its size and timestamps, so that any job that reads it fails."""
    original_stat = os.stat(path)
    Path(path).write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def _sort_key(row: Sequence) -> list:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return [
        non_floats,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_stored_rows(
    spark: SparkSession, location: str | Path, *columns: str
) -> list[tuple]:
    return collect_sorted_rows(StoredTable(spark, str(location)).read(), *columns)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a job's process being killed."""


@contextmanager
def stopped_before_publishing(location: str | Path) -> Iterator[None]:
    """Inject a crash between writing a table's files and committing them, and assert that the enclosed job fails."""
    original_publish = Folder.publish_text

    def publish_or_crash(folder: Folder, name: str, text: str) -> bool:
        if folder.location == f"{location}/_versions":
            raise SimulatedCrash("stopped before publishing")
        return original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped before publishing"
        ):
            yield


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB on in-memory copies of the tables. Direct Parquet scans would use statistics that omit NaN."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                conn.execute(
                    f"CREATE TABLE {table_path.stem} AS SELECT * FROM '{table_path}'"
                )
        return conn.sql(sql).to_arrow_table()


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a standard query, or None if it has no exact SQL equivalent."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"),
        f"{name.upper()}_SQL",
        None,
    )


def _to_comparable_rows(table: pa.Table) -> Iterable[tuple]:
    columns = table.to_pydict()
    if "details" in columns:
        columns["details"] = [
            json.dumps(json.loads(text), sort_keys=True) for text in columns["details"]
        ]
    return zip(*columns.values(), strict=True)


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"got {actual.schema}, expected {expected.schema}"
    assert_same_rows(_to_comparable_rows(actual), _to_comparable_rows(expected))
    return actual.num_rows
