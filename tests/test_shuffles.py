"""Test which data the jobs shuffle and that edge-case rows are handled correctly. All responses are synthetic."""

import io
import re
from collections.abc import Iterator
from contextlib import redirect_stdout
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from candleworks.plans.collector import jobs
from candleworks.plans.trading.events import deduplicate_signals
from candleworks.plans.trading.execution import compute_forward_returns
from candleworks.queries import QUERIES
from candleworks.session import changed_settings
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import EVENTS, LAKE, MASTER, RESPONSES, RUNS, SESSIONS
from tests.helpers import (
    at,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    save,
    read_stored_rows,
)
from tests.rows import (
    bar,
    make_chart_response,
    make_signal_event,
    minute,
    make_response,
    run,
    session,
    target,
)
from tests.test_plans import SKEW_JOIN_CONF

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the query plan."""
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", explain_output.getvalue()
    )
    return [set(re.findall(r"(\w+)#\d", columns)) for columns in exchange_inputs]


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    with changed_settings(
        df.sparkSession, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        df.collect()
    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


@pytest.fixture
def shuffles(spark) -> Iterator[list[set[str]]]:
    """Record `get_shuffled_columns` for every DataFrame checkpointed or written to a `StoredTable` during a test."""
    shuffled_columns = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = StoredTable._write

    def record_shuffles(df):
        shuffled_columns.extend(get_shuffled_columns(df))
        return df

    with (
        changed_settings(spark, NO_BROADCAST_CONF),
        patch.object(
            df_class, "checkpoint", lambda df: original_checkpoint(record_shuffles(df))
        ),
        patch.object(
            StoredTable,
            "_write",
            lambda table, df, *args, **kwargs: original_write(
                table, record_shuffles(df), *args, **kwargs
            ),
        ),
    ):
        yield shuffled_columns


def replay(
    spark: SparkSession, base_dir: Path, responses: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Replay collection of the 10:00 slot for targets A, B and C, and return the history and quarantine rows."""
    jobs.replay_collection(
        spark,
        runs=save(base_dir, RUNS, [run(1, "10:00"), run(2, "10:00")]),
        sessions=save(base_dir, SESSIONS, [session(19)]),
        master=save(base_dir, MASTER, [target(code) for code in "ABC"]),
        responses=save(base_dir, RESPONSES, responses),
        **{
            name: f"{base_dir}/{name}"
            for name in ["history", "staging", "quarantine", "gate_log"]
        },
    )
    return (
        read_stored_rows(
            spark, base_dir / "history", "asset_code", "close_price", "volume"
        ),
        read_stored_rows(
            spark, base_dir / "quarantine", "response_id", "reason", "content"
        ),
    )


def test_replay_shuffles_bodies_once_and_builds_bars_without_extra_shuffle(
    spark, tmp_path, shuffles
):
    replay(
        spark, tmp_path, [make_chart_response(1, "10:00", "A", minute("10:00", "5"), 7)]
    )
    assert sum("body" in columns for columns in shuffles) == 1
    assert not any({"response_id", "market_time"} <= columns for columns in shuffles)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.parametrize("few_targets", [True, False])
def test_replay_uses_latest_successful_response_regardless_of_target_count(
    spark, tmp_path, few_targets
):
    responses = [
        make_chart_response(1, "10:00", "A", minute("10:00", "4"), 6),
        make_chart_response(2, "10:00", "A", minute("10:00", "5"), 7),
        make_response(3, "10:00", "A", None),
        make_chart_response(4, "10:00", "B"),
        make_response(5, "10:00", "C", ""),
        make_chart_response(6, "10:00", None, minute("10:00", "8")),
        make_chart_response(7, "10:00", "unlisted", minute("10:00", "8")),
        make_chart_response(8, "10:05", "A", minute("10:00", "9")),
    ]
    with patch.object(jobs, "is_small", return_value=few_targets):
        history, quarantine = replay(spark, tmp_path, responses)
    assert history == [("A", 5, 1)]
    assert quarantine == [(2, "not_object", "7"), (3, "no_body", None)]


def test_replay_distinguishes_responses_with_duplicate_ids(spark, tmp_path):
    duplicate = make_chart_response(1, "10:00", "A", minute("10:00", "5"), 7)
    attempts = [
        make_chart_response(2, "10:00", "B", minute("09:55", "3")),
        make_chart_response(3, "10:00", "B", minute("10:00", "4")),
    ]
    responses = [
        duplicate,
        duplicate,
        *attempts,
        make_chart_response(2, "10:00", "C", minute("10:00", "6")),
    ]
    assert replay(spark, tmp_path, responses) == (
        [("A", 5, 1), ("B", 4, 1), ("C", 6, 1)],
        [(1, "not_object", "7")] * 2,
    )


def test_replay_ingests_response_with_null_id(spark, tmp_path):
    _, *other_fields = make_chart_response(1, "10:00", "A", minute("10:00", "5"))
    assert replay(spark, tmp_path, [(None, *other_fields)]) == ([("A", 5, 1)], [])


def test_replay_writes_no_rows_for_empty_input(spark, tmp_path):
    assert replay(spark, tmp_path, []) == ([], [])


def test_forward_returns_shuffle_per_horizon_rows_only_twice(spark):
    signals_df = create_df(
        spark,
        EVENTS,
        [make_signal_event(i, i, "signal", f"10:00:{i:02d}", 1) for i in range(50)],
    )
    counts = count_shuffled_rows(
        compute_forward_returns(
            signals_df, create_df(spark, LAKE, [bar("A", "10:00", 10.0)])
        )
    )
    assert sorted(count for count in counts if count > 50) == [4 * 50, 4 * 50 + 1]


def test_forward_returns_scan_bars_once_and_do_not_broadcast_signals(spark, data_dir):
    returns_df = QUERIES["signal_forward_returns"](spark, data_dir)
    assert re.findall(r"(\w+Join) \[.*event_time", get_query_plan(returns_df)) == [
        "SortMergeJoin"
    ]
    returns_df.collect()
    assert (
        get_query_plan(returns_df).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_forward_returns_distribute_skewed_signals_across_partitions(spark):
    skewed_signals_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id AS signal_id",
        "'STOCK' AS asset_type",
        "'A' AS asset_code",
        "'BUY' AS side",
        "TIMESTAMP_NTZ '2026-06-19 10:00' AS event_time",
    )
    with changed_settings(spark, SKEW_JOIN_CONF):
        returns_df = compute_forward_returns(
            skewed_signals_df, create_df(spark, LAKE, [bar("A", "10:00", 10.0)])
        )
        partition_ids = (
            returns_df.selectExpr("*", "spark_partition_id() AS task").toPandas().task
        )
    assert (
        len(partition_ids) == 60_000
        and partition_ids.value_counts(normalize=True).max() < 0.3
    )


def test_forward_returns_cap_exit_at_last_bar_before_midnight(spark):
    closes = {
        "18 23:45": 10.0,
        "18 23:59:59.999999": 11.0,
        "19 00:00": 20.0,
        "19 00:05": 30.0,
    }
    signals = [
        make_signal_event(i, i, "signal", time, 1)
        for i, time in enumerate(["18 23:50", "19 00:00", "20 00:00"])
    ]
    bars_df = create_df(
        spark, LAKE, [bar("A", time, close) for time, close in closes.items()]
    )
    returns_df = compute_forward_returns(
        create_df(spark, EVENTS, signals), bars_df, horizons=(5, 3000)
    )
    assert collect_sorted_rows(
        returns_df, "signal_id", "horizon_minutes", "entry_close", "exit_close"
    ) == [
        (0, 5, 10, None),
        (0, 3000, 10, 11),
        (1, 5, 20, 30),
        (1, 3000, 20, 30),
    ]


def test_forward_returns_handle_nulls_duplicates_and_empty_inputs(spark):
    event_rows = [
        (1, 1, "A", "BUY", at("10:00")),
        (1, 1, "A", "BUY", at("10:00")),
        (2, 1, "A", "SELL", at("10:05")),
        (3, None, "A", "SELL", at("10:00")),
        (4, 4, None, "BUY", at("10:00")),
        (5, 5, "A", None, at("10:00")),
        (6, 6, "A", "BUY", None),
        (7, 7, "A", "BUY", at("09:00")),
    ]
    bar_rows = [
        ("A", None, 1.0),
        ("A", at("10:00"), 10.0),
        ("A", at("10:05"), 11.0),
        ("A", at("10:05"), 12.0),
        ("A", at("10:10"), None),
        ("A", at("10:15"), float("nan")),
        (None, at("10:00"), 2.0),
    ]
    events_df = create_df(
        spark,
        "event_id bigint, signal_id bigint, asset_code string, side string, event_time timestamp_ntz",
        event_rows,
    )
    signals_df = deduplicate_signals(
        events_df.selectExpr("*", "'signal' AS event_kind", "'STOCK' AS asset_type")
    )
    bars_df = create_df(
        spark,
        "asset_code string, market_time timestamp_ntz, close_price double",
        bar_rows,
    )
    bars_df = bars_df.selectExpr("*", "'STOCK' AS asset_type")
    expected = [(None, 30, "SELL", 10, 12, -0.2), (1, 30, "BUY", 10, 12, 0.2)]
    assert (
        collect_sorted_rows(compute_forward_returns(signals_df, bars_df, horizons=[30]))
        == expected
    )
    assert (
        collect_sorted_rows(compute_forward_returns(signals_df.limit(0), bars_df))
        == collect_sorted_rows(compute_forward_returns(signals_df, bars_df.limit(0)))
        == []
    )
