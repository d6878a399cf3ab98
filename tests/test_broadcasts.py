"""Tests that the collector never broadcasts responses or bars. The malformed responses are synthetic."""

import re
from collections.abc import Iterator
from itertools import takewhile
from unittest.mock import patch

import pytest

from candleworks.operators.keyed import broadcast_or_shuffle
from candleworks.plans.collector.jobs import replay_collection
from candleworks.queries import QUERIES
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import MASTER, RESPONSES, RUNS, SESSIONS
from tests.helpers import get_query_plan, collect_sorted_rows, save, read_stored_rows
from tests.rows import make_chart_response, minute, run, session, target

LARGE_TABLE_COLUMNS = {"response_id", "body", "market_time"}


def get_broadcast_columns(*plans: str) -> set[str]:
    """Return the column names that appear under any BroadcastExchange node in the given plans."""
    lines = "\n".join(plans).splitlines()
    columns = set()
    for index, line in enumerate(lines):
        if (depth := line.find("BroadcastExchange")) >= 0:
            subtree_lines = takewhile(
                re.compile(rf"[ :]{{{depth}}}").match, lines[index + 1 :]
            )
            columns.update(re.findall(r"(\w+)#\d", " ".join(subtree_lines)))
    return columns


@pytest.fixture
def plans(spark) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed or written to a stored table during a test."""
    captured_plans = []
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = StoredTable._write

    def record_plan(df):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    with (
        patch.object(df_class, "checkpoint", lambda df: checkpoint(record_plan(df))),
        patch.object(
            StoredTable,
            "_write",
            lambda table, df, *args, **kwargs: write(
                table, record_plan(df), *args, **kwargs
            ),
        ),
    ):
        yield captured_plans


@pytest.fixture
def market(tmp_path) -> str:
    """Write inputs with many targets. One has responses at and after the close, each with an invalid element."""
    responses = [
        make_chart_response(1, "15:30", "0", minute("15:30", "5"), None),
        make_chart_response(2, "15:35", "0", minute("15:30", "6"), None),
    ]
    save(tmp_path, RESPONSES, responses)
    save(tmp_path, MASTER, [target(str(code)) for code in range(2000)])
    save(tmp_path, RUNS, [run(1, "15:30")])
    save(tmp_path, SESSIONS, [session(19)])
    return str(tmp_path)


def test_oversized_lookup_table_broadcasts_neither_join_side(spark):
    df = spark.range(9).selectExpr("id", "id AS own")
    lookup_df = spark.range(500).selectExpr("id", "id AS theirs")
    assert get_broadcast_columns(
        get_query_plan(df.join(broadcast_or_shuffle(lookup_df), "id"))
    ) == {"id", "theirs"}
    assert (
        get_broadcast_columns(
            get_query_plan(df.join(broadcast_or_shuffle(lookup_df, 5_000), "id"))
        )
        == set()
    )


def test_closing_correction_does_not_broadcast_responses_or_bars(spark, market, plans):
    corrected_df = QUERIES["closing_slot_correction"](spark, market)
    assert (
        not get_broadcast_columns(*plans, get_query_plan(corrected_df))
        & LARGE_TABLE_COLUMNS
    )
    assert collect_sorted_rows(
        corrected_df, "merge_action", "previous_close", "close_price"
    ) == [("update", 5, 6)]


def test_response_stream_does_not_broadcast_responses_or_bars(spark, market, plans):
    history_df = QUERIES["stream_responses_to_history"](spark, market)
    assert plans and not get_broadcast_columns(*plans) & LARGE_TABLE_COLUMNS
    assert collect_sorted_rows(history_df, "close_price", "response_id") == [(6, 2)]


def test_replay_does_not_broadcast_responses_or_bars_even_with_existing_history(
    spark, market, plans
):
    sources = {
        "runs": RUNS,
        "sessions": SESSIONS,
        "master": MASTER,
        "responses": RESPONSES,
    }
    inputs = {name: source.path(market) for name, source in sources.items()}
    outputs = {
        name: f"{market}/{name}"
        for name in ["history", "staging", "quarantine", "gate_log"]
    }
    for _ in range(2):
        replay_collection(spark, **inputs, **outputs)
    assert plans and not get_broadcast_columns(*plans) & {
        "body",
        "faults",
        "market_time",
    }
    assert read_stored_rows(spark, outputs["history"], "close_price") == [(5,)]
    assert read_stored_rows(spark, outputs["quarantine"], "response_id", "reason") == [
        (1, "not_object")
    ]
