"""Test operators against plain Python reference implementations, using skewed random data (half the rows on one key)."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from candleworks.operators import keyed, ordered
from candleworks.operators.bars import BarGrid
from candleworks.operators.components import connected_components
from candleworks.operators.recurrence import with_recurrence
from candleworks.plans.quotes.bars import build_quote_bars
from candleworks.session import changed_settings
from candleworks.sources.tables import QUOTES
from tests.helpers import (
    assert_same_rows,
    at,
    create_df,
    get_query_plan,
    collect_sorted_rows,
)

SERIES_SCHEMA = "key string, place bigint, value double"
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def make_random_series(seed: int, nulls: bool = False) -> list[tuple]:
    rng = random.Random(seed)
    values = [1.0, 2.5, -4.0, *([None] * 3 if nulls else [])]
    return [
        (rng.choice("aaabbc"), pos, rng.choice(values))
        for pos in sorted(rng.sample(range(1000), 120))
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [[row for row in rows if row[0] == key] for key in {row[0] for row in rows}]


def make_slicer(length: int):
    return lambda column: F.expr(f"{column} div {length}")


@pytest.mark.parametrize("width, step", [(5, 5), (5, 2), (5, 7), (1, 1), (12, 5)])
def test_bars_cover_the_minutes_up_to_their_label(spark, width, step):
    rng, anchor = random.Random(3), at("23:52")
    quotes = []
    for quote_id in range(80):
        time = anchor + timedelta(
            minutes=rng.randrange(-25, 25), seconds=rng.choice([0, 59])
        )
        quotes.append(
            (
                quote_id,
                "a",
                time,
                anchor,
                *(float(rng.randrange(99)) for _ in range(4)),
                rng.randrange(9),
            )
        )
    deduped = {
        quote[2].replace(second=0): quote[4:]
        for quote in sorted(quotes, key=lambda q: (q[2], -q[0]))
    }
    expected = []
    for label in (anchor + timedelta(minutes=step * i) for i in range(-40, 40)):
        if bar_quotes := [
            deduped[ts]
            for ts in deduped
            if timedelta() <= label - ts < timedelta(minutes=width)
        ]:
            opens, highs, lows, closes, volumes = zip(*bar_quotes, strict=True)
            expected.append(
                (
                    "a",
                    label,
                    opens[0],
                    max(highs),
                    min(lows),
                    closes[-1],
                    sum(volumes),
                    len(bar_quotes),
                )
            )
    assert (
        collect_sorted_rows(
            build_quote_bars(
                create_df(spark, QUOTES, quotes * 2), BarGrid(width, step, anchor)
            )
        )
        == expected
    )


@pytest.mark.parametrize("width, step", [(5, 5), (5, 2), (5, 7), (14, 1)])
def test_bars_are_complete_when_quotes_are_split_across_tasks(spark, width, step):
    with patch("candleworks.plans.quotes.bars.READINGS_PER_TASK", 100):
        test_bars_cover_the_minutes_up_to_their_label(spark, width, step)


@pytest.mark.parametrize("step", [0, -5, 0.5])
def test_bar_grid_rejects_step_below_one_minute(step):
    with pytest.raises(ValueError, match="at least one"):
        BarGrid(step=step)


@pytest.mark.parametrize("length", [1, 70, 10_000])
def test_running_sums_are_independent_of_slice_length(spark, length):
    rows = make_random_series(1)
    result = ordered.with_running_sums(
        create_df(spark, SERIES_SCHEMA, rows),
        ["key"],
        ["place"],
        make_slicer(length)("place"),
        total=F.col("value"),
    )
    expected = [
        (*row, total)
        for group in group_by_key(rows)
        for row, total in zip(group, accumulate(r[2] for r in group), strict=True)
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("length", [1, 70, 10_000])
def test_with_previous_finds_last_non_null_across_empty_slices(spark, length):
    rows = make_random_series(2, nulls=True)
    expected = []
    last_non_null = {}
    for key, pos, value in rows:
        expected.append((key, pos, value, last_non_null.get(key)))
        if value is not None:
            last_non_null[key] = value
    result = ordered.with_previous(
        create_df(spark, SERIES_SCHEMA, rows),
        ["key"],
        "place",
        make_slicer(length)("place"),
        before=F.col("value"),
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("length", [1, 70, 10_000])
def test_asof_join_matches_latest_row_and_breaks_ties_by_max_value(spark, length):
    left_rows = make_random_series(3) + [("unlisted", 500, 0.0)] * 2
    right_rows = make_random_series(4)[10::4] + [
        (key, pos, value) for key, pos, _ in left_rows[5:100:9] for value in (8.0, 9.0)
    ]
    joined_df = ordered.asof_join(
        create_df(spark, SERIES_SCHEMA, left_rows),
        ["key"],
        "place",
        make_slicer(length),
        entry=create_df(spark, SERIES_SCHEMA, right_rows),
    )
    expected = [
        (
            *row,
            *max(
                (r[1:] for r in right_rows if r[0] == row[0] and r[1] <= row[1]),
                default=(None, None),
            ),
        )
        for row in left_rows
    ]
    assert_same_rows(
        joined_df.select("key", "place", "value", "entry.*").collect(), expected
    )


def test_rolling_window_spans_multiple_sparse_days(spark):
    rows = [
        (key, at("1 00:00") + timedelta(hours=pos), value)
        for key, pos, value in make_random_series(5)
    ]
    series_df = create_df(spark, "key string, time timestamp_ntz, value double", rows)
    result = ordered.rolling(
        series_df, ["key"], "time", "value", 6, total=F.sum("value")
    )
    expected = [
        (*row, sum(window_row[2] for window_row in group[max(i - 5, 0) : i + 1]))
        for group in group_by_key(rows)
        for i, row in enumerate(group)
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("length", [1, 70, 10_000])
def test_recurrence_propagates_state_across_batches_and_slices(spark, length):
    def combine(earlier, later):
        return earlier[0] * later[0], earlier[1] * later[0] + later[1]

    rows = make_random_series(6)
    expected = []
    levels = defaultdict(float)
    for key, pos, value in rows:
        levels[key] = 0.5 * levels[key] + value
        expected.append((key, pos, levels[key]))
    state = {"kept": F.lit(0.5), "level": F.col("value")}
    with changed_settings(spark, SMALL_ARROW_BATCH_CONF):
        series_df = create_df(spark, SERIES_SCHEMA, rows)
        result = with_recurrence(
            series_df,
            ["key"],
            ["place"],
            make_slicer(length)("place"),
            combine,
            **state,
        )
        assert_same_rows(result.select("key", "place", "level").collect(), expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(7).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(501, 600)),
        (7, 8),
        (8, 7),
    ]
    components = [range(100, 400), range(500, 600), range(7, 9)]
    with changed_settings(spark, SMALL_ARROW_BATCH_CONF):
        result = connected_components(
            create_df(spark, "a bigint, b bigint", sorted(edges))
        )
        assert_same_rows(
            result.collect(),
            [(node, nodes[0], len(nodes)) for nodes in components for node in nodes],
        )


def test_update_upsert_and_delete_by_key(spark):
    target_df = create_df(
        spark,
        "id int, name string, size int",
        [(1, "a", 1), (2, "b", 2), (None, "c", 3)],
    )
    updates_df = create_df(spark, "id int, name string", [(1, None), (9, "z")])
    upserts_df = create_df(
        spark, "id int, name string, size int", [(2, "new", None), (4, "d", 4)]
    )
    assert collect_sorted_rows(keyed.update_by_key(target_df, updates_df, ["id"])) == [
        (None, "c", 3),
        (1, None, 1),
        (2, "b", 2),
    ]
    assert collect_sorted_rows(
        keyed.upsert_by_key(target_df, upserts_df, ["id"]), "name"
    ) == [("a",), ("c",), ("d",), ("new",)]
    assert collect_sorted_rows(
        keyed.delete_by_key(
            target_df, create_df(spark, "id int", [(None,), (2,)]), ["id"]
        )
    ) == [(1, "a", 1)]


def test_table_is_broadcast_only_below_size_limit(spark):
    lookup_df = create_df(
        spark, "id bigint, name string", [(i, "x" * 100) for i in range(50)]
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_query_plan(
            spark.range(9).join(keyed.broadcast_if_small(lookup_df, 10_000), "id")
        )
        assert "Broadcast" not in get_query_plan(
            spark.range(9).join(keyed.broadcast_if_small(lookup_df, 5_000), "id")
        )
