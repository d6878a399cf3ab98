"""Test streaming jobs one micro-batch at a time. The second batch is interrupted just before commit, then retried."""

from collections.abc import Callable

import pytest

from candleworks.sources.json_lines import write_json_lines
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import BANDS, EVENTS, MASTER, QUOTES, RESPONSES, Source
from candleworks.streaming import quotes, responses, signals
from candleworks.streaming.journals import compact_journal, read_journal
from tests.helpers import (
    at,
    create_df,
    collect_sorted_rows,
    save,
    stopped_before_publishing,
    read_stored_rows,
)
from tests.rows import (
    band,
    make_chart_response,
    make_signal_event,
    minute,
    quote,
    make_response,
    target,
)

INPUT_OPTIONS = {QUOTES: "quotes", RESPONSES: "responses", EVENTS: "events"}
JOURNALS = {
    "prices": "prices",
    "alerts": "alerts",
    "holdings": "positions",
    "outcomes": "outcomes",
}


@pytest.fixture
def play(spark, tmp_path) -> Callable:
    def run_batches(
        job,
        source: Source,
        batches: list[list],
        table: str,
        columns: list[str],
        **options,
    ) -> list:
        """Run the job on each batch and return a snapshot of `table` after each one."""
        options |= {
            INPUT_OPTIONS[source]: f"{tmp_path}/inbox",
            table: f"{tmp_path}/table",
        }
        snapshots = []
        for batch_index, batch in enumerate(batches):
            save(tmp_path / "inbox" / str(batch_index), source, batch)
            if batch_index == 1:
                with stopped_before_publishing(options[table]):
                    job(
                        spark, checkpoint=f"{tmp_path}/checkpoint", **options
                    ).awaitTermination()
            job(
                spark, checkpoint=f"{tmp_path}/checkpoint", **options
            ).awaitTermination()
            if table not in JOURNALS:
                snapshots.append(read_stored_rows(spark, options[table], *columns))
                continue
            journal_options = {"kind": JOURNALS[table], "table": options[table]}
            snapshots.append(
                collect_sorted_rows(read_journal(spark, **journal_options), *columns)
            )
            if batch_index == 1:
                compact_journal(spark, **journal_options)
                assert (
                    read_stored_rows(spark, options[table], *columns) == snapshots[-1]
                )
        return snapshots

    return run_batches


def test_latest_price_applies_corrections_and_ignores_older_quotes(play):
    batches = [
        [quote(1, "A", "10:00", "10:00", 1), quote(2, "B", "10:00", "10:00", 2)],
        [
            quote(3, "A", "09:59", "10:05", 3),
            quote(4, "B", "10:00", "10:05", 4),
            quote(5, "A", "10:05", "10:05", 0),
        ],
    ]
    snapshots = play(
        quotes.track_latest_prices,
        QUOTES,
        batches,
        "prices",
        ["asset_code", "close_price"],
    )
    assert snapshots == [[("A", 1), ("B", 2)], [("A", 1), ("B", 4)]]


def test_bars_are_emitted_immediately_and_accept_corrections_for_30_minutes(
    spark, play, tmp_path
):
    first_quote = quote(1, "A", "10:01", "10:01", 1)
    future_quote = quote(2, "B", "25 10:00", "10:01", 9)
    late_quote = quote(5, "A", "10:03", "10:35:01", 4)
    batches = [
        [first_quote, future_quote],
        [first_quote, quote(3, "A", "10:02", "10:20", 2)],
        [quote(4, "A", "10:02", "10:35", 3), late_quote, late_quote],
        [late_quote],
    ]
    late_counts_path = f"{tmp_path}/late"
    snapshots = play(
        quotes.maintain_quote_bars,
        QUOTES,
        batches,
        "bars",
        ["close_price", "n_minutes"],
        late_counts=late_counts_path,
    )
    assert snapshots == [
        [(1, 1), (9, 1)],
        [(2, 2), (9, 1)],
        [(3, 2), (9, 1)],
        [(3, 2), (9, 1)],
    ]
    assert read_stored_rows(spark, late_counts_path) == [(at("10:35"), 1)]


def test_bar_state_is_evicted_after_watermark_passes(spark, tmp_path):
    paths = {
        name: f"{tmp_path}/{name}"
        for name in ["quotes", "bars", "late_counts", "checkpoint"]
    }
    for i, time in enumerate(["10:00", "12:00", "12:00:30"]):
        save(tmp_path / "quotes" / str(i), QUOTES, [quote(i, "A", time, time, 1)])
        query = quotes.maintain_quote_bars(spark, **paths)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert len(read_stored_rows(spark, paths["bars"])) == 2


def test_alert_is_deduplicated_and_updated_to_earliest_breach(play, tmp_path):
    first_quote = quote(2, "A", "10:05", "10:05", 12)
    batches = [
        [first_quote, quote(3, "A", "10:06", "10:06", 11)],
        [first_quote, quote(1, "A", "10:00", "15:00", 13)],
    ]
    bands_path = save(tmp_path, BANDS, [band(7, "A", "18 09:00", 9, 11)])
    columns = ["band_id", "direction", "quote_id", "breaches"]
    snapshots = play(
        quotes.watch_bands, QUOTES, batches, "alerts", columns, bands=bands_path
    )
    assert snapshots == [[(7, "above", 2, 1)], [(7, "above", 1, 2)]]


def test_delayed_quote_merges_two_feed_sessions_across_midnight(play):
    before_midnight = quote(1, "A", "23:50", "23:50", 1)
    after_midnight = quote(2, "A", "20 00:10", "20 00:10", 1)
    delayed_quote = quote(3, "A", "20 00:00", "20 00:30", 1)
    too_late_quote = quote(4, "B", "23:59", "20 00:30", 1)
    batches = [
        [before_midnight, after_midnight],
        [after_midnight, delayed_quote, too_late_quote],
    ]
    columns = ["first_quote_time", "last_quote_time", "quotes"]
    assert play(quotes.track_feed_sessions, QUOTES, batches, "stretches", columns) == [
        [(at("23:50"), at("23:50"), 1), (at("20 00:10"), at("20 00:10"), 1)],
        [(at("23:50"), at("20 00:10"), 3)],
    ]


def test_late_response_does_not_overwrite_bar_from_newer_run(spark, play, tmp_path):
    batches = [
        [
            make_chart_response(
                1, "10:05", "A", minute("10:00", "2"), minute("10:05", "3")
            )
        ],
        [
            make_chart_response(2, "10:00", "A", minute("10:00", "1"), "junk"),
            make_chart_response(3, "10:10", "A", minute("10:05", "4")),
            make_response(4, "10:15", "A", None),
        ],
    ]
    options = {name: f"{tmp_path}/{name}" for name in ["quarantine", "batch_log"]}
    options["master"] = save(tmp_path, MASTER, [target("A")])
    snapshots = play(
        responses.collect_responses,
        RESPONSES,
        batches,
        "history",
        ["close_price", "response_id"],
        **options,
    )
    assert snapshots == [[(2, 1), (3, 1)], [(2, 1), (4, 3)]]
    assert read_stored_rows(spark, options["quarantine"], "response_id", "reason") == [
        (2, "not_object"),
        (4, "no_body"),
    ]
    assert read_stored_rows(spark, options["batch_log"]) == [
        (0, 1, 0, 2, 0),
        (1, 3, 1, 2, 1),
    ]


def test_feed_health_counts_each_call_once_and_each_failed_asset_once(play):
    batches = [
        [make_response(1, "23:55", "A", None)],
        [
            make_response(2, "20 00:00", "A", None),
            make_chart_response(3, "20 00:00", "B"),
        ],
    ]
    columns = ["window_start", "calls", "failed", "failed_assets"]
    first_snapshot, second_snapshot = play(
        responses.monitor_feed_health, RESPONSES, batches, "windows", columns
    )
    assert [row[1:] for row in first_snapshot] == [(1, 1, 1)] * 6
    assert [row[1:] for row in second_snapshot] == [
        (1, 1, 1),
        *[(3, 2, 1)] * 5,
        (2, 1, 1),
    ]


def test_duplicate_fills_update_position_once(play):
    buy_fill = make_signal_event(1, 1, "fill", "1 10:00", 5)
    sell_fill = make_signal_event(2, 2, "fill", "10:00", -5, price=12)
    batches = [
        [buy_fill, buy_fill],
        [sell_fill, buy_fill],
        [make_signal_event(3, 3, "signal", "11:00", 1)],
    ]
    snapshots = play(
        signals.track_positions,
        EVENTS,
        batches,
        "holdings",
        ["holding", "cash", "fills"],
    )
    assert snapshots == [[(5, -50, 1)], [(0, 10, 2)], [(0, 10, 2)]]


def test_fills_match_signal_regardless_of_arrival_order(play):
    early_fill = make_signal_event(1, 1, "fill", "20 00:01", 3)
    batches = [
        [early_fill],
        [make_signal_event(2, 1, "signal", "20 00:00", 5), early_fill],
        [
            make_signal_event(3, 1, "signal", "23:59", 5),
            make_signal_event(4, 1, "fill", "20 00:04", 2),
            make_signal_event(5, 1, "fill", "20 00:04:01", 9),
        ],
    ]
    snapshots = play(
        signals.watch_signal_timeouts,
        EVENTS,
        batches,
        "outcomes",
        ["timely_quantity", "outcome"],
    )
    assert snapshots == [[], [(3, "partial")], [(5, "completed")]]


def test_follow_mode_ingests_json_lines_as_files_arrive(spark, tmp_path):
    input_dir = tmp_path / "quotes.jsonl"
    input_dir.mkdir()
    paths = {"prices": f"{tmp_path}/prices", "checkpoint": f"{tmp_path}/checkpoint"}
    query = quotes.track_latest_prices(
        spark, quotes=str(input_dir), follow=True, **paths
    )
    try:
        for i, time in enumerate(["10:00", "10:01"]):
            write_json_lines(
                create_df(spark, QUOTES, [quote(i, "007", time, time, 1)]),
                f"{tmp_path}/landing",
            )
            (tmp_path / "landing").rename(input_dir / str(i))
            query.processAllAvailable()
            prices_df = read_journal(spark, kind="prices", table=paths["prices"])
            assert collect_sorted_rows(prices_df, "asset_code", "quote_id") == [
                ("007", i)
            ]
    finally:
        query.stop()


@pytest.mark.parametrize(
    "job, source, table, side_tables",
    [
        (quotes.maintain_quote_bars, QUOTES, "bars", ["late_counts"]),
        (quotes.track_latest_prices, QUOTES, "prices", []),
        (quotes.watch_bands, QUOTES, "alerts", ["bands"]),
        (
            responses.collect_responses,
            RESPONSES,
            "history",
            ["master", "quarantine", "batch_log"],
        ),
        (signals.track_positions, EVENTS, "holdings", []),
        (signals.watch_signal_timeouts, EVENTS, "outcomes", []),
    ],
)
def test_single_row_batch_does_not_rewrite_date_partition(
    spark, tmp_path, job, source, table, side_tables
):
    hours = [str(hour) for hour in range(10, 16)]
    make_row = {
        QUOTES: lambda row_id, hour: quote(
            row_id, hour, f"{hour}:00", f"{hour}:00", 1 + row_id
        ),
        RESPONSES: lambda row_id, hour: make_chart_response(
            row_id, f"{hour}:00", hour, minute(f"{hour}:00", 1 + row_id)
        ),
        EVENTS: lambda row_id, hour: make_signal_event(
            row_id, int(hour), "fill", f"{hour}:00", 1, code=hour
        ),
    }[source]
    lookup_paths = {
        "master": save(tmp_path, MASTER, map(target, hours)),
        "bands": save(
            tmp_path, BANDS, [band(int(hour), hour, "09:00", 50, 60) for hour in hours]
        ),
    }
    option_names = [INPUT_OPTIONS[source], table, "checkpoint", *side_tables]
    options = {
        name: lookup_paths.get(name, f"{tmp_path}/{name}") for name in option_names
    }
    seen_folders = set()
    for batch_index, batch in enumerate(
        [[make_row(*args) for args in enumerate(hours)], [make_row(9, "15")]]
    ):
        save(tmp_path / INPUT_OPTIONS[source] / str(batch_index), source, batch)
        job(spark, **options).awaitTermination()
        stored_table = StoredTable(spark, options[table])
        assert stored_table.read_folders(
            sorted(set(stored_table.folders) - seen_folders)
        ).count() == len(batch)
        seen_folders = set(stored_table.folders)
