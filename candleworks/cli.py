"""Command-line interface with one subcommand per job. Options are generated from its keyword-only parameters."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candleworks.errors import JobError
from candleworks.plans.analytics.bands import compute_rolling_bands
from candleworks.plans.collector.calendar import load_calendar
from candleworks.plans.collector.cycle import run_collection_cycle
from candleworks.plans.collector.jobs import (
    correct_closing_bars,
    fetch_snapshot,
    quarantine_price_rows,
    replay_collection,
)
from candleworks.plans.collector.responses import triage_responses
from candleworks.plans.entities.dimensions import load_dimension, load_group_dimensions
from candleworks.plans.entities.edits import apply_changes
from candleworks.plans.entities.files import import_entity_files
from candleworks.plans.history.jobs import (
    backfill_history,
    import_bars,
    insert_missing_bars,
    upsert_history,
)
from candleworks.plans.history.merge import Merge
from candleworks.plans.history.transfer import pull_history, push_snapshot
from candleworks.plans.master.listing import refresh_master
from candleworks.plans.master.periods import update_master_history
from candleworks.plans.models.features import build_feature_mart
from candleworks.plans.models.price_bands import forecast_bands, train_band_model
from candleworks.plans.quality.gate import load_with_quarantine
from candleworks.plans.trading.cycle import run_trading_cycle
from candleworks.plans.trading.signals import raise_signals, update_signals
from candleworks.plans.warehouse.listing import find_bar, list_bars
from candleworks.plans.warehouse.migration import migrate_history, purge_history
from candleworks.plans.warehouse.performance import build_performance_mart
from candleworks.plans.warehouse.publish import export_bars, load_price_facts
from candleworks.plans.warehouse.upkeep import compact_table, list_retired_folders
from candleworks.queries import describe_queries, run_query
from candleworks.session import build_session
from candleworks.sources.stored import StoredTable
from candleworks.streaming.journals import compact_journal, read_journal
from candleworks.streaming.quotes import (
    maintain_quote_bars,
    track_feed_sessions,
    track_latest_prices,
    watch_bands,
)
from candleworks.streaming.responses import collect_responses, monitor_feed_health
from candleworks.streaming.signals import track_positions, watch_signal_timeouts

JOBS: list[Callable[..., Any]] = [
    load_calendar,
    run_collection_cycle,
    refresh_master,
    update_master_history,
    triage_responses,
    quarantine_price_rows,
    fetch_snapshot,
    correct_closing_bars,
    replay_collection,
    import_bars,
    upsert_history,
    insert_missing_bars,
    backfill_history,
    pull_history,
    push_snapshot,
    load_with_quarantine,
    migrate_history,
    purge_history,
    compact_table,
    list_retired_folders,
    load_price_facts,
    export_bars,
    list_bars,
    find_bar,
    build_performance_mart,
    load_dimension,
    load_group_dimensions,
    import_entity_files,
    apply_changes,
    compute_rolling_bands,
    build_feature_mart,
    train_band_model,
    forecast_bands,
    raise_signals,
    update_signals,
    run_trading_cycle,
    collect_responses,
    monitor_feed_health,
    maintain_quote_bars,
    track_latest_prices,
    track_feed_sessions,
    watch_bands,
    track_positions,
    watch_signal_timeouts,
    read_journal,
    compact_journal,
    run_query,
]

MAX_DISPLAY_ROWS = 50

_ARGUMENT_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def _build_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if param_type is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    if get_origin(param_type) is Literal:
        return options | {"choices": get_args(param_type)}
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    return options | {"type": _ARGUMENT_PARSERS.get(param_type, param_type)}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "candleworks", description="Market time-series jobs. Times are ISO 8601."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        if job is run_query:
            command.epilog, command.formatter_class = (
                describe_queries(),
                argparse.RawDescriptionHelpFormatter,
            )
        signature = inspect.signature(job)
        if (
            signature.return_annotation is DataFrame
            and "output" not in signature.parameters
        ):
            command.add_argument(
                "--output",
                dest="result_table",
                help="store the whole result in this table",
            )
        for name, parameter in signature.parameters.items():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    f"--{name.replace('_', '-')}", **_build_argument_options(parameter)
                )
    return parser


def _handle_job_result(result: Any, result_table: str | None) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        if result_table:
            table = StoredTable(result.sparkSession, result_table)
            table.replace(result)
            result = table.read()
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(
            json.dumps(
                result.report if isinstance(result, Merge) else result, default=str
            )
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and print its report. Return 1 if the job rejects its options or input."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_table = options.pop("result_table", None)
    try:
        _handle_job_result(
            job(spark or build_session(f"candleworks {job.__name__}"), **options),
            result_table,
        )
    except (JobError, ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"candleworks: {error}", file=sys.stderr)
        return 1
    return 0
