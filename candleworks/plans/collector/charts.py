"""Parse minute charts into typed price rows and aggregate them into five-minute bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.documents import elements
from candleworks.functions.numbers import broker_integer, broker_number
from candleworks.functions.times import (
    parse_compact_time,
    extract_compact_time_digits,
    minute_of_day,
)
from candleworks.market import CLOSING_PRINT_MINUTE, OHLCV
from candleworks.operators.bars import BarGrid, build_bars, with_bar_labels
from candleworks.operators.columns import with_computed
from candleworks.plans.collector.responses import (
    IS_CHART,
    SUCCEEDED,
    get_latest_successful_charts,
    with_list_items,
    with_status,
)
from candleworks.plans.collector.schedule import Schedule

# The broker's source keys for each chart field, in order of precedence.
TIME_KEY = "cntr_tm"
FIELD_KEYS = {
    "open": ["open", "open_pric", "opn_prc", "stck_oprc", "cur_prc"],
    "high": ["high", "high_pric", "hg_prc", "stck_hgpr", "cur_prc"],
    "low": ["low", "low_pric", "lw_prc", "stck_lwpr", "cur_prc"],
    "close": ["close", "close_pric", "cls_prc", "cur_prc", "stck_clpr"],
    "volume": ["volume", "trde_qty", "acml_vol", "cntr_qty", "acc_trde_qty"],
}
# These keys hold cumulative daily volume rather than per-minute volume.
RUNNING_TOTAL_KEYS = ["acml_vol", "acc_trde_qty"]

RESPONSE_COLUMNS = ["response_id", "asset_code", "slot", "fetched_at"]
IS_VALID = "quote_time IS NOT NULL AND reason IS NULL"
SOURCE_KEY_COLUMNS = [f"{field}_key" for field in FIELD_KEYS]
QUARANTINE_KEY = ["response_id", "list_position"]

_FIELDS = list(FIELD_KEYS.items())
_FIELD_COLUMNS = dict(zip(FIELD_KEYS, OHLCV, strict=True))
_NUMBER_KEYS = list(dict.fromkeys(key for keys in FIELD_KEYS.values() for key in keys))


def _cell_columns_sql(keys: list[str]) -> str:
    return ", ".join(f"cells.{key}" for key in keys)


def _with_field_values(df: DataFrame) -> DataFrame:
    """Add each field's value and source key, using the first key that holds a parseable number.

    The fast path handles the common case, where a field's first non-null key holds a plain integer. Only the remaining
    elements compute `numbers`, which parses every key in every format and is interpreted rather than code-generated.
    """
    integers = {
        f"{field}_integer": broker_integer(
            F.expr(f"coalesce({_cell_columns_sql(keys)})")
        )
        for field, keys in _FIELDS
    }
    needs_fallback = F.expr(" OR ".join(f"{name} IS NULL" for name in integers))
    all_numbers = F.transform(
        F.expr(f"array({_cell_columns_sql(_NUMBER_KEYS)})"), broker_number
    )
    field_exprs = []
    for field, keys in _FIELDS:
        number_exprs = {key: f"numbers[{_NUMBER_KEYS.index(key)}]" for key in keys}
        source_key_cases = (
            f"WHEN if(numbers IS NULL, cells.{key} IS NOT NULL, {number_expr} IS NOT NULL) THEN '{key}'"
            for key, number_expr in number_exprs.items()
        )
        field_exprs.append(
            f"coalesce({field}_integer, {', '.join(number_exprs.values())}) AS {_FIELD_COLUMNS[field]}"
        )
        field_exprs.append(f"CASE {' '.join(source_key_cases)} END AS {field}_key")
    parsed = df.withColumns(integers).withColumn(
        "numbers", F.when(needs_fallback, all_numbers)
    )
    return parsed.selectExpr(*df.columns, *field_exprs)


def _first_matching_field_sql(predicate_template: str) -> str:
    cases = (
        f"WHEN {predicate_template.format(column)} THEN '{field}'"
        for field, column in _FIELD_COLUMNS.items()
    )
    return f"CASE {' '.join(cases)} END"


def parse_chart_rows(charts: DataFrame) -> DataFrame:
    """Explode successful charts into one row per list element, with its timestamp, OHLCV values and source keys.

    Invalid elements get a `reason`, plus a `field_name` if a specific field failed validation.
    An empty chart yields one row with a null `list_position`, so it still counts as a received response.
    """
    exploded = (
        with_list_items(charts, [TIME_KEY, *_NUMBER_KEYS])
        .select(
            *RESPONSE_COLUMNS,
            "list_key",
            F.posexplode_outer("items").alias("list_position", "cells"),
        )
        .withColumn("time_digits", extract_compact_time_digits(f"cells.{TIME_KEY}"))
        .withColumn("quote_time", parse_compact_time("time_digits"))
    )
    missing = _first_matching_field_sql("{} IS NULL")
    not_finite = _first_matching_field_sql("abs({}) >= double('inf')")
    reason_sql = f"""CASE
        WHEN list_position IS NULL THEN NULL
        WHEN cells IS NULL THEN 'not_object'
        WHEN coalesce(time_digits, '') = '' THEN 'no_time'
        WHEN quote_time IS NULL THEN 'impossible_time'
        WHEN {missing} IS NOT NULL THEN 'missing_number'
        WHEN {not_finite} IS NOT NULL THEN 'not_finite' END"""
    return (
        with_computed(
            _with_field_values(exploded),
            quote_time=F.col("quote_time"),
            reason=F.expr(reason_sql),
        )
        .withColumn(
            "field_name",
            F.expr(f"if(quote_time IS NULL, NULL, coalesce({missing}, {not_finite}))"),
        )
        .drop("cells", "time_digits")
    )


def successful_chart_rows(responses: DataFrame) -> DataFrame:
    """Apply `parse_chart_rows` to every successful chart, including retries."""
    return parse_chart_rows(with_status(responses.filter(IS_CHART)).filter(SUCCEEDED))


def effective_chart_rows(responses: DataFrame) -> DataFrame:
    """Apply `parse_chart_rows` to the latest successful chart for each slot and asset code."""
    return parse_chart_rows(
        get_latest_successful_charts(with_status(responses.filter(IS_CHART)))
    )


def build_chart_bars(rows: DataFrame, schedule: Schedule = Schedule()) -> DataFrame:
    """Build each response's bars for the lookback window ending at its slot.

    With `schedule.closing_slot`, bars after the close are excluded. Rows are deduplicated per minute by keeping the
    latest timestamp, with ties broken by the lowest list position.
    """
    labelled = with_bar_labels(
        rows.filter(IS_VALID), "quote_time", BarGrid(step=schedule.step, anchor="slot")
    )
    lookback_rows = labelled.filter(
        f"market_time BETWEEN slot - INTERVAL {schedule.horizon} MINUTES AND slot"
    )
    if schedule.closing_slot:
        lookback_rows = lookback_rows.filter(
            minute_of_day("market_time") <= CLOSING_PRINT_MINUTE
        )
    return build_bars(
        lookback_rows, RESPONSE_COLUMNS, ["quote_time", F.negative("list_position")]
    )


def build_quarantine_records(charts: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the records to quarantine: failed charts with their body, and invalid elements with their JSON text."""
    failed_charts = charts.filter(f"NOT {SUCCEEDED}").selectExpr(
        *RESPONSE_COLUMNS,
        "date(slot) AS slot_date",
        "status AS reason",
        "body AS content",
    )
    return get_rejected_rows(charts, rows).unionByName(
        failed_charts, allowMissingColumns=True
    )


def get_rejected_rows(responses: DataFrame, rows: DataFrame) -> DataFrame:
    """Return invalid price rows with their JSON text as `content`. Only the affected response bodies are reparsed."""
    errors = (
        rows.filter("reason IS NOT NULL")
        .groupBy("response_id", "list_key")
        .agg(F.expr("collect_set(struct(list_position, reason, field_name)) AS faults"))
    )
    items = elements(F.try_parse_json("body"), F.expr("'$.' || list_key"))
    error_struct_sql = "struct(fault.list_position, fault.reason, fault.field_name, to_json(items[fault.list_position]))"
    # Force a sort-merge join: both sides grow with the responses, but Spark underestimates them and would broadcast.
    return with_computed(
        responses.join(errors.hint("merge"), "response_id"), items=items
    ).selectExpr(
        *RESPONSE_COLUMNS,
        "date(slot) AS slot_date",
        f"inline(transform(faults, fault -> {error_struct_sql})) AS (list_position, reason, field_name, content)",
    )


def count_key_usage(rows: DataFrame) -> DataFrame:
    """Count valid rows and assets per day, field and source key. Changes in key usage indicate schema drift."""
    stack_args = ", ".join(f"'{field}', {field}_key" for field in FIELD_KEYS)
    return (
        rows.filter(IS_VALID)
        .groupBy(
            F.to_date("slot").alias("slot_date"), "asset_code", *SOURCE_KEY_COLUMNS
        )
        .count()
        .selectExpr(
            "*", f"stack({len(FIELD_KEYS)}, {stack_args}) AS (field_name, source_key)"
        )
        .groupBy("slot_date", "field_name", "source_key")
        .agg(
            F.sum("count").alias("price_rows"),
            F.count_distinct("asset_code").alias("assets"),
        )
        .withColumn(
            "row_share",
            F.expr(
                "price_rows / sum(price_rows) OVER (PARTITION BY slot_date, field_name)"
            ),
        )
        .withColumn("running_total", F.col("source_key").isin(RUNNING_TOTAL_KEYS))
    )
