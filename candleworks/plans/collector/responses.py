"""Classify broker responses by status and extract their list payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.documents import (
    CORRUPT_RECORD_COLUMN,
    to_json_text,
    get_field,
    get_array_as_string_maps,
    parse_with_schema,
    parse_document,
    parse_object,
)
from candleworks.operators.columns import with_computed
from candleworks.operators.keyed import first_by_key
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import RESPONSES

IS_CHART = "endpoint = 'minute_chart'"
IS_ASSET_LIST = "endpoint = 'asset_list'"
SUCCEEDED = "status = 'ok'"

# JSON keys that hold the broker's list payloads.
ASSET_LIST_KEY = "list"
CHART_LIST_KEY = "stk_min_pole_chart_qry"
CHART_FALLBACK_KEY = "output"

# Success return codes and empty field values, both serialized as JSON.
_SUCCESS_CODES = ["null", '"0"', "0", "0.0", "-0.0"]
_EMPTY_VALUES = ["null", "[]", "{}", '""']

# Spark reformats JSON floats read as strings, which can change how a sign is interpreted or lose a timestamp's digits.
_UNSAFE_FLOAT_PATTERN = r":\s*+(?:-\d|\d{14})\d*+[.eE]"


def with_status(responses: DataFrame) -> DataFrame:
    """Add a `status`: 'ok', 'no_body', 'broken_json', 'not_object' or 'api_error'. List payloads are not parsed."""
    parsed = with_computed(
        responses,
        reply=parse_object(F.expr("if(body = '', '{}', body)"), "return_code variant"),
    )
    status = (
        F.when(F.isnull("body"), "no_body")
        .when(
            F.isnull("reply"),
            F.when(F.isnull(parse_document("body")), "broken_json").otherwise(
                "not_object"
            ),
        )
        .when(to_json_text("reply.return_code").isin(_SUCCESS_CODES), "ok")
        .otherwise("api_error")
    )
    return parsed.select(*responses.columns, status.alias("status"))


def _normalize_body() -> Column:
    """Reduce the body to its list payload, with each element normalized to null or an object of strings."""
    document = F.try_parse_json("body")
    list_key = (
        F.when(F.expr(IS_ASSET_LIST), ASSET_LIST_KEY)
        .when(
            to_json_text(get_field(document, CHART_LIST_KEY)).isin(_EMPTY_VALUES),
            CHART_FALLBACK_KEY,
        )
        .otherwise(CHART_LIST_KEY)
    )
    return F.to_json(
        F.transform_values(
            F.create_map(list_key, document),
            lambda key, doc: get_array_as_string_maps(doc, key),
        )
    )


def with_list_items(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the list payload's JSON key (`list_key`) and parsed elements (`items`) to successful responses.

    Each item is a struct of string fields named by `keys`, or null if the element is not an object. Nearly every body
    parses with an explicit schema; the few that don't are normalized first, which is several times slower.
    """
    items_type = f"array<struct<{', '.join(f'{key}: string' for key in keys)}>>"
    schema = ", ".join(
        f"{name} {items_type}"
        for name in [ASSET_LIST_KEY, CHART_LIST_KEY, CHART_FALLBACK_KEY]
    )
    needs_normalization = F.isnotnull(f"lists.{CORRUPT_RECORD_COLUMN}") | F.col(
        "body"
    ).rlike(_UNSAFE_FLOAT_PATTERN)
    list_key_sql = f"""CASE
        WHEN {IS_ASSET_LIST} THEN '{ASSET_LIST_KEY}'
        WHEN size(lists.{CHART_LIST_KEY}) > 0 THEN '{CHART_LIST_KEY}'
        ELSE '{CHART_FALLBACK_KEY}' END"""
    items_sql = f"""CASE list_key
        WHEN '{ASSET_LIST_KEY}' THEN lists.{ASSET_LIST_KEY}
        WHEN '{CHART_LIST_KEY}' THEN lists.{CHART_LIST_KEY}
        ELSE lists.{CHART_FALLBACK_KEY} END"""
    return (
        with_computed(responses, lists=parse_with_schema("body", schema))
        .withColumn(
            "lists",
            F.when(
                needs_normalization, parse_with_schema(_normalize_body(), schema)
            ).otherwise(F.col("lists")),
        )
        .selectExpr(
            *responses.columns, f"{list_key_sql} AS list_key", f"{items_sql} AS items"
        )
    )


def get_latest_successful_charts(charts: DataFrame) -> DataFrame:
    """Return the latest successful chart response per slot and asset code. Requires `status` from `with_status`."""
    successful = charts.filter(f"{SUCCEEDED} AND asset_code IS NOT NULL")
    return first_by_key(
        successful, ["asset_code", "slot"], F.desc("fetched_at"), F.desc("response_id")
    )


def describe_responses(responses: DataFrame) -> DataFrame:
    """Add each response's status, list payload key, element count and object count."""
    parsed = with_list_items(with_status(responses), keys=["unused"]).withColumn(
        "items", F.expr(f"if({SUCCEEDED} AND items IS NOT NULL, items, array())")
    )
    return parsed.selectExpr(
        *responses.columns,
        "status",
        "if(size(items) > 0, list_key, NULL) AS list_key",
        "size(items) AS elements",
        "size(array_compact(items)) AS object_elements",
    )


def triage_responses(spark: SparkSession, *, responses: str, output: str) -> DataFrame:
    """Overwrite `output` with the landed responses, bodies unchanged, partitioned by `outcome` ('ok' or 'failed')."""
    classified = describe_responses(RESPONSES.read(spark, responses))
    table = StoredTable(spark, output, partition_by="outcome")
    table.replace(
        classified.withColumn("outcome", F.expr(f"if({SUCCEEDED}, 'ok', 'failed')")),
        regroup=False,
    )
    return table.read().drop("body")
