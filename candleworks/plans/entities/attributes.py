"""Derive composite ids from entity documents and flatten their free-form details into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.documents import (
    object_as_map,
    is_object,
    get_field,
    decode_nested_json,
    get_string_field,
    value_kind,
)
from candleworks.functions.text import composite_id, safe_file_name
from candleworks.operators.columns import with_computed
from candleworks.operators.keyed import join_lookup
from candleworks.plans.entities.dimensions import HAS_FULL_DOC, with_parsed_document
from candleworks.scratch import materialize

# Natural key fields per entity kind. All other kinds are keyed by `name`.
NATURAL_KEYS = {"asset": ["type", "ticker"], "account": ["number"]}


def build_composite_ids(changes: DataFrame) -> DataFrame:
    """Build each full document's id from its natural key, source and kind, and count the entities sharing that id."""

    def build_id(key_fields: list[str]) -> Column:
        return composite_id(
            *(get_string_field("document", name) for name in [*key_fields, "source"]),
            "entity_kind"
        )

    id_expr = build_id(["name"])
    for kind, key_fields in NATURAL_KEYS.items():
        id_expr = F.when(F.col("entity_kind") == kind, build_id(key_fields)).otherwise(
            id_expr
        )
    documents = with_parsed_document(changes.filter(HAS_FULL_DOC)).filter(
        is_object("document")
    )
    ids = materialize(
        documents.select("change_id", "entity_id", id_expr.alias("composite_id"))
    )
    entity_counts = ids.groupBy("composite_id").agg(
        F.count_distinct("entity_id").alias("entities")
    )
    return join_lookup(ids, entity_counts, ["composite_id"]).select(
        "change_id",
        "composite_id",
        safe_file_name("composite_id").alias("file_name"),
        "entities",
    )


def explode_detail_attributes(changes: DataFrame) -> DataFrame:
    """Return one row per top-level key of each document's details, including details stored as a JSON string."""
    details = with_parsed_document(changes).select(
        "change_id", get_field("document", "details").alias("details")
    )
    flattened = details.select(
        "change_id",
        F.explode(object_as_map(decode_nested_json("details"))).alias(
            "detail_key", "value"
        ),
    )
    return with_computed(flattened, value_kind=value_kind("value")).selectExpr(
        "change_id",
        "detail_key",
        "value_kind",
        "if(value_kind IN ('string', 'boolean'), string(value), NULL) AS text_value",
        "if(value_kind = 'number', double(value), NULL) AS number_value",
        """CASE value_kind
            WHEN 'array' THEN size(CAST(value AS array<variant>))
            WHEN 'object' THEN size(CAST(value AS map<string, variant>)) END AS item_count""",
    )
