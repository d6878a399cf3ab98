"""Apply a change log of creates, upserts, updates and deletes without replaying it row by row.

Whether an entity exists depends only on its latest create, upsert or delete, and a field's value only on the latest
edit that wrote it. Both are lookups of the last preceding non-null value, so there is no need to iterate or to
process all of an entity's edits in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.documents import object_as_map, get_field, get_string_field
from candleworks.operators.keyed import delete_by_key
from candleworks.operators.ordered import estimate_slicing, with_previous
from candleworks.plans.entities.dimensions import (
    ENTITY_KEY,
    HAS_FULL_DOC,
    with_parsed_document,
)
from candleworks.scratch import materialize
from candleworks.session import run_concurrently
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import CHANGES

FIELDS = ["name", "source", "description"]

_IS_INSERT = f"{HAS_FULL_DOC} AND NOT existed"
_IS_UPDATE = "change_kind IN ('update', 'upsert') AND existed"


def parse_edits(changes: DataFrame) -> DataFrame:
    """Parse and validate changes, setting `fault` on those that can't be applied.

    Each supplied field is wrapped in a struct with a single `value`. Omitted fields are null.
    """
    error_reason = (
        F.when(F.isnull("entity_id"), "no_entity_id")
        .when(
            F.expr("change_kind NOT IN ('create', 'upsert', 'update', 'delete')"),
            "unknown_change_kind",
        )
        .when(
            F.expr("change_kind = 'delete'") | (F.size(object_as_map("document")) > 0),
            None,
        )
        .otherwise("empty_or_broken_doc")
    )
    supplied_fields = [
        F.when(
            F.isnotnull(get_field("document", name)),
            F.struct(get_string_field("document", name).alias("value")),
        )
        for name in FIELDS
    ]
    columns = ["change_id", *ENTITY_KEY, "change_kind"]
    return (
        with_parsed_document(changes)
        .select(*columns, error_reason, *supplied_fields)
        .toDF(*columns, "fault", *FIELDS)
    )


def _slice_by_change_id(edits: DataFrame) -> Column:
    return estimate_slicing(edits, "change_id")("change_id")


def _with_effects(edits: DataFrame, slice_id: Column) -> DataFrame:
    """Flag whether the entity `existed` before each edit, and null out the fields the edit doesn't write."""
    exists_after = F.expr("if(change_kind = 'update', NULL, change_kind != 'delete')")
    written_fields = {
        name: F.expr(
            f"CASE WHEN {_IS_INSERT} THEN struct({name}.value) WHEN {_IS_UPDATE} THEN {name} END"
        )
        for name in FIELDS
    }
    flagged_edits = with_previous(
        edits, ENTITY_KEY, "change_id", slice_id, existed=exists_after
    )
    return flagged_edits.fillna(False, "existed").withColumns(written_fields)


def compute_edit_outcomes(changes: DataFrame) -> DataFrame:
    """Return the outcome of each change when the log is applied in order to empty tables."""
    edits = materialize(parse_edits(changes))
    slice_id = _slice_by_change_id(edits)
    effects = materialize(_with_effects(edits.filter("fault IS NULL"), slice_id))
    has_changes = " OR ".join(
        f"({name} IS NOT NULL AND NOT {name}.value <=> old_{name}.value)"
        for name in FIELDS
    )
    outcome = f"""CASE
        WHEN {_IS_INSERT} THEN 'inserted'
        WHEN NOT existed THEN 'not_found'
        WHEN change_kind = 'create' THEN 'duplicate_key'
        WHEN change_kind = 'delete' THEN 'deleted'
        WHEN {has_changes} THEN 'changed'
        ELSE 'unchanged' END"""
    applied = with_previous(
        effects,
        ENTITY_KEY,
        "change_id",
        slice_id,
        **{f"old_{name}": F.col(name) for name in FIELDS},
    )
    skipped = edits.filter("fault IS NOT NULL").selectExpr(
        "change_id", *ENTITY_KEY, "'invalid' AS outcome"
    )
    return applied.selectExpr(
        "change_id", *ENTITY_KEY, f"{outcome} AS outcome"
    ).unionByName(skipped)


def apply_edits(edits: DataFrame, entities: DataFrame | None = None) -> DataFrame:
    """Apply valid edits and return the resulting entities.

    The edits must be newer than every change already applied to `entities`.
    """
    if entities is not None:
        existing_as_creates = entities.join(edits, ENTITY_KEY, "left_semi").selectExpr(
            "inserted_by AS change_id",
            *ENTITY_KEY,
            "'create' AS change_kind",
            *(f"struct({name} AS value) AS {name}" for name in FIELDS),
        )
        updated_entities = apply_edits(
            edits.unionByName(existing_as_creates, allowMissingColumns=True)
        )
        return delete_by_key(
            entities, edits.select(*ENTITY_KEY).distinct(), ENTITY_KEY
        ).unionByName(updated_entities)
    return (
        _with_effects(edits, _slice_by_change_id(edits))
        .groupBy(*ENTITY_KEY)
        .agg(
            *(
                F.expr(
                    f"max_by({name}.value, if({name} IS NULL, NULL, change_id)) AS {name}"
                )
                for name in FIELDS
            ),
            F.expr(f"max(if({_IS_INSERT}, change_id, NULL)) AS inserted_by"),
            F.expr("max(if(change_kind = 'delete', change_id, NULL)) AS deleted_by"),
        )
        .filter(
            "inserted_by IS NOT NULL AND (deleted_by IS NULL OR deleted_by < inserted_by)"
        )
        .select(*ENTITY_KEY, *FIELDS, "inserted_by")
    )


def apply_changes(
    spark: SparkSession, *, changes: str, entities: str, skipped: str
) -> dict:
    """Incrementally apply unprocessed changes to the entities table.

    Batches must arrive in `change_id` order. A change that arrives after a newer one is skipped as 'out_of_order'.
    """
    table = StoredTable(spark, entities)
    processed_ids_table = StoredTable(spark, f"{entities}/_seen")
    change_log = CHANGES.read(spark, changes)
    is_out_of_order = (
        F.col("change_id") <= table.progress
        if table.progress is not None
        else F.lit(False)
    )
    if processed_ids_table.exists:
        change_log = change_log.join(
            processed_ids_table.read().filter(is_out_of_order), "change_id", "left_anti"
        )
    error_reason = F.when(is_out_of_order, "out_of_order").otherwise(F.col("fault"))
    edits = materialize(parse_edits(change_log).withColumn("fault", error_reason))
    invalid_changes = change_log.join(
        edits.filter("fault IS NOT NULL").select("change_id", "fault"), "change_id"
    )
    # Write skipped changes first: once the batch is marked as processed and applied, it is never read again.
    metrics, _ = run_concurrently(
        spark,
        edits.selectExpr(
            "count(*) AS changes",
            "count(fault) AS skipped",
            "max(change_id) AS last_change_id",
        ).first,
        lambda: StoredTable(spark, skipped).append_new(invalid_changes, ["change_id"]),
    )
    if metrics.changes:
        processed_ids_table.append(edits.select("change_id"))
    if not table.exists or (
        metrics.changes and not table.has_applied(metrics.last_change_id)
    ):
        updated_entities = apply_edits(
            edits.filter("fault IS NULL"), table.read() if table.exists else None
        )
        table.replace(updated_entities, progress=metrics.last_change_id)
    return metrics.asDict()
