"""Build typed dimension tables from entity documents. Invalid documents are quarantined with a rejection reason."""

from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.documents import (
    elements,
    is_object,
    to_json_text,
    get_field,
    parse_document,
    get_string_field,
    string_value,
)
from candleworks.functions.text import first_matching_name, strip
from candleworks.functions.times import iso_time
from candleworks.market import ASSET_KEY
from candleworks.operators.columns import with_computed
from candleworks.operators.keyed import first_by_key
from candleworks.scratch import materialize
from candleworks.session import run_concurrently
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import CHANGES

HAS_FULL_DOC = "change_kind IN ('create', 'upsert')"
GROUP_KINDS = ("sector", "index", "theme")
ENTITY_KEY = ["entity_kind", "entity_id"]


@dataclass(frozen=True)
class DocumentSchema:
    """The fields of one kind of document. Undeclared fields are dropped."""

    required: tuple[str, ...]
    optional: tuple[str, ...] = ("description",)
    times: tuple[str, ...] = ()
    has_details: bool = True

    @property
    def columns(self) -> list[str]:
        return [
            *self.required,
            *self.optional,
            *self.times,
            *(["details"] if self.has_details else []),
        ]


GROUP_SCHEMA = DocumentSchema(required=("id", "name", "source"))
DOCUMENT_SCHEMAS = {
    "account": DocumentSchema(
        required=("id", "number", "source", "name"),
        times=("created_datetime", "opened_datetime", "closed_datetime"),
        has_details=False,
    ),
    "asset": DocumentSchema(
        required=("id", "source", "name", "ticker", "type"),
        optional=("description", "region"),
        times=("created_datetime", "listed_datetime", "delisted_datetime"),
    ),
}


def with_parsed_document(changes: DataFrame) -> DataFrame:
    """Parse `doc` into a `document` column, which is null for invalid JSON."""
    return with_computed(changes, document=parse_document("doc"))


def parse_and_validate_documents(
    changes: DataFrame, schema: DocumentSchema
) -> DataFrame:
    """Add the schema's columns and a `reason` naming the first failed validation check, or null if valid."""
    columns = {
        name: get_string_field("document", name)
        for name in [*schema.required, *schema.times]
    }
    columns |= {
        name: get_string_field("document", name, if_absent="")
        for name in schema.optional
    }
    if schema.has_details:
        columns["details"] = to_json_text(
            get_field("document", "details"), if_absent="{}"
        )
    rejection_rules = {"not_an_object": ~is_object("document")}
    rejection_rules |= {f"missing_{name}": F.isnull(name) for name in schema.required}
    for name in schema.times:
        rejection_rules[f"bad_{name}"] = F.isnull(name) & ~to_json_text(
            get_field("document", name)
        ).isin("null", '""')
    parsed = (
        with_parsed_document(changes)
        .withColumns(columns)
        .withColumns({name: iso_time(name) for name in schema.times})
    )
    return parsed.withColumn("reason", first_matching_name(rejection_rules))


def get_latest_valid_documents(
    validated: DataFrame, schema: DocumentSchema
) -> DataFrame:
    """Return the latest valid document per id. A later invalid document does not supersede it."""
    return first_by_key(
        validated.filter("reason IS NULL"), ["id"], F.desc("change_id")
    ).select(*schema.columns)


def _get_rejected_documents(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL").select(
        "change_id", *ENTITY_KEY, "reason", "doc"
    )


def load_dimension(
    spark: SparkSession,
    *,
    kind: Literal["account", "asset"],
    changes: str,
    dimension: str,
    quarantine: str,
) -> None:
    """Overwrite the account or asset dimension with the latest valid document per id, and quarantine invalid ones."""
    documents = (
        CHANGES.read(spark, changes)
        .filter(HAS_FULL_DOC)
        .filter(F.col("entity_kind") == kind)
    )
    validated = materialize(
        parse_and_validate_documents(documents, DOCUMENT_SCHEMAS[kind]).drop("document")
    )
    run_concurrently(
        spark,
        lambda: StoredTable(spark, dimension).replace(
            get_latest_valid_documents(validated, DOCUMENT_SCHEMAS[kind])
        ),
        lambda: StoredTable(spark, quarantine).replace(
            _get_rejected_documents(validated)
        ),
    )


def get_asset_ids(changes: DataFrame) -> DataFrame:
    """Return the dimension id per asset type and code. Deleted assets are included because their prices are kept."""
    documents = with_parsed_document(
        changes.filter(f"entity_kind = 'asset' AND {HAS_FULL_DOC}")
    )
    assets = with_computed(
        documents,
        asset_type=get_string_field("document", "type"),
        asset_code=strip(get_string_field("document", "ticker")),
        asset_id=get_string_field("document", "id"),
    )
    id_mappings = assets.select(*ASSET_KEY, "asset_id", "change_id").dropna()
    return first_by_key(id_mappings, ASSET_KEY, F.desc("change_id")).drop("change_id")


def get_current_groups(
    changes: DataFrame, kinds: tuple[str, ...] = GROUP_KINDS
) -> DataFrame:
    """Return the latest full document per group, excluding groups that have since been deleted."""
    upserts_and_deletes = changes.filter(F.col("entity_kind").isin(*kinds)).filter(
        f"entity_id IS NOT NULL AND ({HAS_FULL_DOC} OR change_kind = 'delete')"
    )
    return first_by_key(upserts_and_deletes, ENTITY_KEY, F.desc("change_id")).filter(
        HAS_FULL_DOC
    )


def _with_members(groups: DataFrame) -> DataFrame:
    asset_codes = F.transform(elements("document", "$.details.members"), string_value)
    return with_computed(
        groups,
        members=F.coalesce(F.array_distinct(F.array_compact(asset_codes)), F.array()),
    )


def explode_group_members(
    changes: DataFrame, kinds: tuple[str, ...] = GROUP_KINDS
) -> DataFrame:
    """Return one row per current group and member asset code."""
    groups = _with_members(with_parsed_document(get_current_groups(changes, kinds)))
    return groups.selectExpr(*ENTITY_KEY, "explode(members) AS asset_code")


def load_group_dimensions(
    spark: SparkSession, *, changes: str, dimensions: str, quarantine: str
) -> None:
    """Overwrite the `sector`, `index`, `theme` and `members` tables in the `dimensions` directory."""
    groups = parse_and_validate_documents(
        get_current_groups(CHANGES.read(spark, changes)), GROUP_SCHEMA
    )
    validated = materialize(_with_members(groups).drop("document"))
    valid_groups = validated.filter("reason IS NULL")
    dimension_rows = valid_groups.selectExpr(
        *ENTITY_KEY, *GROUP_SCHEMA.columns, "size(members) AS member_count"
    )
    tables = {
        f"{dimensions}/{kind}": dimension_rows.filter(F.col("entity_kind") == kind)
        for kind in GROUP_KINDS
    }
    tables[f"{dimensions}/members"] = valid_groups.selectExpr(
        *ENTITY_KEY, "explode(members) AS asset_code"
    )
    tables[quarantine] = _get_rejected_documents(validated)
    run_concurrently(
        spark,
        *(partial(StoredTable(spark, path).replace, df) for path, df in tables.items()),
    )
