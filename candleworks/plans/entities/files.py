"""Import entities from standalone JSON files, one document per file, without a change log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.documents import object_as_map, get_string_field
from candleworks.functions.times import leading_date
from candleworks.operators.keyed import join_lookup
from candleworks.operators.ordered import union_by_name
from candleworks.plans.entities.dimensions import (
    GROUP_KINDS,
    GROUP_SCHEMA,
    DOCUMENT_SCHEMAS,
    DocumentSchema,
    parse_and_validate_documents,
)
from candleworks.scratch import materialize
from candleworks.session import configure_session, run_concurrently
from candleworks.sources.folders import Folder
from candleworks.sources.small_files import read_small_files
from candleworks.sources.stored import StoredTable

SCHEMAS_BY_KIND = DOCUMENT_SCHEMAS | dict.fromkeys(GROUP_KINDS, GROUP_SCHEMA)

_REJECTION_STATUS = """CASE
    WHEN reason = 'not_an_object' THEN 'not_object'
    WHEN startswith(reason, 'missing_') THEN 'missing_field'
    WHEN startswith(reason, 'bad_') THEN 'bad_time' END"""


def read_entity_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read each non-empty file under `base_dir/<kind>/` as a row of `file_id`, `entity_kind`, `path` and `doc`.

    `file_id` is the first number in the path below the kind's folder, as in `asset/0042.json`, or null if there is none.
    """
    kinds = [
        kind for kind in Folder(spark, base_dir).names() if kind in SCHEMAS_BY_KIND
    ]
    if not kinds:
        raise FileNotFoundError(
            f"{base_dir} has none of the folders {', '.join(SCHEMAS_BY_KIND)}"
        )
    files = read_small_files(
        configure_session(spark), [f"{base_dir}/{kind}" for kind in kinds]
    )
    # The path is a URI, so skip digits in percent-escapes. A dash is a minus sign only in a folder name like `id=-7`.
    path_pattern = rf".*/({'|'.join(kinds)})/(?:%..|(?<!=)-|[^-\d])*+(-?\d*)"
    return files.select(
        F.regexp_extract("path", path_pattern, 2).try_cast("bigint").alias("file_id"),
        F.regexp_extract("path", path_pattern, 1).alias("entity_kind"),
        "path",
        F.col("text").alias("doc"),
    )


def _parse_files(files: DataFrame, schema: DocumentSchema) -> DataFrame:
    kinds = [
        kind for kind, kind_schema in SCHEMAS_BY_KIND.items() if kind_schema == schema
    ]
    unknown_keys = F.array_except(
        F.map_keys(object_as_map("document")), F.lit(schema.columns)
    )
    created_datetime = (
        get_string_field("document", "created_datetime")
        if schema.times
        else F.lit(None)
    )
    audit_columns = {
        "dropped_keys": F.array_join(F.sort_array(unknown_keys), ","),
        "created_date": leading_date(created_datetime),
    }
    return (
        parse_and_validate_documents(
            files.filter(F.col("entity_kind").isin(kinds)), schema
        )
        .withColumns(audit_columns)
        .drop("document")
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's typed fields and `status`.

    Among valid files with the same kind and id, the highest `file_id` is marked 'loaded' and the rest 'superseded'.
    """
    parsed = materialize(
        union_by_name(
            *(
                _parse_files(files, schema)
                for schema in dict.fromkeys(SCHEMAS_BY_KIND.values())
            )
        )
    )
    valid = parsed.filter("reason IS NULL")
    sort_key = F.struct("file_id", "path")
    latest = valid.groupBy("entity_kind", "id").agg(F.max(sort_key).alias("newest"))
    status = F.when(sort_key == F.col("newest"), "loaded").otherwise("superseded")
    rejected = parsed.filter("reason IS NOT NULL").select(
        *files.columns, F.expr(_REJECTION_STATUS).alias("status")
    )
    return union_by_name(
        join_lookup(valid, latest, ["entity_kind", "id"])
        .withColumn("status", status)
        .drop("doc"),
        rejected,
    )


def import_entity_files(
    spark: SparkSession, *, files: str, tables: str, quarantine: str
) -> DataFrame:
    """Load each entity kind's folder of JSON files into its own table, and return each file's status and dropped keys.

    Entities are upserted by id. Rejected files are quarantined without failing the job.
    """
    validated = materialize(
        validate_files(materialize(read_entity_files(spark, files)))
    )
    rejected = validated.filter("doc IS NOT NULL").select(
        "file_id", "entity_kind", "path", "status", "doc"
    )
    writes = [partial(StoredTable(spark, quarantine).upsert, rejected, ["path"])]
    for kind, schema in SCHEMAS_BY_KIND.items():
        loaded = validated.filter(
            f"entity_kind = '{kind}' AND status = 'loaded'"
        ).select(*schema.columns)
        writes.append(
            partial(StoredTable(spark, f"{tables}/{kind}").upsert, loaded, ["id"])
        )
    run_concurrently(spark, *writes)
    return validated.select(
        "file_id", "entity_kind", "status", "id", "dropped_keys", "created_date"
    )
