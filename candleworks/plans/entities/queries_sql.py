"""DuckDB SQL equivalents of the entity jobs."""

from candleworks.plans.shared_sql import (
    DOCUMENTS,
    GROUP_MEMBERS,
    json_string_at,
    strip_whitespace,
)

_ISO_TIME_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
)
_FIELDS = ["name", "source", "description"]


def _string_field(name: str) -> str:
    return json_string_at("object", name)


def _optional_string_field(name: str) -> str:
    return f"CASE WHEN json_exists(object, '$.{name}') THEN {_string_field(name)} ELSE '' END"


def timestamp_field(name: str) -> str:
    text = _string_field(name)
    market_offset = rf"to_hours(CASE WHEN regexp_matches({text}, '(Z|[+-]\d\d:\d\d)$') THEN 9 ELSE 0 END)"
    offset_text = rf"nullif(ltrim(regexp_extract({text}, '[+-]\d\d:\d\d$'), '+'), '')"
    source_offset = (
        f"coalesce(TRY_CAST({offset_text} || ':00' AS INTERVAL), to_hours(0))"
    )
    naive_timestamp = (
        rf"TRY_CAST(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    return f"CASE WHEN regexp_full_match({text}, '{_ISO_TIME_PATTERN}') THEN {naive_timestamp} - {source_offset} + {market_offset} END"


def _build_dimension_sql(
    kind: str,
    required_fields: list[str],
    optional_fields: list[str],
    timestamp_fields: list[str],
    *extra_columns: str,
) -> str:
    columns = [
        *(f'{_string_field(name)} AS "{name}"' for name in required_fields),
        *(f"{_optional_string_field(name)} AS {name}" for name in optional_fields),
        *(f"{timestamp_field(name)} AS {name}" for name in timestamp_fields),
        *extra_columns,
    ]
    checks = [
        *(f'"{name}" IS NOT NULL' for name in required_fields),
        *(
            f"({name} IS NOT NULL OR coalesce(json_extract_string(object, '$.{name}'), '') = '')"
            for name in timestamp_fields
        ),
    ]
    return f"""
WITH {DOCUMENTS}
SELECT {", ".join(columns)} FROM documents
WHERE entity_kind = '{kind}' AND change_kind IN ('create', 'upsert') AND {" AND ".join(checks)}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1"""


ACCOUNT_DIMENSION_LOAD_SQL = _build_dimension_sql(
    "account",
    ["id", "number", "source", "name"],
    ["description"],
    ["created_datetime", "opened_datetime", "closed_datetime"],
)

ASSET_DIMENSION_LOAD_SQL = _build_dimension_sql(
    "asset",
    ["id", "source", "name", "ticker", "type"],
    ["description", "region"],
    ["created_datetime", "listed_datetime", "delisted_datetime"],
    "coalesce(CAST(json_extract(object, '$.details') AS VARCHAR), '{}') AS details",
)

GROUP_DIMENSION_LOAD_SQL = f"""
WITH {GROUP_MEMBERS},
sizes AS (SELECT entity_kind, entity_id, count(*) AS size FROM members GROUP BY 1, 2)
SELECT entity_kind, entity_id, {_string_field("name")} AS name, {_string_field("source")} AS source,
    {_optional_string_field("description")} AS description, CAST(coalesce(size, 0) AS INT) AS member_count
FROM last_documents LEFT JOIN sizes USING (entity_kind, entity_id)
WHERE {_string_field("id")} IS NOT NULL AND name IS NOT NULL AND source IS NOT NULL"""

_NEXT_FIELDS = ", ".join(
    f"""CASE WHEN s.inserted_by IS NULL OR (e.change_kind != 'create' AND e.has_{name})
        THEN e.{name} ELSE s.{name} END""" for name in _FIELDS
)
_HAS_CHANGES = " OR ".join(
    f"(e.has_{name} AND e.{name} IS DISTINCT FROM s.{name})" for name in _FIELDS
)

# Recursive CTE that replays each entity's edits one at a time.
_STATES = f"""RECURSIVE {DOCUMENTS},
edits AS (
    SELECT change_id, entity_kind, entity_id, change_kind,
        {", ".join(f"{_string_field(name)} AS {name}, json_exists(object, '$.{name}') AS has_{name}" for name in _FIELDS)},
        row_number() OVER (PARTITION BY entity_kind, entity_id ORDER BY change_id) AS step
    FROM documents
    WHERE entity_id IS NOT NULL AND (change_kind = 'delete'
        OR (change_kind IN ('create', 'upsert', 'update') AND len(json_keys(object)) > 0))),
states(entity_kind, entity_id, step, change_id, inserted_by, name, source, description, outcome) AS (
    SELECT DISTINCT entity_kind, entity_id, CAST(0 AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
        '', '', '', ''
    FROM edits
    UNION ALL
    SELECT e.entity_kind, e.entity_id, e.step, e.change_id,
        CASE e.change_kind WHEN 'delete' THEN NULL WHEN 'update' THEN s.inserted_by
            ELSE coalesce(s.inserted_by, e.change_id) END,
        {_NEXT_FIELDS},
        CASE WHEN s.inserted_by IS NULL
                THEN CASE WHEN e.change_kind IN ('create', 'upsert') THEN 'inserted' ELSE 'not_found' END
            WHEN e.change_kind = 'create' THEN 'duplicate_key' WHEN e.change_kind = 'delete' THEN 'deleted'
            WHEN {_HAS_CHANGES} THEN 'changed' ELSE 'unchanged' END
    FROM states s
    JOIN edits e ON e.entity_kind = s.entity_kind AND e.entity_id = s.entity_id AND e.step = s.step + 1)"""

ENTITY_CHANGES_APPLY_SQL = f"""
WITH {_STATES}
SELECT entity_kind, entity_id, name, source, description, inserted_by FROM states
QUALIFY step = max(step) OVER (PARTITION BY entity_kind, entity_id) AND inserted_by IS NOT NULL"""

ENTITY_CHANGE_OUTCOMES_SQL = f"""
WITH {_STATES}
SELECT change_id, c.entity_kind, c.entity_id, coalesce(outcome, 'invalid') AS outcome
FROM entity_changes c LEFT JOIN states USING (change_id)"""

ENTITY_COMPOSITE_IDS_SQL = rf"""
WITH {DOCUMENTS},
keyed AS (
    SELECT change_id, entity_id,
        CASE entity_kind WHEN 'asset' THEN [{_string_field("type")}, {_string_field("ticker")}] WHEN 'account' THEN [{_string_field("number")}]
            ELSE [{_string_field("name")}] END || [{_string_field("source")}, entity_kind] AS raw
    FROM documents WHERE change_kind IN ('create', 'upsert') AND object IS NOT NULL),
cleaned AS (
    SELECT *, [regexp_replace({strip_whitespace("coalesce(piece, '')")}, '[|/_]', '', 'g') FOR piece IN raw] AS pieces
    FROM keyed)
SELECT change_id, CASE WHEN NOT list_contains(pieces, '') THEN array_to_string(pieces, '_') END AS composite_id,
    regexp_replace(composite_id, '[/\\:|]', '_', 'g') AS file_name,
    CASE WHEN composite_id IS NOT NULL THEN count(DISTINCT entity_id) OVER (PARTITION BY composite_id) END AS entities
FROM cleaned"""

ENTITY_DETAILS_RESTORE_SQL = f"""
WITH {DOCUMENTS},
restored AS (
    SELECT change_id, {_string_field("details")} AS text,
        CASE WHEN left(text, 1) = '{{' AND json_valid(text) THEN text
            ELSE CAST(json_extract(object, '$.details') AS VARCHAR) END AS details
    FROM documents),
flat AS (
    SELECT change_id, unnest(json_keys(details)) AS detail_key, unnest(json_extract(details, '$.*')) AS value,
        unnest(range(len(json_keys(details)))) AS place
    FROM restored WHERE json_type(details) = 'OBJECT')
SELECT change_id, detail_key,
    CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(json_type(value), 'null')) END AS value_kind,
    CASE WHEN value_kind IN ('string', 'boolean') THEN json_extract_string(value, '$') END AS text_value,
    CASE WHEN value_kind = 'number' THEN CAST(value AS DOUBLE) END AS number_value,
    CAST(CASE value_kind WHEN 'array' THEN json_array_length(value)
        WHEN 'object' THEN len(list_distinct(json_keys(value))) END AS INT) AS item_count
FROM flat
QUALIFY place = max(place) OVER (PARTITION BY change_id, detail_key)"""
