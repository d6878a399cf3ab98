"""Strict JSON parsing, with an explicit schema when the structure is known and as a variant otherwise.

A variant distinguishes strings, numbers, nulls and missing keys, but is several times slower to parse.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions import ColumnOrName, as_column

# The field where `parse_with_schema` stores the raw text of a record that does not match the schema.
CORRUPT_RECORD_COLUMN = "_misfit"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, no matter how often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def parse_document(text: ColumnOrName) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect this, the text is wrapped in a two-element
    array with its own hash as a sentinel: trailing text either invalidates the array or displaces the sentinel.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    return _evaluate_once(
        elements(wrapped),
        lambda pair: F.when(
            (F.size(pair) == 2) & (F.to_json(F.get(pair, 1)) == sentinel),
            F.get(pair, 0),
        ),
    )


def parse_with_schema(text: ColumnOrName, schema: str) -> Column:
    """Parse the leading JSON object into the schema's fields plus `CORRUPT_RECORD_COLUMN`, ignoring other fields."""
    return F.from_json(
        text, f"{schema}, {CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )


def parse_object(text: ColumnOrName, schema: str) -> Column:
    """Parse text with a schema, returning null unless it is exactly one JSON object.

    Uses the same sentinel check as `parse_document`.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"pair":['), text, F.lit(',{"_seal":'), sentinel, F.lit("}]}")
    )
    return _evaluate_once(
        parse_with_schema(wrapped, f"pair array<struct<{schema}, _seal string>>")[
            "pair"
        ],
        lambda pair: F.when(
            (F.size(pair) == 2) & (F.get(pair, 1)["_seal"] == sentinel), F.get(pair, 0)
        ),
    )


def get_field(document: ColumnOrName, path: str) -> Column:
    """Return the field at a dotted path as a variant. A missing field is SQL null; a JSON null is a variant null."""
    return F.try_variant_get(document, f"$.{path}", "variant")


def elements(value: ColumnOrName, path: Column | str = "$") -> Column:
    """Return the elements of a JSON array as variants, or null for any other type."""
    return F.try_variant_get(value, path, "array<variant>")


def object_as_map(value: ColumnOrName) -> Column:
    """Return a JSON object as a map of variants, or null for any other type."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def get_array_as_string_maps(document: ColumnOrName, field_name: Column) -> Column:
    """Return an array field with each object converted to a string map and any other element to null.

    Numbers in scientific notation stay in scientific notation. They are the only numbers parsed as doubles.
    """

    def to_string(_: Column, value: Column) -> Column:
        with_exponent = F.format_string("%.17e", value.try_cast("double"))
        return F.when(F.schema_of_variant(value) == "DOUBLE", with_exponent).otherwise(
            value.cast("string")
        )

    objects = F.try_variant_get(
        document, F.concat(F.lit("$."), field_name), "array<map<string,variant>>"
    )
    return F.transform(objects, lambda fields: F.transform_values(fields, to_string))


def is_object(value: ColumnOrName) -> Column:
    """Check for a JSON object. Only objects cast to a struct, and this cast does not traverse their fields."""
    return F.isnotnull(F.try_variant_get(value, "$", "struct<_:string>"))


def string_value(value: ColumnOrName) -> Column:
    """Return the decoded JSON string, or null for any other type."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def get_string_field(
    document: ColumnOrName, field_name: str, if_absent: str | None = None
) -> Column:
    """Return a string field, `if_absent` if it is missing, or null if it has another type."""
    value = get_field(document, field_name)
    if if_absent is None:
        return string_value(value)
    return F.when(F.isnull(value), if_absent).otherwise(string_value(value))


def to_json_text(value: ColumnOrName, if_absent: str = "null") -> Column:
    """Serialize a value to JSON without escaping non-ASCII characters."""
    return F.coalesce(F.to_json(value), F.lit(if_absent))


def value_kind(value: ColumnOrName) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return F.regexp_replace(
        F.replace(type_name, F.lit("void"), F.lit("null")),
        "bigint|double|decimal.*",
        "number",
    )


def decode_nested_json(value: ColumnOrName) -> Column:
    """Decode a string-encoded JSON object or array, one level only. Other values are returned unchanged."""
    text = string_value(value)
    return F.coalesce(
        F.when(F.substring(text, 1, 1).isin("{", "["), parse_document(text)),
        as_column(value),
    )
