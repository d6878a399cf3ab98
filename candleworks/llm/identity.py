"""Document key helpers for joining per-document results back to the source rows.

A document is identified by its id and its text. Rows that match on both are the same document, and ids are compared
with null-safe equality, so no operator requires ids to be unique or non-null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.operators.keyed import broadcast_if_small

DOCUMENT_KEY = ("doc_id", "text_hash")


def text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def document_join_condition(documents: DataFrame, keys: DataFrame) -> Column:
    """Build the join condition between documents and a materialized table with the `DOCUMENT_KEY` columns."""
    same_id = documents["doc_id"].eqNullSafe(keys["doc_id"])
    return same_id & (F.xxhash64(documents["text"]) == keys["text_hash"])


def materialize_keys(df: DataFrame) -> DataFrame:
    """Materialize the document key columns, broadcasting them if small to avoid shuffling the text in a join."""
    return broadcast_if_small(
        df.select(*(F.col(name).alias(name) for name in DOCUMENT_KEY))
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose document key is not in `excluded`, unchanged."""
    keys = materialize_keys(excluded)
    return documents.join(keys, document_join_condition(documents, keys), "left_anti")


def content_hash(df: DataFrame) -> Column:
    """Hash every column that Spark can hash, for use as a deterministic tiebreaker when ordering rows."""
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(
        *(df["`" + name.replace("`", "``") + "`"] for name in hashable_columns)
    )
