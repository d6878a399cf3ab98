"""Control where Spark evaluates expensive per-row expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each exactly once per row.

    Catalyst's predicate pushdown inlines a projection's expressions into the filter, which would re-parse a document
    for every reference. Generator output is never inlined this way.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(values))
    )
