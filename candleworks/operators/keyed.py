"""Key-based ranking, deduplication, joins and updates."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import ColumnOrName
from candleworks.scratch import materialize

BROADCAST_LIMIT_BYTES = 32 * 2**20


def top_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, numbered from 1 in `rank_col`.

    Spark also applies the rank limit before the shuffle, so a hot key sends only `n` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_by_key(
    rows: DataFrame, keys: Sequence[str], *order: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_by_key(rows, keys, order, 1, "_place").drop("_place")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    rebalance: bool = True,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that was aggregated by the join keys.

    Adaptive query execution broadcasts the lookup table if it is small and otherwise splits skewed partitions, but
    only when both sides come directly from a shuffle. Rebalancing stops the join from reusing the aggregation's
    partitioning; `rebalance=False` skips that shuffle when the lookup table is already partitioned by other columns.
    """
    return rows.join(lookup.hint("rebalance") if rebalance else lookup, list(keys), how)


def is_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Scan a DataFrame of primitive columns to check whether it is small enough to broadcast."""
    sizes = [
        f"16 + coalesce(octet_length(`{name}`), 0)" if dtype == "string" else "16"
        for name, dtype in df.dtypes
    ]
    return (
        df.selectExpr(f"coalesce(sum({' + '.join(sizes)}), 0)").first()[0]
        <= limit_bytes
    )


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize a DataFrame before a join and add a broadcast hint if it is small enough.

    Adaptive query execution alone would shuffle the other side of the join before this side's size is known.
    """
    df = materialize(df)
    return F.broadcast(df) if is_small(df, limit_bytes) else df


def broadcast_or_shuffle(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Like `broadcast_if_small`, but fall back to a sort-merge join so that the other side is never broadcast."""
    df = materialize(df)
    return df.hint("broadcast" if is_small(df, limit_bytes) else "merge")


def filter_by_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ID occurs in `ids`. The ID range is pushed down to the scan to skip files outside it."""
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    return join_lookup(
        rows.filter(F.col(key).between(min_id, max_id)),
        ids.select(key).distinct(),
        [key],
        "left_semi",
    )


def all_equal(left: Sequence[ColumnOrName], right: Sequence[ColumnOrName]) -> Column:
    """Compare two lists of columns pairwise using null-safe equality. NaN also equals NaN."""
    return reduce(and_, (F.equal_null(a, b) for a, b in zip(left, right, strict=True)))


def delete_by_key(
    rows: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the rows whose key occurs in `deletes`, using a null-safe anti join."""
    delete_keys = [f"_unwanted_{key}" for key in keys]
    return rows.join(
        deletes.select(*keys).toDF(*delete_keys),
        all_equal(keys, delete_keys),
        "left_anti",
    )


def upsert_by_key(
    rows: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the incoming rows, replacing existing rows with the same key."""
    return delete_by_key(rows, incoming, keys).unionByName(incoming)


def update_by_key(
    rows: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Overwrite columns from `updates`, nulls included. It must have one row per key; unmatched keys are ignored."""
    update_cols = [name for name in updates.columns if name not in keys]
    joined = rows.join(
        updates.select(*keys, F.struct(*update_cols).alias("_patch")),
        list(keys),
        "left",
    )
    assignments = {
        name: F.expr(f"if(_patch IS NULL, `{name}`, _patch.`{name}`)")
        for name in update_cols
    }
    return joined.withColumns(assignments).select(*rows.columns)
