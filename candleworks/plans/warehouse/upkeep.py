"""Stored table maintenance: compact small files and list unreferenced folders."""

from pyspark.sql import SparkSession

from candleworks.sources.stored import StoredTable


def _open_existing_table(spark: SparkSession, location: str) -> StoredTable:
    table = StoredTable(spark, location)
    if not table.exists:
        raise FileNotFoundError(f"no table is stored at {location}")
    return table


def compact_table(spark: SparkSession, *, table: str) -> dict:
    """Compact a table built from many small appends, such as a streaming ledger, into fewer files."""
    stored_table = _open_existing_table(spark, table)
    folders_before = len(stored_table.folders)
    stored_table.replace(
        stored_table.read()
        if stored_table.partition_by
        else stored_table.read().hint("rebalance")
    )
    return {"folders_before": folders_before, "folders": len(stored_table.folders)}


def list_retired_folders(spark: SparkSession, *, table: str) -> list[str]:
    """List a stored table's folders left unreferenced by purges and rewrites, for external cleanup."""
    return _open_existing_table(spark, table).retired_folders()
