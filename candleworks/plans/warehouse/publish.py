"""Publish the lake's bars to the price fact table and as JSON for non-Spark consumers."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.errors import JobError
from candleworks.market import ASSET_KEY, BAR_KEY, OHLCV
from candleworks.operators.keyed import is_small
from candleworks.plans.entities.dimensions import get_asset_ids
from candleworks.plans.master.targets import asset_names
from candleworks.scratch import materialize
from candleworks.session import run_concurrently
from candleworks.sources.folders import Folder, object_location
from candleworks.sources.json_lines import read_json_lines, write_json_lines
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import CHANGES, LAKE, MASTER

EXPORT_SCHEMA = (
    "asset_type string, asset_code string, market_time timestamp_ntz, asset_name string, open_price double, "
    "high_price double, low_price double, close_price double, volume bigint, partition_date date"
)


def _join_dimension(
    bars: DataFrame, dimension: DataFrame, keys: list[str]
) -> DataFrame:
    """Left join bars to a materialized dimension, keeping them clustered by date.

    A small dimension is broadcast to avoid shuffling the bars.
    """
    if is_small(dimension):
        return bars.join(F.broadcast(dimension), keys, "left")
    return bars.join(dimension, keys, "left").hint("rebalance", "partition_date")


def build_price_facts(bars: DataFrame, asset_ids: DataFrame) -> DataFrame:
    """Build one fact row per bar, with the asset's dimension ID or an empty string if there is no match."""
    return _join_dimension(bars, asset_ids, ASSET_KEY).selectExpr(
        *ASSET_KEY,
        "market_time AS datetime",
        "coalesce(asset_id, '') AS asset_id",
        *(f"double({name}) AS {name.removesuffix('_price')}" for name in OHLCV),
        "created_at AS modified_datetime",
        "partition_date",
    )


def load_price_facts(
    spark: SparkSession,
    *,
    lake: str,
    changes: str,
    facts: str,
    unmatched: str,
    first_day: date = date.min,
) -> dict:
    """Load lake partitions into the fact table and record the assets missing from the asset dimension."""
    bars = LAKE.read(spark, lake).filter(f"partition_date >= DATE '{first_day}'")
    asset_ids = materialize(get_asset_ids(CHANGES.read(spark, changes)))
    unmatched_assets = (
        bars.groupBy(*ASSET_KEY)
        .agg(F.count("*").alias("bars"))
        .join(asset_ids, ASSET_KEY, "left_anti")
    )
    fact_table = StoredTable(spark, facts, partition_by="partition_date")
    unmatched_table = StoredTable(spark, unmatched)

    def write_unmatched_assets() -> int:
        unmatched_table.replace(unmatched_assets)
        return unmatched_table.read().count()

    unmatched_count, days = run_concurrently(
        spark,
        write_unmatched_assets,
        lambda: fact_table.replace_days(
            build_price_facts(bars, asset_ids), regroup=False
        ),
    )
    return {"days": days, "assets_without_id": unmatched_count}


def export_bars(
    spark: SparkSession,
    *,
    lake: str,
    master: str,
    root: str,
    key: str,
    prefix: str = "",
) -> dict:
    """Export the lake's bars with asset names to root/prefix/key as JSON Lines, partitioned by date.

    The directory contains a single export and nothing else, so consumers can read it in full. The new export is written
    to a staging directory and then moved into place. Any existing export is moved to the path returned as `previous`.
    """
    location = object_location(root, prefix, key)
    parent, _, export_name = location.rpartition("/")
    export_folder = Folder(spark, location)
    allowed_prefixes = ("partition_date=", "_SUCCESS", ".")
    if export_folder.is_file() or not all(
        entry.startswith(allowed_prefixes) for entry in export_folder.names()
    ):
        raise JobError(f"{location} holds something other than an export")
    name_lookup = materialize(asset_names(MASTER.read(spark, master)))
    enriched_bars = _join_dimension(LAKE.read(spark, lake), name_lookup, ["asset_code"])
    run_dir = f"{parent}/_{export_name}_runs/{uuid.uuid4().hex}"
    write_json_lines(
        enriched_bars.select(*BAR_KEY, "asset_name", *OHLCV, "partition_date"),
        f"{run_dir}/{export_name}",
        "partition_date",
    )

    backup_path = (
        f"{run_dir}/previous/{export_name}" if export_folder.exists() else None
    )
    if backup_path:
        Folder(spark, parent).hand_over(
            export_name, Folder(spark, f"{run_dir}/previous")
        )
    Folder(spark, run_dir).hand_over(export_name, Folder(spark, parent))
    return {
        "location": location,
        "folders": export_folder.matching("partition_date=*"),
        "previous": backup_path,
    }


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read exported bars using an explicit schema."""
    return read_json_lines(spark, location, EXPORT_SCHEMA)
