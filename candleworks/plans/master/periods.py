"""Asset master history (SCD Type 2): the validity periods of each asset code's name and type."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.times import wall_clock
from candleworks.plans.collector.responses import IS_ASSET_LIST
from candleworks.plans.master.listing import (
    parse_list_entries,
    get_asset_list_pages,
    get_listed_assets,
)
from candleworks.scratch import materialize
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import RESPONSES

_VERSION_COLUMNS = ["asset_code", "asset_type", "asset_name"]


def extend_periods(
    periods: DataFrame | None, assets: DataFrame, slots: Sequence[datetime]
) -> DataFrame:
    """Extend the existing validity periods with the asset lists of later `slots`, which must be sorted.

    Uses gaps and islands: the lists are numbered from 1, open periods count as list 0, and each run of consecutive
    numbers forms a period. A code has one row per list, so window partition size is bounded by the number of lists.
    """
    slot_array = F.array(*map(wall_clock, slots)).cast("array<timestamp_ntz>")
    snapshots = assets.select(
        *_VERSION_COLUMNS,
        F.col("slot").alias("valid_from"),
        F.array_position(slot_array, F.col("slot")).alias("number"),
    )
    if periods is not None:
        open_periods = periods.filter("valid_to IS NULL")
        snapshots = snapshots.unionByName(
            open_periods.selectExpr(*_VERSION_COLUMNS, "valid_from", "0L AS number")
        )
    extended_periods = (
        snapshots.selectExpr(
            "*",
            f"number - rank() OVER (PARTITION BY {', '.join(_VERSION_COLUMNS)} ORDER BY number) AS run",
        )
        .groupBy(*_VERSION_COLUMNS, "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.get(slot_array, F.expr("int(max(number))")).alias("valid_to"),
        )
        .select("asset_code", "valid_from", "valid_to", "asset_type", "asset_name")
    )
    return (
        extended_periods
        if periods is None
        else extended_periods.unionByName(periods.filter("valid_to IS NOT NULL"))
    )


def roll_back_periods(periods: DataFrame, slot: datetime) -> DataFrame:
    """Roll the periods back to their state before the asset lists at or after `slot` were applied."""
    valid_to = F.when(F.col("valid_to") < wall_clock(slot), F.col("valid_to"))
    return periods.filter(F.col("valid_from") < wall_clock(slot)).withColumn(
        "valid_to", valid_to
    )


def update_master_history(
    spark: SparkSession, *, responses: str, master_history: str
) -> dict:
    """Incrementally update the stored periods from new asset-list pages. Pages and lists may arrive in any order.

    Processed pages are stored with the table, which is rebuilt from the earliest slot that has a new page.
    """
    table = StoredTable(spark, master_history)
    processed_pages_table = StoredTable(
        spark, f"{master_history}/_pages", partition_by="slot_date"
    )
    list_responses = RESPONSES.read(spark, responses).filter(IS_ASSET_LIST)
    if processed_pages_table.exists:
        list_responses = list_responses.join(
            processed_pages_table.read(), "response_id", "left_anti"
        )
    pages = new_pages = materialize(
        get_asset_list_pages(list_responses).withColumn("slot_date", F.to_date("slot"))
    )
    earliest_slot, list_count = new_pages.agg(
        F.min("slot"), F.count_distinct("slot")
    ).first()
    if list_count or not table.exists:
        earliest_slot = earliest_slot or datetime.max
        if processed_pages_table.exists:
            later_pages = processed_pages_table.read(
                day
                for day in processed_pages_table.days()
                if day >= earliest_slot.date()
            )
            pages = new_pages.unionByName(
                later_pages.filter(F.col("slot") >= wall_clock(earliest_slot))
            )
        slots = sorted(row.slot for row in pages.select("slot").distinct().collect())
        periods = (
            roll_back_periods(table.read(), earliest_slot) if table.exists else None
        )
        table.replace(
            extend_periods(periods, get_listed_assets(parse_list_entries(pages)), slots)
        )
        # Mark the pages as processed last, so they are reprocessed if the job is interrupted.
        processed_pages_table.append(new_pages)
    return {"lists_added": list_count}
