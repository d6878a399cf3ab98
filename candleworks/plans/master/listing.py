"""Parse the broker's asset list and rebuild the asset master from it each morning."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.errors import EmptyInputError
from candleworks.functions.text import strip, stripped_or_null
from candleworks.functions.times import wall_clock
from candleworks.operators.keyed import first_by_key
from candleworks.plans.collector.responses import (
    IS_ASSET_LIST,
    SUCCEEDED,
    with_list_items,
    with_status,
)
from candleworks.plans.master.targets import (
    DEFAULT_ASSET_TYPE,
    clean_master,
    with_clean_codes,
)
from candleworks.scratch import materialize
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import RESPONSES, UNIVERSE

# The keys under which the broker sends an asset's code and name, in order of preference.
CODE_KEYS = ["code", "stk_cd"]
NAME_KEYS = ["name", "stk_nm"]

_ASSET_TYPE = f"""CASE
    WHEN upper(cells.marketName) LIKE '%ETF%' THEN 'ETF'
    WHEN upper(cells.kind) = 'B' THEN 'BOND'
    ELSE '{DEFAULT_ASSET_TYPE}' END"""
_IS_COMPLETE = "asset_code IS NOT NULL AND asset_name IS NOT NULL"


def _first_non_empty(keys: list[str]) -> Column:
    """Return the first non-empty value among `keys`, trimmed.

    Only a missing, null or empty value falls back to the next key; a whitespace-only value yields null.
    """
    return stripped_or_null(
        F.coalesce(*(F.expr(f"nullif(cells.{key}, '')") for key in keys))
    )


def get_asset_list_pages(responses: DataFrame) -> DataFrame:
    """Return the successful asset-list responses. Each response is one page of its slot's list."""
    return with_status(responses.filter(IS_ASSET_LIST)).filter(SUCCEEDED)


def get_latest_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("slot") == pages.agg(F.max("slot")).scalar())


def parse_list_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per entry, with its asset type, code and name. Blank codes and names become null."""
    return (
        with_list_items(pages, [*CODE_KEYS, *NAME_KEYS, "kind", "marketName"])
        .selectExpr(
            "slot", "response_id", "posexplode_outer(items) AS (list_position, cells)"
        )
        .filter("cells IS NOT NULL")
        .select(
            "slot",
            "response_id",
            "list_position",
            F.expr(_ASSET_TYPE).alias("asset_type"),
            _first_non_empty(CODE_KEYS).alias("asset_code"),
            _first_non_empty(NAME_KEYS).alias("asset_name"),
        )
    )


def get_listed_assets(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by slot and asset code, keeping the first complete one."""
    deduplicated = first_by_key(
        entries.filter(_IS_COMPLETE),
        ["asset_code", "slot"],
        "response_id",
        "list_position",
    )
    return deduplicated.drop("response_id", "list_position")


def build_master(
    assets: DataFrame, universe: DataFrame, run_time: datetime
) -> DataFrame:
    """Build master rows from one asset list, flagging all assets as tradable and those in the universe as targets."""
    target_codes = with_clean_codes(universe).distinct().withColumn("wanted", F.lit(1))
    return (
        assets.join(target_codes, "asset_code", "left")
        .selectExpr(
            "asset_type",
            "asset_code",
            "asset_name",
            "1 AS is_tradable",
            "coalesce(wanted, 0) AS is_target",
        )
        .withColumns(dict.fromkeys(["created_at", "updated_at"], wall_clock(run_time)))
    )


def diff_master(assets: DataFrame, master: DataFrame) -> DataFrame:
    """Compare one asset list with the stored master and return the listed, delisted, retyped and renamed codes."""
    cleaned_master = clean_master(master.withColumn("stored_code", F.col("asset_code")))
    old_assets = first_by_key(cleaned_master, ["asset_code"], "stored_code").select(
        "asset_code",
        F.col("asset_type").alias("old_type"),
        strip("asset_name").alias("old_name"),
    )
    new_assets = assets.selectExpr(
        "asset_code", "asset_type AS new_type", "asset_name AS new_name"
    )
    change_type = """CASE
        WHEN old_type IS NULL THEN 'listed'
        WHEN new_type IS NULL THEN 'delisted'
        WHEN old_type != new_type THEN 'retyped'
        WHEN old_name != new_name THEN 'renamed' END"""
    return (
        old_assets.join(new_assets, "asset_code", "full")
        .selectExpr(
            "asset_code",
            f"{change_type} AS change",
            "old_type",
            "new_type",
            "old_name",
            "new_name",
        )
        .filter("change IS NOT NULL")
    )


def refresh_master(
    spark: SparkSession,
    *,
    responses: str,
    universe: str,
    master: str,
    run_time: datetime | None = None,
    listed_since: datetime = datetime.min,
) -> dict:
    """Overwrite the master table with the latest asset list. `run_time` defaults to that list's slot."""
    recent_responses = RESPONSES.read(spark, responses, listed_since.date()).filter(
        F.col("slot") >= wall_clock(listed_since)
    )
    entries = materialize(
        parse_list_entries(get_latest_pages(get_asset_list_pages(recent_responses)))
    )
    entry_stats = entries.selectExpr(
        "max(slot) AS slot",
        f"count_if({_IS_COMPLETE}) AS complete",
        f"count_if(NOT ({_IS_COMPLETE})) AS skipped",
    ).first()
    if not entry_stats.complete:
        raise EmptyInputError(
            f"the newest asset list has no usable entry; {master} keeps its content"
        )
    table = StoredTable(spark, master)
    table.replace(
        build_master(
            get_listed_assets(entries),
            UNIVERSE.read(spark, universe),
            run_time or entry_stats.slot,
        )
    )
    master_stats = (
        table.read()
        .selectExpr("count(*) AS prepared", "sum(is_target) AS targets")
        .first()
    )
    return {
        "slot": entry_stats.slot,
        "skipped": entry_stats.skipped,
        **master_stats.asDict(),
    }
