"""Clean and query the asset master, whose codes and types may be whitespace-padded or blank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.text import strip, stripped_or_null
from candleworks.market import ASSET_KEY

DEFAULT_ASSET_TYPE = "STOCK"
IS_COLLECTED = "is_tradable = 1 AND is_target = 1"


def with_clean_codes(df: DataFrame) -> DataFrame:
    """Trim asset codes and drop rows whose code is null or blank."""
    return df.withColumn("asset_code", strip("asset_code")).filter("asset_code != ''")


def clean_master(master: DataFrame) -> DataFrame:
    """Trim codes and types, defaulting blank types to stock. Trimming may produce duplicate codes."""
    asset_type = F.coalesce(stripped_or_null("asset_type"), F.lit(DEFAULT_ASSET_TYPE))
    return with_clean_codes(master).withColumn("asset_type", asset_type)


def get_collection_targets(master: DataFrame) -> DataFrame:
    """Return the distinct keys of the assets whose prices are collected."""
    return clean_master(master.filter(IS_COLLECTED)).select(*ASSET_KEY).distinct()


def asset_names(master: DataFrame) -> DataFrame:
    """Return one name per asset code, taking the minimum name when trimming produces duplicate codes."""
    return (
        with_clean_codes(master)
        .groupBy("asset_code")
        .agg(F.min("asset_name").alias("asset_name"))
    )


def check_universe(universe: DataFrame, master: DataFrame) -> DataFrame:
    """Report whether each code in the universe or flagged as a target is being collected and, if not, why."""
    universe_codes = with_clean_codes(universe).withColumn("in_universe", F.lit(True))
    status = f"""CASE
        WHEN count(in_universe) = 0 THEN 'dropped_from_universe'
        WHEN count(is_target) = 0 THEN 'not_listed'
        WHEN bool_or({IS_COLLECTED}) THEN 'collected'
        WHEN bool_or(is_tradable = 1) THEN 'not_flagged'
        ELSE 'not_tradable' END"""
    return (
        universe_codes.unionByName(with_clean_codes(master), allowMissingColumns=True)
        .groupBy("asset_code")
        .agg(
            F.expr("count(in_universe) AS universe_entries"),
            F.expr(f"{status} AS status"),
            F.expr("min(asset_name) AS asset_name"),
            F.expr("bool_or(is_target = 1) AS flagged"),
        )
        .filter("universe_entries > 0 OR flagged")
        .drop("flagged")
    )
