"""Run the asset master jobs and reports against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.plans.master import listing
from candleworks.plans.master.periods import update_master_history
from candleworks.plans.master.targets import check_universe
from candleworks.scratch import create_scratch_folder
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import MASTER, RESPONSES, UNIVERSE


def asset_master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the master table from the latest asset list and return it."""
    master_path = create_scratch_folder(spark, "master")
    listing.refresh_master(
        spark,
        responses=RESPONSES.path(data_dir),
        universe=UNIVERSE.path(data_dir),
        master=master_path,
    )
    return StoredTable(spark, master_path).read()


def asset_master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes the next refresh would make to the master table."""
    entries = listing.parse_list_entries(
        listing.get_latest_pages(
            listing.get_asset_list_pages(RESPONSES.load(spark, data_dir))
        )
    )
    return listing.diff_master(
        listing.get_listed_assets(entries), MASTER.load(spark, data_dir)
    )


def asset_master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset code's names and types with their validity periods, built from all asset lists."""
    history_path = create_scratch_folder(spark, "master-history")
    update_master_history(
        spark, responses=RESPONSES.path(data_dir), master_history=history_path
    )
    return StoredTable(spark, history_path).read()


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manually maintained universe against the master table."""
    return check_universe(UNIVERSE.load(spark, data_dir), MASTER.load(spark, data_dir))
