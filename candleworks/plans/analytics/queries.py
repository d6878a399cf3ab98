"""Lake analytics queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.plans.analytics import bands
from candleworks.plans.analytics.clipping import sigma_clipped_limits
from candleworks.plans.entities.dimensions import explode_group_members
from candleworks.scratch import create_scratch_folder
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import CHANGES, LAKE


def rolling_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the band history for a 20-bar moving average, plus or minus two standard deviations."""
    scratch_dir = create_scratch_folder(spark, "bands")
    bands.compute_rolling_bands(
        spark,
        lake=LAKE.path(data_dir),
        band_history=f"{scratch_dir}/history",
        current_bands=f"{scratch_dir}/current",
    )
    return StoredTable(spark, f"{scratch_dir}/history").read().drop("partition_date")


def ewma_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponentially weighted bands for each bar."""
    return bands.exponential_price_bands(LAKE.load(spark, data_dir))


def clipped_return_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's limits for five-minute returns, excluding outliers."""
    return sigma_clipped_limits(LAKE.load(spark, data_dir))
