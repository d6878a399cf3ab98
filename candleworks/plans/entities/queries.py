"""Run the entity jobs and reports against a directory of input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from candleworks.plans.entities import attributes, dimensions, edits
from candleworks.scratch import create_scratch_folder
from candleworks.sources.json_lines import write_json_lines
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import CHANGES


def _load_and_read_dimension(spark: SparkSession, kind: str, changes: str) -> DataFrame:
    scratch_dir = create_scratch_folder(spark, kind)
    dimensions.load_dimension(
        spark,
        kind=kind,
        changes=changes,
        dimension=f"{scratch_dir}/table",
        quarantine=f"{scratch_dir}/bad",
    )
    return StoredTable(spark, f"{scratch_dir}/table").read()


def account_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the account dimension."""
    return _load_and_read_dimension(spark, "account", CHANGES.path(data_dir))


def asset_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the asset documents as JSON Lines, then load and return the asset dimension."""
    landing_path = f"{create_scratch_folder(spark, 'landed')}/assets.jsonl"
    documents = CHANGES.load(spark, data_dir).filter(
        f"entity_kind = 'asset' AND {dimensions.HAS_FULL_DOC}"
    )
    write_json_lines(documents, landing_path)
    return _load_and_read_dimension(spark, "asset", landing_path)


def group_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sector, index and theme dimensions and return their union, with each group's member count."""
    scratch_dir = create_scratch_folder(spark, "groups")
    dimensions.load_group_dimensions(
        spark,
        changes=CHANGES.path(data_dir),
        dimensions=scratch_dir,
        quarantine=f"{scratch_dir}/bad",
    )
    tables = [
        StoredTable(spark, f"{scratch_dir}/{kind}").read()
        for kind in dimensions.GROUP_KINDS
    ]
    return reduce(DataFrame.unionByName, tables).drop("id", "details")


def entity_changes_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change log and return the resulting entities."""
    scratch_dir = create_scratch_folder(spark, "entities")
    edits.apply_changes(
        spark,
        changes=CHANGES.path(data_dir),
        entities=f"{scratch_dir}/table",
        skipped=f"{scratch_dir}/skipped",
    )
    return StoredTable(spark, f"{scratch_dir}/table").read()


def entity_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each change in the log: its effect, or the reason it was a no-op."""
    return edits.compute_edit_outcomes(CHANGES.load(spark, data_dir))


def entity_composite_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return composite ids and sanitized file names, with the number of entities sharing each id."""
    return attributes.build_composite_ids(CHANGES.load(spark, data_dir))


def entity_details_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the documents' free-form details into typed attributes."""
    return attributes.explode_detail_attributes(CHANGES.load(spark, data_dir))
