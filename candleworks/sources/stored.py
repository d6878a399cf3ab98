"""Versioned Parquet tables with atomic commits.

Spark's overwrite modes delete before they commit, so a job that fails midway loses data. Here every write goes to
a new folder and is then committed by a small, versioned manifest that lists the table's folders:

    history/_versions/0000000002.json
    history/write=3f9c.../partition_date=2026-06-18/part-....parquet
    history/write=a41d.../partition_date=2026-06-19/part-....parquet

Files are never deleted: `retired_folders` lists candidates for external cleanup. Concurrent writers are not supported.
Existing Hive-style partitions become the first version; any other content raises an error rather than being hidden.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from candleworks.errors import ConcurrentWriteError, EmptyInputError, JobError
from candleworks.functions.times import to_period_index
from candleworks.operators.keyed import delete_by_key, upsert_by_key
from candleworks.scratch import materialize
from candleworks.sources.folders import Folder

Progress = int | str | None

# Multiplier for packing (date, hour) into one integer. Exceeds the number of hours from year 1 to year 9999.
_HOUR_NUMBERS = 10**8


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct non-null dates, sorted. The result is bounded by the calendar, not the row count."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def is_stored_table(spark: SparkSession, location: str) -> bool:
    """Return whether a `StoredTable` has been written to the location, even if nothing is committed yet."""
    return any(
        Folder(spark, location).last_name(pattern)
        for pattern in ("_versions/*.json", "write=*")
    )


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else date.fromisoformat(value)


class StoredTable:
    """A snapshot of a table at the time it was opened, plus any changes committed through this instance.

    A new table is partitioned by `partition_by`; an existing table reads its partition column from the manifest.
    Day-based methods require a date partition column. If `timed_by` names a timestamp column, the manifest indexes
    the hours in each folder, so reads for specific hours can skip the other folders.

    Each commit can record a `progress` marker, such as a batch ID, atomically with its data, so a restarted job can
    tell what it has already applied. Rows are shuffled by the partition column before writing; pass `regroup=False`
    to skip the shuffle when each task already holds rows for only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        timed_by: str | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._versions = Folder(spark, f"{self.location}/_versions")
        latest_manifest_name = self._versions.last_name("*.json")
        manifest = (
            json.loads(self._versions.read_text(latest_manifest_name))
            if latest_manifest_name
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.partition_by: str | None = manifest.get("partition_by", partition_by)
        self.timed_by: str | None = manifest.get("timed_by") or timed_by
        self.folders: list[str] = (
            manifest["folders"] if manifest else self._plain_partitions()
        )
        self.progress: Progress = manifest.get("progress")
        self._hours: dict[str, list[str]] = manifest.get("hours", {})
        self._schema = StructType.fromJson(manifest["schema"]) if manifest else None
        if self.folders and not manifest:
            self._schema = self._load(self.folders, None).schema

    @property
    def exists(self) -> bool:
        return self._schema is not None

    def has_applied(self, progress: int | str) -> bool:
        return self.progress is not None and progress <= self.progress

    def days(self) -> list[date]:
        """Return the sorted partition dates without scanning any data."""
        return sorted(
            {_parse_partition_date(folder) for folder in self.folders} - {None}
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions. Later commits don't affect it."""
        if not self.exists:
            raise FileNotFoundError(f"no table is stored at {self.location}")
        return self.read_folders(
            self.folders if days is None else self.folders_of(days)
        )

    def read_folders(
        self, folders: Sequence[str], metadata_column: str | None = None
    ) -> DataFrame:
        """Read the given folders, optionally including `metadata_column`, a hidden string column such as `_why`."""
        metadata_fields = (
            [StructField(metadata_column, StringType())] if metadata_column else []
        )
        return self._scan(folders, StructType([*self._schema, *metadata_fields]))

    def folders_of(self, partitions: Iterable[date | int]) -> list[str]:
        partition_values = set(map(str, partitions))
        return [
            folder
            for folder in self.folders
            if folder.rpartition("=")[2] in partition_values
        ]

    def folders_holding(self, predicate: Callable[[datetime], bool]) -> list[str]:
        """Return the folders with a row whose `timed_by` hour matches `predicate`, regardless of partition date."""
        self._note_older_folders(self.folders)
        hours_by_folder = {
            folder: map(datetime.fromisoformat, self._hours[folder])
            for folder in self.folders
        }
        return [
            folder
            for folder in self.folders
            if any(map(predicate, hours_by_folder[folder]))
        ]

    def days_holding(self, predicate: Callable[[date], bool]) -> list[date]:
        """Return the partitions with a row whose `timed_by` date matches `predicate`."""
        return sorted(
            set(
                map(
                    _parse_partition_date,
                    self.folders_holding(lambda hour: predicate(hour.date())),
                )
            )
            - {None}
        )

    def replace(
        self,
        df: DataFrame,
        *,
        allow_empty: bool = True,
        regroup: bool = True,
        progress: Progress = None,
    ) -> None:
        """Overwrite the entire table with `df`."""
        new_folders = self._write(df, regroup)
        if not allow_empty and self._scan(new_folders, df.schema).isEmpty():
            raise EmptyInputError(
                f"no rows to store; {self.location} keeps its content"
            )
        self._publish(new_folders, df.schema, progress)

    def replace_days(
        self,
        df: DataFrame,
        days: Iterable[date] = (),
        *,
        regroup: bool = True,
        progress: Progress = None,
    ) -> list[date]:
        """Overwrite the partitions present in `df` and return their dates. Other partitions in `days` are dropped."""
        new_folders = self._write(df, regroup)
        written_days = [_parse_partition_date(folder) for folder in new_folders]
        self._publish(
            self._folders_except([*days, *written_days]) + new_folders,
            df.schema,
            progress,
        )
        return written_days

    def replace_by_hour(self, df: DataFrame, folders: Sequence[str]) -> None:
        """Replace `folders` with `df`, writing each hour separately so later updates rewrite only affected hours."""
        new_folders = self._write(df, by_hour=True)
        self._publish(
            sorted(set(self.folders) - set(folders)) + new_folders, df.schema, None
        )

    def drop_days(self, days: Iterable[date]) -> None:
        retained_folders = self._folders_except(days)
        if retained_folders != self.folders:
            self._publish(retained_folders, self._schema, None)

    def append(
        self, df: DataFrame, *, regroup: bool = True, progress: Progress = None
    ) -> DataFrame:
        """Append `df` and return the new rows, read back from storage."""
        new_folders = self._write(df, regroup)
        self._publish(self.folders + new_folders, df.schema, progress)
        return self._scan(new_folders, df.schema)

    def append_once(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if `batch_id` is already committed."""
        if not self.has_applied(batch_id):
            self.append(df, progress=batch_id)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append and return the rows whose key is not in the table. A key must always map to the same partition."""
        if self.folders:
            df = materialize(df)
            # Use a sort-merge join: existing keys are far smaller on disk than they would be in a broadcast.
            df = delete_by_key(df, self.read_days_of(df).hint("merge"), keys)
        return self.append(df)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], *, moved_from: Iterable[date] = ()
    ) -> None:
        """Upsert by key, rewriting only the partitions in `df` and the keys' previous partitions (`moved_from`)."""
        if not self.folders:
            self.replace(df)
            return
        df = materialize(df)
        if self.partition_by:
            affected_days = {*collect_distinct_days(df, self.partition_by), *moved_from}
            self.replace_days(
                upsert_by_key(self.read(affected_days), df, keys), affected_days
            )
        else:
            self.replace(upsert_by_key(self.read(), df, keys))

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions whose dates appear in `df`, or the whole table if it is unpartitioned."""
        return self.read(
            collect_distinct_days(df, self.partition_by) if self.partition_by else None
        )

    def retired_folders(self) -> list[str]:
        """List folders this version doesn't reference. Delete them only while no job reads or writes the table."""
        legacy_folders = (
            Folder(self.spark, self.location).matching(f"{self.partition_by}=*")
            if self.partition_by
            else []
        )
        unreferenced_folders = {*legacy_folders, *self._folders_in("write=*")} - set(
            self.folders
        )
        return [f"{self.location}/{folder}" for folder in sorted(unreferenced_folders)]

    def _plain_partitions(self) -> list[str]:
        folder = Folder(self.spark, self.location)
        entry_names = [
            name for name in folder.names() if not name.startswith(("_", ".", "write="))
        ]
        if folder.is_file() or not all(
            name.startswith(f"{self.partition_by}=") for name in entry_names
        ):
            raise JobError(
                f"{self.location} holds files that a stored table would hide; "
                "choose an empty location, and copy any bars into it with import-bars"
            )
        return entry_names

    def _folders_except(self, days: Iterable[date]) -> list[str]:
        excluded_days = set(days)
        return [
            folder
            for folder in self.folders
            if _parse_partition_date(folder) not in excluded_days
        ]

    def _folders_in(self, write_glob: str) -> list[str]:
        pattern = (
            f"{write_glob}/{self.partition_by}=*" if self.partition_by else write_glob
        )
        return Folder(self.spark, self.location).matching(pattern)

    def _load(self, folders: Sequence[str], schema: StructType | None) -> DataFrame:
        paths = [f"{self.location}/{folder}" for folder in folders]
        return self.spark.read.load(paths, "parquet", schema, basePath=self.location)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in schema.toNullable()
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        # Legacy partitions sit one level above those under `write=`, and a single scan can't mix the two layouts.
        folder_groups = (
            [
                folder
                for folder in folders
                if folder.startswith("write=") == is_versioned
            ]
            for is_versioned in (True, False)
        )
        return reduce(
            DataFrame.union,
            (
                self._load(group, schema).select(*schema.names)
                for group in folder_groups
                if group
            ),
        )

    def _write(
        self, df: DataFrame, regroup: bool = True, by_hour: bool = False
    ) -> list[str]:
        """Write `df` to a new folder or, with `by_hour`, to one folder per hour of day, suffixed with that hour."""
        if self.folders and not self.version:
            self._publish(self.folders, self._schema, None)
        write_id = f"w{uuid.uuid4().hex}"
        if self.partition_by and regroup:
            # Rebalancing produces few files per partition while splitting partitions too large for one task.
            df = df.hint("rebalance", self.partition_by)
        observation = Observation()
        if self.timed_by:
            df = df.observe(observation, self._days_and_hours())
        if by_hour:
            df = df.withColumn(
                "write",
                F.concat_ws("h", F.lit(write_id), F.hour(self.timed_by).cast("string")),
            )
            df.write.parquet(
                self.location, "append", partitionBy=["write", self.partition_by]
            )
        else:
            df.write.parquet(
                f"{self.location}/write={write_id}", partitionBy=self.partition_by
            )
        new_folders = self._folders_in(
            f"write={write_id}*" if by_hour else f"write={write_id}"
        )
        if self.timed_by and new_folders:
            self._note(new_folders, observation.get["found"])
        return new_folders

    def _days_and_hours(self) -> Column:
        """Aggregate distinct (partition date, hour) pairs, packed as integers: far cheaper per row than structs."""
        packed_pair = F.unix_date(self.partition_by).cast(
            "long"
        ) * _HOUR_NUMBERS + to_period_index(self.timed_by, 60)
        return F.to_json(F.collect_set(packed_pair)).alias("found")

    def _note(self, folders: Sequence[str], packed_pairs_json: str) -> None:
        hours_by_day = defaultdict(list)
        for day, hour in (
            divmod(packed_pair, _HOUR_NUMBERS)
            for packed_pair in sorted(json.loads(packed_pairs_json))
        ):
            hours_by_day[date(1970, 1, 1) + timedelta(days=day)].append(
                datetime.min + timedelta(hours=hour)
            )
        for folder in folders:
            hour_match = re.match(r"write=\w+h(\d+)/", folder)
            folder_hours = (
                hour
                for hour in hours_by_day[_parse_partition_date(folder)]
                if not hour_match or hour.hour == int(hour_match[1])
            )
            self._hours[folder] = [
                hour.isoformat(timespec="hours") for hour in folder_hours
            ]

    def _note_older_folders(self, folders: Sequence[str]) -> None:
        """Backfill the hour index for legacy folders and those written without `timed_by`, scanning each once."""
        if unindexed_folders := [
            folder for folder in folders if folder not in self._hours
        ]:
            self._note(
                unindexed_folders,
                self.read_folders(unindexed_folders)
                .agg(self._days_and_hours())
                .first()
                .found,
            )

    def _publish(
        self, folders: list[str], schema: StructType, progress: Progress
    ) -> None:
        version = self.version + 1
        progress = self.progress if progress is None else progress
        schema = StructType(
            [field for field in schema if not field.name.startswith("_")]
        )
        if self.timed_by:
            self._note_older_folders(folders)
        manifest = {
            "version": version,
            "partition_by": self.partition_by,
            "timed_by": self.timed_by,
            "progress": progress,
            "folders": folders,
            "hours": {
                folder: self._hours[folder]
                for folder in folders
                if folder in self._hours
            },
            "schema": schema.jsonValue(),
        }
        if not self._versions.publish_text(
            f"{version:010d}.json", json.dumps(manifest)
        ):
            raise ConcurrentWriteError(
                f"{self.location} was changed by another writer; run the job again"
            )
        self.version, self.folders, self.progress, self._schema = (
            version,
            folders,
            progress,
            schema,
        )
