"""Read large numbers of small text files, one row per file.

Spark's reader keeps every file status on the driver and assigns only a few dozen files to each task. On a mounted file
system, tasks therefore list and open the files directly, and the listing itself is a distributed DataFrame.
"""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.scratch import materialize
from candleworks.sources.folders import Folder

_ENTRY_SCHEMA = "path string, is_folder boolean"
_PATHS_PER_TASK = 20_000
_NAMES_PER_BATCH = 10_000
_FILES_PER_BATCH = 256

# Mirror Spark's rules for skipping hidden files, detecting compressed files and escaping paths.
_HIDDEN_PATTERN = re.compile(r"^\.|^_[^=]*$|\._COPYING_$")
_COMPRESSED_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_URI_ESCAPE_PATTERN = re.compile(r"[^\w\-!.~'()*,;:$&+=/@¡-\U0010ffff]|\s")


def read_small_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Return the `path` (as a URI) and `text` of every non-empty, non-hidden file under the given folders."""
    mounted_paths = [Folder(spark, folder).mounted_path() for folder in folders]
    if all(mounted_paths):
        files_df = _list_files_recursively(spark, mounted_paths)
        num_files, num_compressed = files_df.select(
            F.count("*"), F.count_if(F.col("path").rlike(_COMPRESSED_PATTERN))
        ).first()
        if not num_compressed:
            contents_df = _repartition_paths(files_df, num_files).mapInArrow(
                _read_files, "path string, content binary"
            )
            return contents_df.filter("length(content) > 0").selectExpr(
                "path", "string(content) AS text"
            )
    files_df = spark.read.text(list(folders), wholetext=True, recursiveFileLookup=True)
    return files_df.selectExpr("_metadata.file_path AS path", "value AS text")


def _list_files_recursively(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """List files breadth-first, scanning the folders at each level in parallel."""
    # An RDD has no size estimate. An estimate based on the few roots would make downstream results look broadcastable.
    entries_df = level_df = spark.sparkContext.parallelize(
        [(root, os.path.isdir(root)) for root in roots], 1
    ).toDF(_ENTRY_SCHEMA)
    while num_folders := (folders_df := level_df.filter("is_folder")).count():
        level_df = materialize(
            _repartition_paths(folders_df, num_folders).mapInArrow(
                _list_folders, _ENTRY_SCHEMA
            )
        )
        entries_df = entries_df.union(level_df)
    return entries_df.filter("NOT is_folder").select("path")


def _repartition_paths(paths_df: DataFrame, num_paths: int) -> DataFrame:
    parallelism = paths_df.sparkSession.sparkContext.defaultParallelism
    return paths_df.repartition(
        max(min(num_paths, parallelism), num_paths // _PATHS_PER_TASK + 1)
    )


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for folder in _iter_paths(batches)
        for entry in os.scandir(folder)
        if not _HIDDEN_PATTERN.search(entry.name)
    )
    for chunk in batched(entries, _NAMES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            [{"path": entry.path, "is_folder": entry.is_dir()} for entry in chunk]
        )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for paths in batched(_iter_paths(batches), _FILES_PER_BATCH):
        uris = [
            "file:" + _URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), path)
            for path in paths
        ]
        yield pa.record_batch(
            {"path": uris, "content": [Path(path).read_bytes() for path in paths]}
        )
