"""Test reading many small files. All file contents, including malformed bytes, are synthetic."""

import gzip

from candleworks.plans.entities.files import read_entity_files
from candleworks.sources.small_files import read_small_files
from tests.helpers import collect_sorted_rows


def test_many_entity_files_are_listed_and_read_by_few_tasks(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    file_ids = range(100 * parallelism)
    (tmp_path / "theme").mkdir()
    for file_id in file_ids:
        (tmp_path / f"theme/{file_id}.json").write_text(f"[{file_id}]")
    files_df = read_entity_files(spark, str(tmp_path))
    assert files_df.rdd.getNumPartitions() <= parallelism and not files_df.inputFiles()
    assert collect_sorted_rows(files_df, "file_id", "doc") == [
        (file_id, f"[{file_id}]") for file_id in file_ids
    ]


def test_paths_and_bytes_match_spark_text_reader(spark, tmp_path):
    visible_files = ["a", "deep/er/b 1%20#[x]+&.json", "id=-7/c", "_k=1/d"]
    hidden_files = [".a.crc", "_SUCCESS", "_temporary/e", ".cache/f", "g._COPYING_"]
    for name in [*visible_files, *hidden_files]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"\xef\xbb\xbf{\r\n\xff}\n")
    (tmp_path / "empty").touch()
    expected_df = spark.read.text(
        str(tmp_path), wholetext=True, recursiveFileLookup=True
    )
    actual = collect_sorted_rows(
        read_small_files(spark, [f"file://{tmp_path}"]).selectExpr("path", "hex(text)")
    )
    assert len(actual) == len(visible_files) and actual == collect_sorted_rows(
        expected_df.selectExpr("_metadata.file_path", "hex(value)")
    )


def test_decompresses_gzip_files(spark, tmp_path):
    (tmp_path / "a.json").write_text("plain")
    (tmp_path / "b.json.gz").write_bytes(gzip.compress(b"packed"))
    assert collect_sorted_rows(read_small_files(spark, [str(tmp_path)]), "text") == [
        ("packed",),
        ("plain",),
    ]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert collect_sorted_rows(read_small_files(spark, [str(tmp_path)])) == []
