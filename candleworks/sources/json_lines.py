"""Read and write UTF-8 JSON Lines with lossless round trips."""

from pyspark.sql import DataFrame, SparkSession

# By default Spark truncates timestamps to milliseconds, reads malformed lines as nulls, and rejects very long strings.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
    "maxStringLen": 2**31 - 1,
}


def write_json_lines(df: DataFrame, location: str, *partition_by: str) -> None:
    """Write one JSON object per row to a new folder, with timestamps as strings and non-ASCII characters unescaped."""
    df.write.options(**JSON_OPTIONS).partitionBy(*partition_by).json(location)


def read_json_lines(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read JSON Lines with an explicit schema to preserve leading zeros in codes."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(location)
