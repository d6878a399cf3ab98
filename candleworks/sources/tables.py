"""Input tables and their explicit schemas. Schemas are never inferred, as asset codes are numeric-looking strings."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.session import configure_session
from candleworks.sources.json_lines import JSON_OPTIONS, read_json_lines
from candleworks.sources.stored import StoredTable, is_stored_table


@dataclass(frozen=True)
class Source:
    """An input table definition: its name in the data directory, its schema, and whether it has JSON payloads to parse.

    An incremental source also declares its event `time` column and `day_folder`, the date partition column derived
    from it, as in `slot_date=2026-06-19/`. A location may or may not be partitioned by that column.
    """

    name: str
    schema: str
    holds_documents: bool = False
    time: str | None = None
    day_folder: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]

    def scan(self, spark: SparkSession, location: str) -> DataFrame:
        """Read JSON Lines if the location ends in .json or .jsonl, otherwise a stored table or plain Parquet."""
        configure_session(spark)
        if _is_json_path(location):
            return read_json_lines(spark, location, self.schema)
        if is_stored_table(spark, location):
            return StoredTable(spark, location).read()
        return spark.read.schema(self.schema).parquet(location)

    def read(
        self,
        spark: SparkSession,
        location: str,
        start_date: date = date.min,
        end_date: date = date.max,
    ) -> DataFrame:
        """The rows of a date range. Parquet skips nothing for a time without a zone, so only day folders save work."""
        df = self.scan(spark, location)
        partition_columns = [self.day_folder] if self.day_folder in df.columns else []
        if (start_date, end_date) != (date.min, date.max):
            for column in [self.time, *partition_columns]:
                df = df.filter(
                    f"date({column}) BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
                )
        df = df.drop(*partition_columns)
        return _ensure_min_partitions(df) if self.holds_documents else df

    def stream(self, spark: SparkSession, location: str) -> DataFrame:
        """Stream Parquet or JSON Lines files as they arrive in a folder or its subfolders."""
        reader = (
            configure_session(spark)
            .readStream.schema(self.schema)
            .option("recursiveFileLookup", "true")
        )
        return (
            reader.options(**JSON_OPTIONS).json(location)
            if _is_json_path(location)
            else reader.parquet(location)
        )

    def path(self, data_dir: str) -> str:
        """Return this table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, self.path(data_dir))


def _is_json_path(location: str) -> bool:
    return location.rstrip("/").endswith((".json", ".jsonl"))


def _ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition only if below default parallelism. JSON compresses well, so a few splits can be costly to parse."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


_OHLCV_SCHEMA = "open_price double, high_price double, low_price double, close_price double, volume bigint"
_BAR_SCHEMA = (
    f"asset_type string, asset_code string, market_time timestamp_ntz, {_OHLCV_SCHEMA}"
)
_PARTITIONED_BAR_SCHEMA = (
    f"{_BAR_SCHEMA}, partition_date date, partition_hour int, created_at timestamp_ntz"
)

RESPONSES = Source(
    "broker_responses",
    "response_id bigint, endpoint string, slot timestamp_ntz, asset_code string, fetched_at timestamp_ntz, body string",
    holds_documents=True,
    time="slot",
    day_folder="slot_date",
)
QUOTES = Source(
    "minute_quotes",
    f"quote_id bigint, asset_code string, quote_time timestamp_ntz, received_at timestamp_ntz, {_OHLCV_SCHEMA}",
    time="quote_time",
    day_folder="quote_date",
)
MASTER = Source(
    "asset_master",
    "asset_code string, asset_type string, asset_name string, is_tradable int, is_target int, "
    "created_at timestamp_ntz, updated_at timestamp_ntz",
)
UNIVERSE = Source("target_universe", "asset_code string")
SESSIONS = Source("exchange_sessions", "market_date date, open_time string")
CALENDAR = Source(
    "market_calendar", "market_date date, is_market_open int, market_open_time string"
)
RUNS = Source(
    "scheduler_runs",
    "run_id bigint, run_kind string, logical_ts timestamp_ntz, started_at timestamp_ntz, "
    "master_updated_at timestamp_ntz",
)
STAGING = Source(
    "ohlcv_staging", f"stage_id bigint, {_BAR_SCHEMA}, created_at timestamp_ntz"
)
HISTORY = Source("ohlcv_history", _PARTITIONED_BAR_SCHEMA)
RECENT = Source("ohlcv_recent", _PARTITIONED_BAR_SCHEMA)
LAKE = Source("bronze_bars", _PARTITIONED_BAR_SCHEMA)
BANDS = Source(
    "asset_bands",
    "band_id bigint, asset_type string, asset_code string, computed_at timestamp_ntz, "
    "lower_price double, upper_price double",
)
EVENTS = Source(
    "signal_events",
    "event_id bigint, signal_id bigint, event_kind string, account_id bigint, asset_type string, asset_code string, "
    "side string, event_time timestamp_ntz, quantity bigint, price double",
    time="event_time",
    day_folder="event_date",
)
BALANCES = Source(
    "account_balances",
    "entry_id bigint, account_id bigint, entry_kind string, booked_at timestamp_ntz, amount bigint",
)
CHANGES = Source(
    "entity_changes",
    "change_id bigint, entity_kind string, entity_id string, change_kind string, changed_at timestamp_ntz, doc string",
    holds_documents=True,
)


def filter_partitions_by_label_date(
    bars_df: DataFrame, predicate: Callable[[date], bool]
) -> DataFrame:
    """Keep partitions with a matching `market_time` date. A bar can be in any partition, so all are scanned."""
    date_pairs = (
        bars_df.select("partition_date", F.to_date("market_time"))
        .dropna()
        .distinct()
        .collect()
    )
    return bars_df.filter(
        F.col("partition_date").isin(
            sorted({day for day, label_date in date_pairs if predicate(label_date)})
        )
    )


def read_lake_days(
    spark: SparkSession, location: str, predicate: Callable[[date], bool]
) -> DataFrame:
    """Read the partitions `filter_partitions_by_label_date` would keep. A stored table is pruned using its manifest."""
    if not is_stored_table(spark, location):
        return filter_partitions_by_label_date(LAKE.read(spark, location), predicate)
    lake = StoredTable(configure_session(spark), location, timed_by="market_time")
    return lake.read(lake.days_holding(predicate) if lake.partition_by else None)


def read_lake(
    spark: SparkSession,
    location: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Read the lake's bars whose `market_time` falls within an inclusive date range."""
    if (start_date, end_date) == (date.min, date.max):
        return LAKE.read(spark, location)
    bars_df = read_lake_days(spark, location, lambda day: start_date <= day <= end_date)
    return bars_df.filter(
        f"date(market_time) BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
