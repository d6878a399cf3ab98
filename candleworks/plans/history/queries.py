"""Run the history jobs against a directory of input tables. Each job uses a stored copy of the history table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candleworks.market import BAR_KEY, OHLCV
from candleworks.plans.history import jobs
from candleworks.sources.tables import HISTORY, MASTER, QUOTES, SESSIONS, STAGING

BACKFILL_RUN_TIME = datetime(2026, 6, 24, 7, 0)
