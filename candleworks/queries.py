"""Registry of standard queries. Each takes a SparkSession and an input data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candleworks.plans.analytics import queries as analytics
from candleworks.plans.collector import queries as collector
from candleworks.plans.entities import queries as entities
from candleworks.plans.history import queries as history
from candleworks.plans.master import queries as master
from candleworks.plans.models import queries as models
from candleworks.plans.quality import queries as quality
from candleworks.plans.quotes import queries as quotes
from candleworks.plans.trading import queries as trading
from candleworks.plans.warehouse import queries as warehouse
from candleworks.streaming import queries as streaming

_MODULES = [
    collector,
    master,
    quotes,
    history,
    quality,
    warehouse,
    entities,
    trading,
    analytics,
    models,
    streaming,
]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_queries() -> str:
    """Return the name and description of each standard query, one per line."""
    return "\n".join(
        f"{name:29}{inspect.getdoc(query)}" for name, query in QUERIES.items()
    )


def run_query(spark: SparkSession, *, name: str, data_dir: str) -> DataFrame:
    """Run a standard query on a folder of input tables."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    return QUERIES[name](spark, data_dir)
