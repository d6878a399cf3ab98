"""Track revisions to provisional bars. Seven runs cover each label, so a bar has at most seven versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.text import join_matching_names
from candleworks.market import OHLCV
from candleworks.operators.keyed import first_by_key
from candleworks.plans.quotes.bars import build_bars_at
from candleworks.scratch import materialize

_CODE_AND_LABEL = ["asset_code", "market_time"]


def summarize_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each bar's versions in `slot` order: first and final values, change count and last changed slot."""
    window = Window.partitionBy(*keys).orderBy("slot")
    return (
        versions.select(*keys, "slot", F.struct(*OHLCV).alias("bar"))
        .withColumn("differs", ~F.equal_null("bar", F.lag("bar").over(window)))
        .groupBy(*keys)
        .agg(
            F.expr("int(count(*)) AS versions"),
            F.expr("int(count_if(differs) - 1) AS changes"),
            F.expr("min(slot) AS first_slot"),
            F.expr("max(if(differs, slot, NULL)) AS settled_slot"),
            F.expr("min_by(bar, slot) AS first_bar"),
            F.expr("max_by(bar, slot) AS final_bar"),
        )
    )


def describe_revisions(versions: DataFrame) -> DataFrame:
    """Summarize revisions per asset code and label, including the first and final close and volume."""
    return summarize_versions(versions, _CODE_AND_LABEL).selectExpr(
        "* EXCEPT (first_bar, final_bar)",
        "first_bar.close_price AS first_close",
        "final_bar.close_price AS final_close",
        "first_bar.volume AS first_volume",
        "final_bar.volume AS final_volume",
    )


def audit_against_feed(versions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the collected bars whose final version differs from the quote feed or is missing from it.

    A bar stays incorrect if late data arrives after the last run that covered it. `was_provisional` flags bars last
    fetched in the slot equal to their label, which includes every closing bar unless there is a post-close run.
    """
    latest_bars = materialize(first_by_key(versions, _CODE_AND_LABEL, F.desc("slot")))
    feed_bars = build_bars_at(quotes, latest_bars)
    changed_columns = join_matching_names(
        {name: F.expr(f"{name} != feed.{name}") for name in OHLCV}
    )
    return (
        latest_bars.join(
            feed_bars.select(*_CODE_AND_LABEL, F.struct(*OHLCV).alias("feed")),
            _CODE_AND_LABEL,
            "left",
        )
        .withColumn("changed_columns", changed_columns)
        .filter("feed IS NULL OR changed_columns IS NOT NULL")
        .selectExpr(
            *_CODE_AND_LABEL,
            "slot AS last_slot",
            "slot = market_time AS was_provisional",
            "if(feed IS NULL, 'missing_in_feed', 'values_differ') AS difference",
            "changed_columns",
            "close_price AS collected_close",
            "feed.close_price AS feed_close",
        )
    )
