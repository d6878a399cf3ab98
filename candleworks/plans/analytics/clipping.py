"""Robust limits for five-minute returns, computed by iterative sigma clipping until no outliers remain.

An asset's retained returns always form a contiguous value range. Each iteration is therefore a single aggregation that
tightens the bounds, and an asset's returns never need to be collected on one node.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.market import ASSET_KEY
from candleworks.operators.keyed import is_small
from candleworks.plans.analytics.returns import MIN_RETURNS, bar_returns
from candleworks.scratch import materialize

CLIP_STDDEVS = 3

# One return in ten can lie exactly three standard deviations from the mean; rounding error must not clip it.
_CLIP_STDDEVS_WITH_TOLERANCE = CLIP_STDDEVS * (1 + 1e-12)


def sigma_clipped_limits(bars: DataFrame) -> DataFrame:
    """Return each asset's price ratio limits, three standard deviations around its sigma-clipped mean log return."""
    returns = materialize(bar_returns(bars).select(*ASSET_KEY, "log_return"))
    bound_exprs = [
        "count(*) AS n_returns",
        "min(log_return) AS low",
        "max(log_return) AS high",
    ]
    bounds = materialize(
        returns.groupBy(*ASSET_KEY)
        .agg(*map(F.expr, bound_exprs))
        .filter(f"n_returns >= {MIN_RETURNS}")
    )
    can_broadcast = is_small(bounds)
    converged_dfs = []
    for iteration in count():
        stats = materialize(
            _compute_clipped_stats(
                returns.join(
                    F.broadcast(bounds) if can_broadcast else bounds, ASSET_KEY
                )
            )
        )
        converged_dfs.append(
            stats.filter("NOT narrows").withColumn("rounds", F.lit(iteration))
        )
        bounds = stats.filter("narrows").selectExpr(
            *ASSET_KEY, "n_returns", "next_low AS low", "next_high AS high"
        )
        if bounds.isEmpty():
            break
    return reduce(DataFrame.union, converged_dfs).selectExpr(
        *ASSET_KEY,
        "n_returns",
        "kept",
        "rounds",
        f"exp(mean - {CLIP_STDDEVS} * deviation) AS lower_ratio",
        f"exp(mean + {CLIP_STDDEVS} * deviation) AS upper_ratio",
    )


def _compute_clipped_stats(returns_with_bounds: DataFrame) -> DataFrame:
    """Compute per-asset statistics of the returns within the current bounds, and the next iteration's bounds."""
    inliers = returns_with_bounds.filter("log_return BETWEEN low AND high")
    return inliers.groupBy(*ASSET_KEY, "n_returns").agg(
        F.expr("count(*) AS kept"),
        F.expr("min(log_return) AS least_kept"),
        F.expr("max(log_return) AS greatest_kept"),
        F.expr("if(least_kept = greatest_kept, least_kept, avg(log_return)) AS mean"),
        F.expr(
            "if(least_kept = greatest_kept, 0, stddev_pop(log_return)) AS deviation"
        ),
        F.expr(
            f"greatest(least_kept, mean - {_CLIP_STDDEVS_WITH_TOLERANCE}D * deviation) AS next_low"
        ),
        F.expr(
            f"least(greatest_kept, mean + {_CLIP_STDDEVS_WITH_TOLERANCE}D * deviation) AS next_high"
        ),
        F.expr("next_low > least_kept OR next_high < greatest_kept AS narrows"),
    )
