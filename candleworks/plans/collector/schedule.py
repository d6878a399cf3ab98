"""Collector schedule configuration: run interval, lookback window and time zone."""

from dataclasses import dataclass

from pyspark.sql import Column

from candleworks.functions import ColumnOrName
from candleworks.functions.times import run_slot
from candleworks.market import BAR_MINUTES, BARS_PER_RUN, MARKET_ZONE


@dataclass(frozen=True)
class Schedule:
    """A schedule that rebuilds the latest `bars` labels every `step` minutes. `closing_slot` adds a post-close run.

    `zone` is a UTC offset such as +09:00 or a time zone name such as Asia/Seoul.
    """

    step: int = BAR_MINUTES
    bars: int = BARS_PER_RUN
    zone: str = MARKET_ZONE
    closing_slot: bool = False

    def __post_init__(self) -> None:
        if self.step < 1 or self.bars < 1:
            raise ValueError(
                f"step and bars must be at least 1; got {self.step} and {self.bars}"
            )

    @property
    def horizon(self) -> int:
        """The lookback in minutes from a run's slot to its oldest label."""
        return (self.bars - 1) * self.step

    def slot(self, logical_time: ColumnOrName) -> Column:
        return run_slot(logical_time, self.step, self.zone)
