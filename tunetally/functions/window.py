"""The trailing time window used by dashboard queries."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import unix_micros, unix_seconds

from tunetally.functions.times import add_seconds, floor_time, time_literal
from tunetally.settings import BATCH_SECONDS, WINDOW_MINUTES


@dataclass(frozen=True)
class TrailingWindow:
    """A window of ``minutes`` that ends ``lag_seconds`` before the query time. Both bounds are inclusive.

    The lag excludes the in-progress ingest batch, which keeps totals stable.
    """

    minutes: int = WINDOW_MINUTES
    lag_seconds: int = BATCH_SECONDS

    def __post_init__(self) -> None:
        if self.minutes < 0 or self.lag_seconds < 0:
            raise ValueError(f"The window's length and lag cannot be negative: {self}")

    @property
    def reach_seconds(self) -> int:
        """The total lookback in seconds: the maximum age of a share included in a query."""
        return self.minutes * 60 + self.lag_seconds

    def bounds(self, as_of: Column | datetime) -> tuple[Column, Column]:
        """Return the window's inclusive start and end timestamps at a query time, in whole seconds."""
        query_time = (
            time_literal(as_of) if isinstance(as_of, datetime) else floor_time(as_of)
        )
        return add_seconds(query_time, -self.reach_seconds), add_seconds(
            query_time, -self.lag_seconds
        )

    def holds(self, time: Column, as_of: Column | datetime) -> Column:
        """Check whether ``time`` falls within the window at a query time."""
        return time.between(*self.bounds(as_of))

    def query_seconds(self, time: Column | str) -> tuple[Column, Column]:
        """Return the earliest and latest query times, in epoch seconds, whose window contains ``time``."""
        epoch_seconds = unix_seconds(time)
        has_fraction = (unix_micros(time) % 1_000_000 != 0).cast("int")
        return (
            epoch_seconds + has_fraction + self.lag_seconds,
            epoch_seconds + self.reach_seconds,
        )


LAST_HOUR = TrailingWindow()
