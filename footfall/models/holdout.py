"""Split the history into a training period and a final holdout week for evaluation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import DAY, to_micros, period_index


@dataclass(frozen=True)
class Cutoff:
    """A train/test split point at the start of ``day`` (UTC). Days are counted from the epoch."""

    day: int
    first_day: int

    @classmethod
    def before_last_week(cls, envelopes: DataFrame) -> Cutoff:
        """Return the cutoff that holds out the latest arrival date and the six days before it."""
        arrival_day = period_index("arrived_at", DAY)
        first_day, last_day = envelopes.agg(
            F.min(arrival_day), F.max(arrival_day)
        ).first()
        return cls(0, 0) if last_day is None else cls(last_day - 6, first_day)

    @property
    def known_days(self) -> int:
        """The number of days of history before the cutoff."""
        return max(self.day - self.first_day, 0)

    @property
    def time(self) -> Column:
        """The cutoff as a timestamp."""
        return F.timestamp_micros(F.lit(self.day * to_micros(DAY)))

    def earlier(self, days: int) -> Cutoff:
        """Return this cutoff shifted back by ``days`` days."""
        return Cutoff(self.day - days, self.first_day)

    def before(self, df: DataFrame) -> DataFrame:
        """Return the rows that arrived before the cutoff."""
        return df.filter(F.col("arrived_at") < self.time)

    def after(self, df: DataFrame) -> DataFrame:
        """Return the rows that arrived at or after the cutoff."""
        return df.filter(F.col("arrived_at") >= self.time)
