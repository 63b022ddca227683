"""Inclusive ranges of calendar days."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lets a scheduler set the as-of date once for all jobs in a run.
AS_OF_ENV_VAR = "TOPICLOOM_AS_OF"

#: A day's reports are due by this time on the next day; anything after that is late-arriving data.
CUTOFF_TIME = timedelta(hours=3)


def landing_cutoff(day: date) -> datetime:
    return datetime.combine(day + timedelta(days=1), time()) + CUTOFF_TIME


def get_default_as_of_date() -> date:
    """Return the default as-of date from the environment, falling back to yesterday."""
    env_value = os.environ.get(AS_OF_ENV_VAR)
    return (
        date.fromisoformat(env_value) if env_value else date.today() - timedelta(days=1)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class DayRange:
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    @classmethod
    def ending(cls, last: date, days: int) -> DayRange:
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def only(cls, day: date) -> DayRange:
        return cls(day, day)

    def following(self, days: int) -> DayRange:
        return DayRange.ending(self.last + timedelta(days=days), days)

    def holds(self, column: str) -> Column:
        return F.col(column).between(self.first, self.last)

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"
