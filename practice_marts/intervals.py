"""Date intervals and filters that select which dates a run processes."""

from __future__ import annotations

import calendar
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone


@dataclass(frozen=True, order=True)
class DateInterval:
    """An inclusive range of calendar dates from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"the interval {self} ends before it starts")

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.start <= day <= self.end

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(days=offset) for offset in range(len(self)))

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    @classmethod
    def starting(cls, day: date, num_days: int) -> DateInterval:
        """Return an interval of ``num_days`` days starting on ``day``."""
        return cls(day, day + timedelta(days=num_days - 1))

    @classmethod
    def before(cls, day: date, num_days: int) -> DateInterval:
        """Return an interval of ``num_days`` days ending the day before ``day``."""
        return cls.starting(day - timedelta(days=num_days), num_days)

    def months(self) -> list[DateInterval]:
        """Split the interval at calendar month boundaries."""
        start_dates = [day for day in self if day == self.start or day.day == 1]
        return [
            DateInterval(start, min(_month_end(start), self.end))
            for start in start_dates
        ]


# A date filter: an interval, a collection of dates, or None for all dates. Within a collection,
# None selects rows with a null date.
Days = Collection[date | None] | None


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])
