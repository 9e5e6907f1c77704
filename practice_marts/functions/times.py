"""Arithmetic on wall-clock times that never consults the session's time zone.

``date_trunc``, ``timestamp_diff`` and datetime literals all pass through that zone and shift
times that fall into a daylight-saving gap, so jobs use these expressions instead.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from practice_marts.intervals import DateInterval, Days
from practice_marts.schemas import DATE, TIME

_MIN_TIMESTAMP = datetime(1, 1, 1)


def time_literal(moment: datetime) -> Column:
    """A constant wall-clock time."""
    return F.lit(moment.isoformat()).cast(TIME)


def date_literal(day: date) -> Column:
    """A constant date."""
    return F.lit(day.isoformat()).cast(DATE)


def safe_to_date(time: Column | str) -> Column:
    """The date of ``time``; null if a broken clock put it outside the years 1 to 9999."""
    day = F.to_date(time)
    return F.when(day.between(date_literal(date.min), date_literal(date.max)), day)


def is_within_dates(time: Column | str, days: Days) -> Column:
    """Whether ``time`` is known and lies on one of ``days``."""
    day = F.to_date(time)
    if days is None:
        return day.isNotNull()
    if isinstance(days, DateInterval):
        return day.between(date_literal(days.start), date_literal(days.end))
    listed = day.isin([date_literal(each) for each in days if each is not None])
    if None not in days:
        return listed
    # Times outside the calendar are stored with the undated rows.
    return day.isNotNull() & (listed | safe_to_date(time).isNull())


def seconds_between(start: Column, end: Column) -> Column:
    """The time from ``start`` to ``end`` as an exact decimal number of seconds."""
    return (end - start).cast("decimal(20, 6)")


def hours_between(start: Column, end: Column) -> Column:
    """The time from ``start`` to ``end`` in hours, with its fraction."""
    return seconds_between(start, end).cast("double") / 3600


def time_bucket(time: Column, length: timedelta) -> Column:
    """Number the consecutive slots of the given length, and tell which one holds ``time``."""
    return F.call_function("div", time - time_literal(_MIN_TIMESTAMP), F.lit(length))


def truncate_to_hour(time: Column | str) -> Column:
    """``time`` cut down to the full hour."""
    return F.to_date(time).cast(TIME) + F.make_dt_interval(hours=F.hour(time))


def period_start(day: Column | str, period: str) -> Column:
    """The first date of the day, week (Monday) or month around ``day``; null for 'all'."""
    if period == "all":
        return F.lit(None).cast(DATE)
    if period == "day":
        return F.to_date(day)
    if period in ("week", "month"):
        return F.trunc(F.to_date(day), period)
    raise ValueError(f"unknown period {period!r}")


def explode_periods(day: Column | str, periods: tuple[str, ...]) -> Column:
    """Repeat a row once per period, with the columns ``period`` and ``period_start``."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(name).alias("period"),
                    period_start(day, name).alias("period_start"),
                )
                for name in periods
            )
        )
    )


def explode_date_range(first: Column, last: Column) -> Column:
    """Repeat a row once per date from ``first`` to ``last``; not at all if they are reversed."""
    offsets = F.when(first <= last, F.sequence(F.lit(0), F.date_diff(last, first)))
    return F.explode(F.transform(offsets, lambda offset: F.date_add(first, offset)))
