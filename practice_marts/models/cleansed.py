"""Cleansed sessions: raw rows that have an id and a start time, cast to the declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.functions.times import date_literal, is_within_dates
from practice_marts.intervals import DateInterval, Days
from practice_marts.models.declaration import Model
from practice_marts.schemas import SESSIONS, TIME, align_to_schema
from practice_marts.sources.warehouse import TableSpec

CLEANSED = Model(
    name="cleansed",
    table=TableSpec("cleansed.sessions", SESSIONS, "recitation_timestamp"),
    grain=("id", "recitation_timestamp"),
    not_null=("id", "user_id", "mantra_name", "recitation_timestamp"),
    unique=("id",),
)

# Maps column names in the application's nightly extracts to those in the session log.
EXTRACT_RENAMES = {
    "recitation_id": "id",
    "repetitions": "count",
    "event_timestamp": "recitation_timestamp",
}
# The extracts give durations in seconds, and no rule for rounding to minutes has been agreed.
MISSING_EXTRACT_COLUMNS = ("duration_minutes", "notes")


class Bounds(Enum):
    """How the end of a date interval is interpreted when filtering timestamps."""

    WHOLE_DAYS = "whole-days"
    # Ends at 00:00:00 on the last day, as when SQL compares a timestamp with a date.
    LITERAL = "literal"


def cleanse(
    raw: DataFrame,
    days: Days = None,
    bounds: Bounds = Bounds.WHOLE_DAYS,
    renames: Mapping[str, str] | None = None,
    optional: Iterable[str] = (),
) -> DataFrame:
    """Cast raw rows to the session schema and keep those that have an id and started on ``days``.

    Rows are not repaired or deduplicated; audits report those issues. For a source with a different
    schema, ``renames`` maps its column names and ``optional`` lists the columns it may lack.
    """
    if bounds is Bounds.WHOLE_DAYS:
        in_range = is_within_dates("recitation_timestamp", days)
    elif isinstance(days, DateInterval):
        in_range = _between_midnights(date_literal(days.start), date_literal(days.end))
    else:
        raise ValueError("literal bounds need an interval")
    return align_to_schema(raw, SESSIONS, renames, optional).filter(
        F.col("id").isNotNull() & in_range
    )


def extracts_to_sessions(extracts: DataFrame) -> DataFrame:
    """Align the nightly extracts to the session log schema."""
    return align_to_schema(extracts, SESSIONS, EXTRACT_RENAMES, MISSING_EXTRACT_COLUMNS)


def event_date() -> Column:
    """Return the session's start date, which is the date it is attributed to."""
    return F.to_date("recitation_timestamp").alias("event_date")


def compare_bounds(sessions: DataFrame, interval: DateInterval) -> DataFrame:
    """Count rows per date under whole-day bounds, and literal bounds for that day or ``interval``."""
    day = F.to_date("recitation_timestamp")
    in_interval = _between_midnights(
        date_literal(interval.start), date_literal(interval.end)
    )
    return sessions.groupBy(event_date()).agg(
        F.count("*").alias("whole_day_rows"),
        F.count_if(_between_midnights(day, day)).alias("literal_day_rows"),
        F.count_if(in_interval).alias("literal_range_rows"),
    )


def _between_midnights(first_day: Column, last_day: Column) -> Column:
    return F.col("recitation_timestamp").between(
        first_day.cast(TIME), last_day.cast(TIME)
    )
