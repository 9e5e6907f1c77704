"""Strict casts from strings to integers and timestamps.

Spark's built-in casts are too lenient for ingestion (they accept tabs, zone offsets and a bare
year), so the format is validated first. Invalid input returns null, which callers report as a
data quality error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from practice_marts.schemas import INT, TIME

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def read_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return _null_unless_matches(text, r"[+-]?[0-9]+").try_cast(INT)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with a ``T`` separator and up to six fractional digits."""
    return _null_unless_matches(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}").try_cast(TIME)


def read_date_or_time(text: Column) -> Column:
    """Parse a timestamp with a space or ``T`` separator, or a bare date as midnight."""
    return _null_unless_matches(
        text, f"{_DATE_PATTERN}([ T]{_TIME_PATTERN})?"
    ).try_cast(TIME)


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)
