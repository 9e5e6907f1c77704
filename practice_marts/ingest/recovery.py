"""Backfill from the nightly pulls for sessions that the application's push feed missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_marts.models.cleansed import MISSING_EXTRACT_COLUMNS, extracts_to_sessions
from practice_marts.operators.lookups import KeyFilter
from practice_marts.operators.ranking import greatest_per_key
from practice_marts.schemas import VERSION_ORDER


def find_missing_sessions(extracts: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the latest pulled version of each session that is missing or stale in ``raw_df``.

    The result has the schema of ``raw_df``; once it is appended, a rerun returns no rows. Pulls
    don't include the duration in minutes or the notes, so updates carry those values forward from
    the version they supersede.
    """
    pulled_df = extracts_to_sessions(extracts).dropna(subset="id")
    latest_raw_df = (
        KeyFilter.of(pulled_df, "id")
        .passing(raw_df)
        .groupBy("id")
        .agg(F.max(F.struct(*VERSION_ORDER)).alias("logged"))
    )
    # Struct comparison is null-safe: null sorts before any timestamp and equals null.
    is_newer = F.struct("updated_at") > F.struct("logged.updated_at")
    return (
        greatest_per_key(pulled_df, "id", VERSION_ORDER)
        .join(latest_raw_df, "id", "left")
        .filter(F.col("logged").isNull() | is_newer)
        .withColumns({name: F.col("logged")[name] for name in MISSING_EXTRACT_COLUMNS})
        .drop("logged")
    )
