"""Reconstruct the daily table from the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_marts.models import DAILY
from practice_marts.models.daily import session_aggregates
from practice_marts.monitoring.schedule import with_last_run
from practice_marts.schemas import DATE, LONG, TEXT, TIME, layout
from practice_marts.sources.warehouse import TableSpec

DAILY_AS_SCHEDULED = TableSpec(
    "marts.daily_as_scheduled",
    layout(
        user_id=TEXT,
        mantra_name=TEXT,
        event_date=DATE,
        recitation_count=LONG,
        total_count=LONG,
        total_duration_minutes=LONG,
        run_id=LONG,
        processed_at=TIME,
    ),
    "event_date",
)


def daily_as_scheduled(sessions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the daily totals produced by ``runs``, each reading only rows written before it.

    A run overwrites entire date partitions, so only the last run for each date matters and a
    single pass over the sessions is equivalent to replaying the full history.
    """
    return (
        with_last_run(sessions, runs)
        .filter("seen")
        .groupBy(*DAILY.grain)
        .agg(
            *session_aggregates(),
            F.max("run_id").alias("run_id"),
            F.max("last_built_at").alias("processed_at"),
        )
    )
