"""Resumable backfills, checkpointed by month so that a restart loses little work."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import functions as F

from practice_marts.intervals import DateInterval
from practice_marts.plans.build import Source, build_days
from practice_marts.schemas import DATE, TEXT, TIME, layout
from practice_marts.session import create_small_dataframe
from practice_marts.sources.catalog import Target, read_or_empty
from practice_marts.sources.warehouse import TableSpec

log = logging.getLogger(__name__)

BACKFILL_PROGRESS = TableSpec(
    "reports.backfills", layout(backfill=TEXT, start=DATE, end=DATE, run_time=TIME)
)


class BackfillStopped(RuntimeError):
    """Raised by an ``inspect`` callback to prevent a written month from being marked complete."""


def get_pending_months(
    warehouse: Target, name: str, days: DateInterval
) -> list[DateInterval]:
    """Return the months in ``days`` that the backfill ``name`` has not marked complete."""
    checkpoints = (
        read_or_empty(warehouse, BACKFILL_PROGRESS)
        .filter(F.col("backfill") == name)
        .collect()
    )
    completed_months = {DateInterval(row.start, row.end) for row in checkpoints}
    return [month for month in days.months() if month not in completed_months]


def backfill(
    source: Source,
    target: Target,
    name: str,
    days: DateInterval,
    run_time: datetime,
    inspect: Callable[[DateInterval], None] | None = None,
) -> list[DateInterval]:
    """Build the cleansed and daily tables for the pending months, and return those months.

    Rerunning with the same ``name`` resumes; a new name starts over. A month is checkpointed only
    after both tables are written and ``inspect``, which may raise to abort the backfill, has
    returned. A month without a checkpoint is overwritten by the next attempt.
    """
    months = get_pending_months(target, name, days)
    for month in months:
        rows_written = build_days(target, source, month, run_time)
        if inspect:
            inspect(month)
        record = {
            "backfill": name,
            "start": month.start,
            "end": month.end,
            "run_time": run_time,
        }
        target.table(BACKFILL_PROGRESS).append(
            create_small_dataframe(target.spark, [record], BACKFILL_PROGRESS.schema)
        )
        log.info("backfill %s finished %s: %s", name, month, rows_written)
    return months
