"""Idempotent builds of each model's table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from practice_marts.intervals import Days
from practice_marts.models import (
    CLEANSED,
    DAILY,
    SUMMARY,
    cleanse,
    roll_up_days,
    summarize,
)
from practice_marts.models.cleansed import Bounds
from practice_marts.sources.catalog import Target
from practice_marts.sources.table import Load, Table

# Raw sessions: either a DataFrame or a stored table, which allows partition pruning.
Source = DataFrame | Table


def read_source(source: Source, days: Days = None) -> DataFrame:
    """Read ``source``, pruning to ``days`` where possible. Other dates may be included."""
    if isinstance(source, Table):
        return source.read(days if is_partitioned_by_event_date(source) else None)
    return source


def is_partitioned_by_event_date(source: Source) -> bool:
    """Return whether ``source`` is a table with the same date partitioning as the model tables."""
    return (
        isinstance(source, Table)
        and source.manifest.time_column == CLEANSED.table.time_column
    )


def build_cleansed(
    warehouse: Target, source: Source, days: Days, bounds: Bounds = Bounds.WHOLE_DAYS
) -> int:
    """Overwrite ``days`` in the cleansed table, and return the number of rows written.

    No shuffle is needed if the source is partitioned by event date.
    """
    sessions_df = cleanse(read_source(source, days), days, bounds)
    cleansed_table = warehouse.table(CLEANSED.table)
    return cleansed_table.replace_days(
        sessions_df, days, arranged=is_partitioned_by_event_date(source)
    )


def build_daily(
    warehouse: Target, sessions_df: DataFrame, days: Days, run_time: datetime
) -> int:
    """Overwrite ``days`` in the daily table with the rollup of the cleansed ``sessions_df``."""
    daily_df = roll_up_days(sessions_df, run_time, days)
    is_single_day = days is not None and len(days) == 1
    return warehouse.table(DAILY.table).replace_days(
        daily_df, days, arranged=is_single_day
    )


def build_summary(warehouse: Target, run_time: datetime) -> int:
    """Fully refresh the summary from the stored daily table."""
    daily_table = warehouse.table(DAILY.table)
    summary_table = warehouse.table(SUMMARY.table)
    summary_df = summarize(daily_table.read(), run_time)
    if isinstance(daily_table, Table):
        return summary_table.overwrite(summary_df, [summary_source_load(daily_table)])
    return summary_table.overwrite(summary_df)


def summary_source_load(daily_table: Table) -> Load:
    """Return the load marker that records which daily table version the summary reflects."""
    return Load(DAILY.table.name, daily_table.content_version)


def build_days(
    warehouse: Target,
    source: Source,
    days: Days,
    run_time: datetime,
    bounds: Bounds = Bounds.WHOLE_DAYS,
) -> dict[str, int]:
    """Rebuild ``days`` in the cleansed table, then in the downstream daily table."""
    cleansed_count = build_cleansed(warehouse, source, days, bounds)
    daily_count = build_daily(
        warehouse, warehouse.read(CLEANSED.table, days), days, run_time
    )
    return {CLEANSED.name: cleansed_count, DAILY.name: daily_count}


def build_models(
    warehouse: Target,
    source: Source,
    days: Days,
    run_time: datetime,
    bounds: Bounds = Bounds.WHOLE_DAYS,
) -> dict[str, int]:
    """Build all three models in order, and return the number of rows written for each."""
    rows_written = build_days(warehouse, source, days, run_time, bounds)
    return rows_written | {SUMMARY.name: build_summary(warehouse, run_time)}
