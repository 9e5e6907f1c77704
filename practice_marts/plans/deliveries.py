"""Incremental mart updates for deliveries of new and late-arriving sessions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from practice_marts.models import DAILY, SUMMARY, cleanse, roll_up_days
from practice_marts.models.summary import compute_summary_deltas
from practice_marts.operators.spans import collect_distinct_days
from practice_marts.plans.build import (
    Source,
    build_daily,
    build_summary,
    read_source,
    summary_source_load,
)
from practice_marts.sources.compaction import append_and_compact
from practice_marts.sources.table import Load, Table
from practice_marts.sources.warehouse import Warehouse


def restate_days(
    warehouse: Warehouse, source: Source, delivery: DataFrame, run_time: datetime
) -> set[date | None]:
    """Rebuild the daily table partitions affected by ``delivery``, and return their dates.

    Each is fully recomputed from ``source``, which must include the delivery.
    """
    days = collect_distinct_days(cleanse(delivery), "recitation_timestamp")
    build_daily(warehouse, cleanse(read_source(source, days)), days, run_time)
    return days


def merge_into_daily(
    warehouse: Warehouse, sessions_df: DataFrame, load: Load, run_time: datetime
) -> Table:
    """Merge the cleansed ``sessions_df`` into the daily table, unless ``load`` is already applied.

    Existing data is neither read nor rewritten: the batch's totals are appended to their partitions.
    """
    daily_table = warehouse.table(DAILY.table)
    append_and_compact(daily_table, roll_up_days(sessions_df, run_time), [load])
    return daily_table


def merge_into_marts(
    warehouse: Warehouse, sessions_df: DataFrame, load: Load, run_time: datetime
) -> None:
    """Merge the cleansed ``sessions_df`` into the daily and summary tables, exactly once.

    If the job fails between the two commits, rerunning it completes the merge. If the summary
    lags by more than one delivery, it is fully refreshed instead.
    """
    daily_table = merge_into_daily(warehouse, sessions_df, load, run_time)
    summary_table = warehouse.table(SUMMARY.table)
    source_load = summary_source_load(daily_table)
    if summary_table.holds(source_load):
        return
    latest = daily_table.content_version
    oldest = daily_table.manifest.oldest_version
    before, after = (
        daily_table.at_version(max(version, oldest)) for version in (latest - 1, latest)
    )
    is_append_only = set(before.manifest.folders) < set(after.manifest.folders)
    if not (is_append_only and summary_table.holds(summary_source_load(before))):
        build_summary(warehouse, run_time)
        return
    days = after.days_changed_since(before.version)
    old_folders = before.folders_on(days)
    new_folders = sorted(set(after.folders_on(days)) - set(old_folders))
    deltas_df = compute_summary_deltas(
        daily_table.read_folders(old_folders),
        daily_table.read_folders(new_folders),
        run_time,
    )
    append_and_compact(summary_table, deltas_df, [source_load])
