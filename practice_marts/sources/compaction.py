"""Compact the small files produced by frequent appends to a table."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_marts.functions.times import safe_to_date
from practice_marts.session import run_concurrently
from practice_marts.sources.days import group_folders_by_day
from practice_marts.sources.files import HadoopFileSystem, FolderUsage
from practice_marts.sources.staging import StagedWrite
from practice_marts.sources.table import Load, Table

log = logging.getLogger(__name__)

_DEFAULT_TARGET_BYTES = 128 * 2**20
_MIN_TARGET_BYTES = 2 * 2**20
_MAX_DELTAS = 32


class CompactionReport(NamedTuple):
    """File and row counts for a compaction run."""

    files_before: int
    files_after: int
    rows_rewritten: int


def compact(table: Table, target_bytes: int | None = None) -> CompactionReport:
    """Rewrite small files into files of about ``target_bytes``, without changing the data.

    The default is 128 MiB, or less if the table would then have fewer files than the cluster
    has cores. Folders of large files are skipped unless they have deltas to merge. The new
    files replace the old ones atomically, and concurrently appended rows are preserved.
    """
    usage = _get_folder_usage(table, table.manifest.folders)
    files_before = sum(stats.files for stats in usage.values())
    if target_bytes is None:
        total_bytes = sum(stats.size for stats in usage.values())
        bytes_per_core = total_bytes // table.spark.sparkContext.defaultParallelism
        target_bytes = min(
            max(bytes_per_core, _MIN_TARGET_BYTES), _DEFAULT_TARGET_BYTES
        )

    unmerged_folders = set(table.folders_on(table.unsettled_days))
    remaining_usage = {
        folder: stats
        for folder, stats in usage.items()
        if folder not in unmerged_folders
    }
    candidates = _select_compaction_candidates(remaining_usage, target_bytes)
    writes = [merge_deltas(table), _merge_files(table, candidates, target_bytes)]

    files_replaced = sum(
        usage[folder].files for folder in unmerged_folders | candidates.keys()
    )
    new_usage = _get_folder_usage(
        table, [folder for staged in writes for folder in staged.folders]
    )
    files_after = (
        files_before - files_replaced + sum(stats.files for stats in new_usage.values())
    )
    log.info("compacted %s from %d to %d files", table.path, files_before, files_after)
    return CompactionReport(
        files_before, files_after, sum(staged.rows for staged in writes)
    )


def append_and_compact(
    table: Table, df: DataFrame, loads: Collection[Load] = ()
) -> int:
    """Append to a merge-on-read table, limiting small-file buildup from long-running streams.

    When a partition accumulates too many deltas, they are compacted into one. Its base data is
    neither read nor rewritten.
    """
    rows_written = table.append(df, loads)
    partition_deltas = (
        deltas for _, *deltas in group_folders_by_day(table.manifest.folders).values()
    )
    if to_compact := [
        folder
        for deltas in partition_deltas
        if len(deltas) > _MAX_DELTAS
        for folder in deltas
    ]:
        table.rewrite(to_compact, table.staging.write(table.read_folders(to_compact)))
    return rows_written


def merge_deltas(table: Table) -> StagedWrite:
    """Merge the table's deltas into its base data, so readers no longer have to."""
    days = table.unsettled_days
    if not days:
        return StagedWrite((), 0)
    staged = table.staging.write(
        table.read(days if table.manifest.time_column else None)
    )
    table.rewrite(table.folders_on(days), staged)
    return staged


def _merge_files(
    table: Table, candidates: Mapping[str, FolderUsage], target_bytes: int
) -> StagedWrite:
    """Compact ``candidates``. Skips bucketed tables, which already have one file per bucket."""
    if not candidates or table.manifest.buckets:
        return StagedWrite((), 0)
    df = table.read_folders(candidates)
    num_partitions = math.ceil(
        sum(stats.size for stats in candidates.values()) / target_bytes
    )
    if table.manifest.time_column:
        # Include the source file in the range key, so a skewed date is split across tasks.
        day = safe_to_date(table.manifest.time_column)
        df = df.repartitionByRange(
            num_partitions, day, F.xxhash64("_metadata.file_path")
        )
    else:
        df = df.coalesce(num_partitions)
    staged = table.staging.write(df, arranged=True)
    table.rewrite(candidates, staged)
    return staged


def _get_folder_usage(table: Table, folders: Collection[str]) -> dict[str, FolderUsage]:
    fs = HadoopFileSystem(table.spark)
    jobs = (partial(fs.usage, table.locate(folder)) for folder in folders)
    return dict(zip(folders, run_concurrently(table.spark, jobs), strict=True))


def _select_compaction_candidates(
    usage: Mapping[str, FolderUsage], target_bytes: int
) -> dict[str, FolderUsage]:
    """Select folders whose files average under half the target, on dates with several such files."""
    small_folders = (
        folder
        for folder, (num_files, size) in usage.items()
        if size < num_files * target_bytes / 2
    )
    return {
        folder: usage[folder]
        for folders in group_folders_by_day(small_folders).values()
        if sum(usage[folder].files for folder in folders) > 1
        for folder in folders
    }
