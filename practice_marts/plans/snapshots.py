"""Publish and compare snapshots of tables as of past commit times.

Publishing is idempotent: a rerun after an interruption, or with later snapshots, adds only the
missing snapshots.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from practice_marts.functions.times import safe_to_date, time_literal
from practice_marts.models import DAILY, SUMMARY
from practice_marts.models.cleansed import event_date
from practice_marts.models.daily import aggregate_daily_totals
from practice_marts.models.summary import running_lifetime_totals
from practice_marts.operators.lookups import Lookup
from practice_marts.operators.sets import union_all
from practice_marts.quality.reconciliation import find_daily_mismatches
from practice_marts.schemas import INT, TIME
from practice_marts.sources.manifest import Commit
from practice_marts.sources.staging import StagedWrite
from practice_marts.sources.table import Snapshot, Table

# Column that identifies a row's snapshot by its index in commit order.
_SNAPSHOT_INDEX = "snapshot"


def collect_ordered_snapshots(commits: DataFrame) -> list[Snapshot]:
    """Collect the snapshots listed in a small control table, sorted by commit time and then id."""
    rows = commits.select(*Snapshot._fields).collect()
    return sorted(map(Snapshot._make, rows), key=_commit_sort_key)


def publish_append_snapshots(
    table: Table, sessions: DataFrame, snapshots: Sequence[Snapshot]
) -> None:
    """Publish the sessions as of each snapshot. ``snapshots`` must be in commit order.

    Each snapshot appends only rows that arrived since the previous one, so no row is stored twice.
    """
    for snapshot, staged in _stage_snapshots(
        table, _with_first_snapshot(sessions, snapshots), snapshots
    ):
        table.add(staged, snapshot=snapshot)


def publish_overwrite_snapshots(
    table: Table, sessions: DataFrame, snapshots: Sequence[Snapshot]
) -> None:
    """Like ``publish_append_snapshots``, but overwrite the date partitions with new sessions.

    This uses more storage, but keeps each date in one folder and frees its older folders as their
    snapshots expire.
    """
    snapshot_df = _sessions_for_changed_days(sessions, snapshots).select(
        *sessions.columns, _SNAPSHOT_INDEX
    )
    for snapshot, staged in _stage_snapshots(table, snapshot_df, snapshots):
        table.publish(staged, staged.days, snapshot=snapshot)


def publish_daily_snapshots(
    daily: Table, sessions: DataFrame, snapshots: Sequence[Snapshot]
) -> None:
    """Publish the daily rollup as of each snapshot. ``snapshots`` must be in commit order.

    Each snapshot rebuilds only the dates that received sessions since the previous one.
    """
    rebuild_df = _sessions_for_changed_days(sessions, snapshots)
    snapshot_df = aggregate_daily_totals(rebuild_df, _SNAPSHOT_INDEX).withColumn(
        "processed_at", _commit_time(snapshots)
    )
    for snapshot, staged in _stage_snapshots(daily, snapshot_df, snapshots):
        daily.publish(staged, staged.days, snapshot=snapshot)


def publish_summary_snapshots(
    summary: Table, sessions: DataFrame, snapshots: Sequence[Snapshot]
) -> None:
    """Publish the summary as of each snapshot. ``snapshots`` must be in commit order.

    Each daily total is aggregated once, regardless of how many snapshots include it. Only a key's
    aggregated row is replicated, forward-filling snapshots until its next sessions arrive.
    """
    daily_deltas = aggregate_daily_totals(
        _with_first_snapshot(sessions, snapshots), _SNAPSHOT_INDEX
    )
    window = Window.partitionBy(*SUMMARY.grain).orderBy(_SNAPSHOT_INDEX)
    snapshot_df = (
        running_lifetime_totals(daily_deltas, _SNAPSHOT_INDEX)
        .withColumn(
            "last_place",
            F.lead(_SNAPSHOT_INDEX, default=len(snapshots)).over(window) - 1,
        )
        .withColumn(
            _SNAPSHOT_INDEX, F.explode(F.sequence(_SNAPSHOT_INDEX, "last_place"))
        )
        .drop("last_place")
        .withColumn("processed_at", _commit_time(snapshots))
    )
    for snapshot, staged in _stage_snapshots(summary, snapshot_df, snapshots):
        summary.publish(staged, days=None, snapshot=snapshot)


def read_with_snapshot_id(table_version: Table) -> DataFrame:
    """Read a table version with its ``snapshot_id`` as the first column."""
    return table_version.read().select(_snapshot_id_column(table_version), "*")


def totals_by_version(raw: Table, versions: Sequence[int] | None = None) -> DataFrame:
    """Count rows, distinct ids and repetitions per version and event date to detect bad loads.

    Folders shared by multiple ``versions`` are read and shuffled only once.
    """
    versions = versions or range(raw.version + 1)
    version_folders = {
        version: set(raw.at_version(version).manifest.folders) for version in versions
    }
    folder_groups = defaultdict(list, {(): []})
    for folder in sorted(set().union(*version_folders.values())):
        folder_groups[
            tuple(v for v in versions if folder in version_folders[v])
        ].append(folder)
    df = union_all(
        raw.read_folders(folders).withColumn("part", F.lit(group_id))
        for group_id, folders in enumerate(folder_groups.values())
    )

    def aggregate_version(version: int) -> Column:
        group_ids = [
            i
            for i, group_versions in enumerate(folder_groups)
            if version in group_versions
        ]
        in_version = F.col("part").isin(group_ids)
        return F.struct(
            F.lit(version).alias("version"),
            F.count_if(in_version).alias("rows"),
            F.sum(F.when(in_version, F.col("count"))).alias("repetitions"),
        )

    return (
        df.groupBy(event_date(), "id")
        .agg(F.array(*map(aggregate_version, versions)).alias("tallies"))
        .select("event_date", "id", F.inline("tallies"))
        .filter(F.col("rows") > 0)
        .groupBy("version", "event_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("id").alias("distinct_ids"),
            F.sum("repetitions").alias("total_count"),
        )
    )


def diff_daily_snapshots(daily: Table) -> DataFrame:
    """Return the groups that each snapshot of the daily table 'added', 'changed' or 'removed'.

    Expired snapshots are excluded. Partitions with the same files in both snapshots are not read.
    """
    commits = sorted(daily.manifest.snapshots, key=_commit_sort_key)
    retained = (
        commit.version
        for commit in commits
        if commit.version >= daily.manifest.oldest_version
    )
    empty_version = daily.at_version(0)
    versions = list(map(daily.at_version, retained)) or [empty_version]
    return union_all(map(_diff_versions, [empty_version, *versions], versions))


def _diff_versions(old: Table, new: Table) -> DataFrame:
    changed_days = new.days_differing_from(old)
    mismatches = find_daily_mismatches(
        old=old.read(changed_days), new=new.read(changed_days)
    )
    change_type = (
        F.when(F.col("old_sessions").isNull(), "added")
        .when(F.col("new_sessions").isNull(), "removed")
        .otherwise("changed")
    )
    metrics = ("old_sessions", "new_sessions", "old_count", "new_count")
    return mismatches.select(
        _snapshot_id_column(new),
        *DAILY.grain,
        change_type.alias("change_type"),
        *metrics,
    )


def _with_first_snapshot(
    sessions: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Add the index of the first snapshot containing each session, dropping sessions in none."""
    candidate_indexes = (
        F.when(F.col("created_at") <= time_literal(snapshot.committed_at), i)
        for i, snapshot in enumerate(snapshots)
    )
    first_index = F.coalesce(*candidate_indexes, F.lit(None).cast(INT))
    return sessions.withColumn(_SNAPSHOT_INDEX, first_index).dropna(
        subset=_SNAPSHOT_INDEX
    )


def _sessions_for_changed_days(
    sessions: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return all sessions as of each snapshot, for the dates that received new sessions in it."""
    # Wrap the join key in a struct so that out-of-range dates, which become null, still match.
    day = F.struct(safe_to_date("recitation_timestamp"))
    indexed_df = _with_first_snapshot(sessions, snapshots).withColumn("day", day)
    changed_days = Lookup.store(
        indexed_df.select("day", _SNAPSHOT_INDEX).distinct(), "day"
    )
    joined_df = changed_days.join(
        indexed_df.withColumnRenamed(_SNAPSHOT_INDEX, "arrived_with")
    )
    return joined_df.filter(F.col("arrived_with") <= F.col(_SNAPSHOT_INDEX))


def _commit_time(snapshots: Sequence[Snapshot]) -> Column:
    commit_times = F.array(
        *(time_literal(snapshot.committed_at) for snapshot in snapshots)
    )
    return F.get(commit_times, _SNAPSHOT_INDEX).cast(TIME)


def _stage_snapshots(
    table: Table, df: DataFrame, snapshots: Sequence[Snapshot]
) -> list[tuple[Snapshot, StagedWrite]]:
    """Stage the rows of all unpublished snapshots in a single write job."""
    published = set(map(_commit_sort_key, table.manifest.snapshots))
    pending = [
        i
        for i, snapshot in enumerate(snapshots)
        if _commit_sort_key(snapshot) not in published
    ]
    staged = table.staging.write_parts(
        df.filter(F.col(_SNAPSHOT_INDEX).isin(pending)), _SNAPSHOT_INDEX, len(snapshots)
    )
    return [(snapshots[i], staged[i]) for i in pending]


def _snapshot_id_column(table_version: Table) -> Column:
    return (
        F.lit(table_version.manifest.commit.snapshot_id)
        .cast("long")
        .alias("snapshot_id")
    )


def _commit_sort_key(snapshot: Snapshot | Commit) -> tuple[datetime, int]:
    return snapshot.committed_at, snapshot.snapshot_id
