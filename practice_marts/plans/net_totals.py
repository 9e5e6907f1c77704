"""Daily totals that count only the latest version of each session.

A newer version retracts the facts of the version it supersedes and adds its own. Versions and
deltas are append-only, so a batch never rewrites earlier sessions or totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.models import DAILY
from practice_marts.plans.versions import find_newer_versions, versioned_table_spec
from practice_marts.schemas import DATE, LONG, SESSION_FACTS, SESSIONS, TEXT, layout
from practice_marts.session import cached
from practice_marts.sources.compaction import append_and_compact
from practice_marts.sources.folds import Fold
from practice_marts.sources.table import Load
from practice_marts.sources.warehouse import TableSpec, Warehouse


def net_totals(entries: DataFrame) -> DataFrame:
    """Sum totals and their deltas, dropping groups with no remaining sessions."""

    def null_if_empty(total_col: str, count_col: str) -> Column:
        return F.when(F.col(count_col) > 0, F.col(total_col))

    totals = {
        "total_count": null_if_empty("total_count", "counted_recitations"),
        "total_duration_minutes": null_if_empty(
            "total_duration_minutes", "timed_recitations"
        ),
    }
    return (
        _sum_by_grain(entries).filter(F.col("recitation_count") > 0).withColumns(totals)
    )


VERSIONS = versioned_table_spec("cleansed.accepted_versions", SESSIONS)

NET_DAILY = TableSpec(
    "marts.net_daily",
    layout(
        user_id=TEXT,
        mantra_name=TEXT,
        event_date=DATE,
        recitation_count=LONG,
        total_count=LONG,
        total_duration_minutes=LONG,
        counted_recitations=LONG,
        timed_recitations=LONG,
    ),
    "event_date",
    # Non-null count behind each sum, so the sum reverts to null when its last value is retracted.
    internal=("counted_recitations", "timed_recitations"),
    fold=Fold.by(net_totals, *DAILY.grain),
)


def apply_edits(warehouse: Warehouse, sessions: DataFrame, load: Load) -> None:
    """Apply the cleansed ``sessions`` that are new or newer than the stored version, exactly once.

    The totals are committed first. If the job fails after that, a retry finds the same versions
    and commits only those. Each load must finish before the next one starts.
    """
    versions_table = warehouse.table(VERSIONS)
    totals_table = warehouse.table(NET_DAILY)
    if versions_table.holds(load):
        return
    with cached(find_newer_versions(versions_table, sessions)) as changes_df:
        append_and_compact(
            totals_table, _sum_by_grain(_compute_deltas(changes_df)), [load]
        )
        append_and_compact(versions_table, changes_df.drop("displaced"), [load])


def read_current_versions(warehouse: Warehouse) -> DataFrame:
    """Read the session versions that the net totals reflect."""
    return warehouse.read(VERSIONS)


def _compute_deltas(changes_df: DataFrame) -> DataFrame:
    """Return rows in the totals schema that add each new version and retract any it supersedes."""

    def with_sign(sign: int, facts: Column) -> Column:
        return F.struct(F.lit(sign).cast(LONG).alias("sign"), facts.alias("facts"))

    old = F.col("displaced")
    old_facts = F.struct(*(old[name].alias(name) for name in SESSION_FACTS.names))
    deltas = F.array(
        with_sign(1, F.struct(*SESSION_FACTS.names)),
        with_sign(-1, F.when(old.isNotNull(), old_facts)),
    )
    sign = F.col("sign")
    count = F.col("facts.count")
    minutes = F.col("facts.duration_minutes")
    return (
        changes_df.select(F.inline(deltas))
        .filter(F.col("facts").isNotNull())
        .select(
            "facts.user_id",
            "facts.mantra_name",
            F.to_date("facts.recitation_timestamp").alias("event_date"),
            sign.alias("recitation_count"),
            (sign * count).alias("total_count"),
            (sign * minutes).alias("total_duration_minutes"),
            F.when(count.isNotNull(), sign).alias("counted_recitations"),
            F.when(minutes.isNotNull(), sign).alias("timed_recitations"),
        )
    )


def _sum_by_grain(entries: DataFrame) -> DataFrame:
    measures = (name for name in entries.columns if name not in DAILY.grain)
    return entries.groupBy(*DAILY.grain).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
