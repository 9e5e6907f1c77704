"""Nightly pipeline: check freshness, build the models, run data quality checks and report."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from practice_marts.intervals import DateInterval, Days
from practice_marts.models import CLEANSED, DAILY, MODELS
from practice_marts.models.cleansed import Bounds
from practice_marts.monitoring.freshness import Freshness, check_freshness
from practice_marts.plans.build import (
    Source,
    build_models,
    is_partitioned_by_event_date,
    read_source,
)
from practice_marts.quality.validation import (
    CheckReport,
    Suite,
    check_after_run,
    check_tables,
    declared_audits,
    validations,
)
from practice_marts.schemas import BOOLEAN, LONG, TEXT, TIME, layout
from practice_marts.session import create_small_dataframe
from practice_marts.sources.catalog import Target, read_or_empty
from practice_marts.sources.table import Load, Table
from practice_marts.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

RUNS = TableSpec(
    "reports.runs",
    layout(
        run_time=TIME,
        days=TEXT,
        raw_status=TEXT,
        freshness=TEXT,
        build_status=TEXT,
        skip_reason=TEXT,
        cleansed_rows=LONG,
        daily_rows=LONG,
        summary_rows=LONG,
        passed=BOOLEAN,
        failed_checks=TEXT,
    ),
)


@dataclass(frozen=True)
class RunOptions:
    """Options that control how strict a run is.

    ``enforce`` raises on failed checks, after the tables and the report are written.
    ``check_whole_tables`` can be disabled to check only the rebuilt partitions.
    """

    enforce: bool = False
    check_whole_tables: bool = True
    bounds: Bounds = Bounds.WHOLE_DAYS


@dataclass(frozen=True)
class RunReport:
    """The results of a run. ``rows_written`` is keyed by model name."""

    freshness: Freshness
    skip_reason: str | None
    rows_written: Mapping[str, int]
    checks: CheckReport

    @property
    def build_status(self) -> str:
        """Either 'ran' or 'skipped'."""
        return "skipped" if self.skip_reason else "ran"


def run_transformations(
    source: Source,
    target: Target,
    days: Days,
    run_time: datetime,
    options: RunOptions = RunOptions(),
) -> RunReport:
    """Check freshness, build the models for ``days`` and audit them.

    An empty source skips the build, but stale data is still worth building.
    """
    return _run(source, target, days, run_time, options, [declared_audits])


def run_nightly(
    source: Source,
    target: Target,
    days: Days,
    run_time: datetime,
    options: RunOptions = RunOptions(),
) -> RunReport:
    """Run the ``run_transformations`` steps plus validations, which share the audits' scans."""
    return _run(source, target, days, run_time, options, [declared_audits, validations])


def run_catch_up(
    raw_table: Table,
    target: Warehouse,
    run_time: datetime,
    options: RunOptions = RunOptions(),
) -> RunReport:
    """Run the nightly pipeline for the dates that changed in ``raw_table`` since the last catch-up.

    Late-arriving rows are picked up regardless of age, and nothing is built if no date changed. The
    run reads a single snapshot of ``raw_table``, so concurrent appends are left for the next run.
    The checkpoint advances only on completion, so the next run recovers from an interrupted one.
    """
    days = get_pending_days(raw_table, target)
    report = run_nightly(
        raw_table, target, days, run_time, replace(options, enforce=False)
    )
    if not report.skip_reason:
        target.table(RUNS).record(Load(raw_table.path, raw_table.version))
    if options.enforce:
        report.checks.enforce()
    return report


def get_pending_days(raw_table: Table, target: Warehouse) -> Days:
    """Return the dates with raw rows added or removed since the last completed catch-up.

    Returns None (all dates) before the first catch-up, and after any change to a table that is not
    partitioned by event date.
    """
    checkpoint_version = target.table(RUNS).last_load(raw_table.path)
    days = raw_table.days_changed_since(checkpoint_version or 0)
    if checkpoint_version is None or (
        days and not is_partitioned_by_event_date(raw_table)
    ):
        return None
    if None in days:
        # Null timestamps affect no date, but they share a partition with out-of-range timestamps.
        out_of_range_df = raw_table.read({None}).dropna(
            subset=CLEANSED.table.time_column
        )
        if (
            out_of_range_df.isEmpty()
            and read_or_empty(target, DAILY.table, {None}).isEmpty()
        ):
            days.remove(None)
    return days


def _run(
    source: Source,
    target: Target,
    days: Days,
    run_time: datetime,
    options: RunOptions,
    suites: Sequence[Suite],
) -> RunReport:
    (freshness,) = check_freshness(read_source(source), run_time)
    skip_reason = _skip_reason(freshness, days)
    rows_written = {}
    if skip_reason:
        log.warning("skipping the build: %s", skip_reason)
    else:
        rows_written = build_models(target, source, days, run_time, options.bounds)
    if options.check_whole_tables or skip_reason:
        checks = check_after_run(target, run_time, suites)
    else:
        checks = check_tables(target, run_time, MODELS, suites, days)
    report = RunReport(freshness, skip_reason, rows_written, checks)
    target.table(RUNS).append(
        create_small_dataframe(target.spark, [_record(report, days)], RUNS.schema)
    )
    if options.enforce:
        checks.enforce()
    return report


def _skip_reason(freshness: Freshness, days: Days) -> str | None:
    if freshness.status == "empty":
        return "the raw table is empty"
    return None if days is None or days else "there is no date to build"


def _record(report: RunReport, days: Days) -> dict[str, object]:
    return {
        "run_time": report.freshness.as_of,
        "days": _describe(days),
        "raw_status": report.freshness.status,
        "freshness": str(report.freshness),
        "build_status": report.build_status,
        "skip_reason": report.skip_reason,
        **{
            f"{model.name}_rows": report.rows_written.get(model.name, 0)
            for model in MODELS
        },
        "passed": report.checks.passed,
        "failed_checks": "; ".join(report.checks.failures),
    }


def _describe(days: Days) -> str:
    if days is None:
        return "all"
    if isinstance(days, DateInterval):
        return str(days)
    return ", ".join(sorted(str(day or "undated") for day in days))
