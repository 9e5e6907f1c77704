"""Commands that run data quality checks."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from practice_marts.cli.inputs import get_source, get_target, get_warehouse
from practice_marts.monitoring.freshness import check_freshness
from practice_marts.plans.build import read_source
from practice_marts.quality.quarantine import quarantine_invalid_rows
from practice_marts.quality.validation import (
    CheckReport,
    FailedChecksError,
    audit_tables,
    validate_tables,
)


def freshness(spark: SparkSession, given: Namespace) -> None:
    """Check the freshness of the raw session data."""
    raw_df = read_source(get_source(spark, given))
    (result,) = check_freshness(
        raw_df, given.run_time, stale_after_hours=given.stale_after
    )
    print(result)
    if given.enforce and result.status != "fresh":
        raise FailedChecksError(f"the raw table is {result.status}")


def audit(spark: SparkSession, given: Namespace) -> None:
    """Run the models' audits and grain checks on the stored tables."""
    _finalize_checks(
        audit_tables(get_target(spark, given), given.run_time, with_grain=True), given
    )


def validate(spark: SparkSession, given: Namespace) -> None:
    """Validate the stored tables without rebuilding them."""
    _finalize_checks(validate_tables(get_target(spark, given), given.run_time), given)


def quarantine(spark: SparkSession, given: Namespace) -> None:
    """Split raw sessions into valid and quarantine tables using the cleansed model's audits."""
    raw_df = read_source(get_source(spark, given))
    quarantine_invalid_rows(get_warehouse(spark, given), raw_df, given.run_time)


def _finalize_checks(report: CheckReport, given: Namespace) -> None:
    report.frame.drop("table_columns").show(len(report.results), truncate=False)
    if given.enforce:
        report.enforce()
