"""Predefined data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_marts.dataset import (
    DELIVERY_RUN_TIME,
    QUARTER_RUN_TIME,
    get_daily_rollup,
    get_cleansed_sessions,
    read_raw_after_delivery,
    read_raw_log,
)
from practice_marts.models import cleanse, roll_up_days
from practice_marts.plans.build import build_days, build_models
from practice_marts.quality.faults import (
    faults_by_day,
    repeated_ids,
    estimate_fault_rates,
)
from practice_marts.quality.profile import find_heavy_hitters, profile_columns
from practice_marts.quality.quarantine import QUARANTINED, quarantine_invalid_rows
from practice_marts.quality.reconciliation import (
    reconcile_extracts_with_log,
    find_daily_drift,
    summarize_rebuild_changes,
)
from practice_marts.quality.validation import (
    CHECK_RESULTS,
    audit_tables,
    validate_tables,
)
from practice_marts.sources.scan import read_input
from practice_marts.sources.warehouse import Warehouse


def validate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and fully validate the cleansed and daily tables, and return every check result."""
    warehouse = Warehouse.scratch(spark)
    build_days(warehouse, read_raw_log(spark, data_dir), None, QUARTER_RUN_TIME)
    validate_tables(warehouse, QUARTER_RUN_TIME)
    report = warehouse.read(CHECK_RESULTS)
    return report.select(
        "table_name", "check_name", "column_name", "observed", "passed"
    )


def model_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three model tables and run their declared audits and grain checks."""
    warehouse = Warehouse.scratch(spark)
    build_models(warehouse, read_raw_log(spark, data_dir), None, QUARTER_RUN_TIME)
    audit_tables(warehouse, QUARTER_RUN_TIME, with_grain=True)
    return warehouse.read(CHECK_RESULTS).select(
        "table_name",
        F.col("check_name").alias("audit"),
        "column_name",
        F.col("observed").alias("failures"),
        "passed",
    )


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that fail the uniqueness audit, distinguishing exact duplicates from edits."""
    return repeated_ids(get_cleansed_sessions(spark, data_dir))


def quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each type of fault in the log per event date."""
    return faults_by_day(read_raw_log(spark, data_dir))


def quarantine_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that pass the cleansed audits and return the quarantined rows with reasons."""
    warehouse = Warehouse.scratch(spark)
    quarantine_invalid_rows(warehouse, read_raw_log(spark, data_dir), QUARTER_RUN_TIME)
    return warehouse.read(QUARANTINED)


def verify_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily groups that have drifted due to duplicates, edits or late-arriving rows."""
    return find_daily_drift(
        get_daily_rollup(spark, data_dir),
        cleanse(read_raw_after_delivery(spark, data_dir)),
    )


def preview_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show per date how a rebuild after the delivery would change the log's daily rollup."""
    planned_daily = roll_up_days(
        cleanse(read_raw_after_delivery(spark, data_dir)), DELIVERY_RUN_TIME
    )
    return summarize_rebuild_changes(get_daily_rollup(spark, data_dir), planned_daily)


def reconcile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each session in the API extracts is missing or stale in the raw log."""
    extracts = read_input(spark, data_dir, "api_extracts")
    return reconcile_extracts_with_log(extracts, read_raw_log(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the log: nulls, distinct values, skew and text length."""
    return profile_columns(read_raw_log(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids, accounts and mantras that occur in at least 0.2% of the log's rows."""
    return find_heavy_hitters(
        read_raw_log(spark, data_dir), ("id", "user_id", "mantra_name"), share=0.002
    )


def sampled_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fault rates of the cleansed rows from a 10% random sample."""
    return estimate_fault_rates(
        get_cleansed_sessions(spark, data_dir), rate=0.1, seed=1
    )
