"""Predefined queries that monitor the raw feed and the run schedule."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from practice_marts.dataset import QUARTER_RUN_TIME, get_cleansed_sessions, read_raw_log
from practice_marts.monitoring import freshness
from practice_marts.monitoring.drift import profile_field_drift, weekly_value_drift
from practice_marts.monitoring.schedule import (
    lookback_needed,
    count_missed_sessions,
    find_unbuilt_date_ranges,
)
from practice_marts.monitoring.volume import volume_alerts
from practice_marts.session import create_small_dataframe
from practice_marts.sources.scan import read_input


def raw_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and log raw table freshness at the quarter's last run and one day later."""
    check_times = (QUARTER_RUN_TIME, QUARTER_RUN_TIME + timedelta(days=1))
    results = freshness.check_freshness(read_raw_log(spark, data_dir), *check_times)
    return create_small_dataframe(spark, map(vars, results), freshness.FRESHNESS_SCHEMA)


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute freshness as of the start of every recorded run."""
    return freshness.compute_freshness_at_run_starts(
        read_raw_log(spark, data_dir), _read_scheduled_runs(spark, data_dir)
    )


def freshness_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freshness per device type and app version to find clients that stopped sending."""
    return freshness.freshness_per_client(
        read_input(spark, data_dir, "api_extracts"), QUARTER_RUN_TIME
    )


def longest_push_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 longest gaps between writes to the raw log."""
    return freshness.longest_silences(read_raw_log(spark, data_dir), count=20)


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose row count is less than half or more than twice the baseline."""
    return volume_alerts(read_raw_log(spark, data_dir))


def missing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges that contain sessions but were not built by any run."""
    return find_unbuilt_date_ranges(
        get_cleansed_sessions(spark, data_dir), _read_scheduled_runs(spark, data_dir)
    )


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each date, count the sessions that arrived after its latest build."""
    return count_missed_sessions(
        get_cleansed_sessions(spark, data_dir), _read_scheduled_runs(spark, data_dir)
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of sessions a nightly run covers for each lookback window."""
    return lookback_needed(get_cleansed_sessions(spark, data_dir))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in push messages, with first and last seen times."""
    return profile_field_drift(read_input(spark, data_dir, "push_messages"))


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks with distribution drift in counts, durations or start hours."""
    return weekly_value_drift(read_raw_log(spark, data_dir))


def _read_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "scheduled_runs")
