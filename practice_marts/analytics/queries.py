"""Predefined analytics queries over practice activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from practice_marts.analytics.clients import weekly_version_usage
from practice_marts.analytics.engagement import (
    active_user_counts,
    weekly_retention,
    weekly_turnover,
)
from practice_marts.analytics.mantras import (
    duration_quantiles,
    leaderboard,
    totals_by_period,
)
from practice_marts.analytics.progress import (
    overview,
    streaks,
    time_practised,
    totals_to_date,
)
from practice_marts.analytics.sketches import (
    USER_SKETCHES,
    build_user_sketches,
    estimate_users,
)
from practice_marts.dataset import QUARTER, get_daily_rollup, get_cleansed_sessions
from practice_marts.sources.scan import read_input
from practice_marts.sources.warehouse import Warehouse


def period_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity per mantra by day, week and month."""
    return totals_by_period(get_daily_rollup(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 1-, 7- and 28-day active users, and new users."""
    return active_user_counts(get_daily_rollup(spark, data_dir))


def practice_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's longest and current streak per mantra at the end of the quarter."""
    return streaks(get_daily_rollup(spark, data_dir), QUARTER.end)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return weekly_retention(get_daily_rollup(spark, data_dir))


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's new, retained and returning users, and those inactive the next week."""
    return weekly_turnover(get_daily_rollup(spark, data_dir), QUARTER.end)


def top_users_per_mantra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten users per mantra by total repetitions."""
    return leaderboard(get_daily_rollup(spark, data_dir), places=10)


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity at quarter end, with favourite mantra and lapsed status."""
    return overview(get_cleansed_sessions(spark, data_dir), QUARTER.end)


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per user and mantra for each active date."""
    return totals_to_date(get_daily_rollup(spark, data_dir))


def net_practice_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's practice time, merging overlapping and duplicate sessions."""
    return time_practised(get_cleansed_sessions(spark, data_dir))


def client_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly usage per application version from deduplicated API extracts."""
    return weekly_version_usage(read_input(spark, data_dir, "api_extracts"))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HLL sketches per mantra and date, then estimate weekly, monthly and all-time users."""
    warehouse = Warehouse.scratch(spark)
    build_user_sketches(warehouse, get_cleansed_sessions(spark, data_dir))
    return estimate_users(warehouse.read(USER_SKETCHES), ("week", "month", "all"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 session duration per mantra."""
    return duration_quantiles(get_cleansed_sessions(spark, data_dir))
