"""Dataset readers and run dates for the predefined queries.

The underlying jobs take DataFrames and dates as arguments and don't depend on this module.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from practice_marts.intervals import DateInterval
from practice_marts.models import cleanse, roll_up_days
from practice_marts.sources.scan import read_input

# Date range of the session log, and the time of the nightly run that follows it.
QUARTER = DateInterval(date(2024, 1, 1), date(2024, 3, 31))
QUARTER_RUN_TIME = datetime(2024, 4, 1, 3)

# Date range of the next incremental batch, and the time of the run that ingests it.
DELIVERY_DAYS = DateInterval(date(2024, 4, 1), date(2024, 4, 3))
DELIVERY_RUN_TIME = datetime(2024, 4, 4, 3)

# Holdout period for evaluating predictions: the last two weeks of the quarter.
HOLD_OUT = DateInterval(date(2024, 3, 18), date(2024, 3, 31))


def read_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw session log that the application appends to."""
    return read_input(spark, data_dir, "practice_log")


def read_raw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next raw batch, which contains new dates, late-arriving sessions and updates."""
    return read_input(spark, data_dir, "practice_batch")


def read_raw_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the raw log and the next batch."""
    return read_raw_log(spark, data_dir).unionByName(read_raw_delivery(spark, data_dir))


def get_cleansed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed sessions for all dates in the log."""
    return cleanse(read_raw_log(spark, data_dir))


def get_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rollup for all dates in the log."""
    return roll_up_days(get_cleansed_sessions(spark, data_dir), QUARTER_RUN_TIME)
