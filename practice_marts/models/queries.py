"""Predefined queries that each build one model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from practice_marts.dataset import (
    QUARTER,
    QUARTER_RUN_TIME,
    get_daily_rollup,
    get_cleansed_sessions,
    read_raw_log,
)
from practice_marts.models import CLEANSED, DAILY, SUMMARY, cleanse, summarize
from practice_marts.models.cleansed import (
    EXTRACT_RENAMES,
    MISSING_EXTRACT_COLUMNS,
    compare_bounds,
)
from practice_marts.plans.build import build_cleansed, build_daily
from practice_marts.quality.validation import audit_tables
from practice_marts.sources.scan import read_input
from practice_marts.sources.warehouse import Warehouse


def cleanse_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, audit and return the cleansed table for the quarter."""
    warehouse = Warehouse.scratch(spark)
    build_cleansed(warehouse, read_raw_log(spark, data_dir), QUARTER)
    audit_tables(warehouse, QUARTER_RUN_TIME, [CLEANSED])
    return warehouse.read(CLEANSED.table)


def cleanse_literal_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data dropped per date if an interval ends at 00:00 on its last day."""
    return compare_bounds(get_cleansed_sessions(spark, data_dir), QUARTER)


def cleanse_extract_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the nightly API extracts, which use different column names and lack two columns."""
    extracts = read_input(spark, data_dir, "api_extracts")
    return cleanse(extracts, renames=EXTRACT_RENAMES, optional=MISSING_EXTRACT_COLUMNS)


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, audit and return the daily table for all dates."""
    warehouse = Warehouse.scratch(spark)
    build_daily(
        warehouse, get_cleansed_sessions(spark, data_dir), None, QUARTER_RUN_TIME
    )
    audit_tables(warehouse, QUARTER_RUN_TIME, [DAILY])
    return warehouse.read(DAILY.table)


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lifetime summary from the daily rollup, then audit and return it."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(SUMMARY.table).overwrite(
        summarize(get_daily_rollup(spark, data_dir), QUARTER_RUN_TIME)
    )
    audit_tables(warehouse, QUARTER_RUN_TIME, [SUMMARY])
    return warehouse.read(SUMMARY.table)
