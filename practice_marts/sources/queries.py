"""Predefined queries that read, write and maintain individual tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_marts.dataset import (
    get_cleansed_sessions,
    read_raw_delivery,
    read_raw_log,
)
from practice_marts.models import CLEANSED
from practice_marts.sources.scan import read_input
from practice_marts.sources.warehouse import RAW, UNPARTITIONED_RAW, Warehouse


def scan_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sessions that have notes and at least 108 repetitions."""
    return read_input(
        spark, data_dir, "practice_log", where="count >= 108 AND notes IS NOT NULL"
    )


def scan_row_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview up to 1000 arbitrary log rows with a non-null ID."""
    return read_input(
        spark, data_dir, "practice_log", where="id IS NOT NULL", limit=1000
    )


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log, append the delivery without rewriting existing files, and read both back."""
    raw_table = Warehouse.scratch(spark).table(UNPARTITIONED_RAW)
    raw_table.append(read_raw_log(spark, data_dir))
    raw_table.append(read_raw_delivery(spark, data_dir))
    return raw_table.read()


def overwrite_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw table in place, dropping exact duplicates and rows with no start time."""
    raw_table = Warehouse.scratch(spark).table(RAW)
    raw_table.append(read_raw_log(spark, data_dir))
    raw_table.overwrite(
        raw_table.read().filter(F.col("recitation_timestamp").isNotNull()).distinct()
    )
    return raw_table.read()


def read_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleansed table and read a time range using partition pruning."""
    cleansed_table = Warehouse.scratch(spark).table(CLEANSED.table)
    cleansed_table.overwrite(get_cleansed_sessions(spark, data_dir))
    return cleansed_table.read_between(
        datetime(2024, 2, 26, 18), datetime(2024, 3, 4, 6)
    )
