"""Predefined queries that load the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from practice_marts.dataset import read_raw_log
from practice_marts.ingest.feeds import append_feeds_to_raw
from practice_marts.ingest.pushes import load_messages, read_message_statuses
from practice_marts.ingest.recovery import find_missing_sessions
from practice_marts.ingest.text_import import import_text, read_imported_rows
from practice_marts.sources.scan import read_input
from practice_marts.sources.warehouse import RAW, Warehouse


def ingest_pushed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pushed messages and return each one's status: 'loaded' or its rejection reason."""
    warehouse = Warehouse.scratch(spark)
    load_messages(warehouse, read_input(spark, data_dir, "push_messages"))
    return read_message_statuses(warehouse)


def cast_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the untyped sessions and return typed rows, listing columns that failed to cast."""
    warehouse = Warehouse.scratch(spark)
    import_text(
        warehouse, read_input(spark, data_dir, "practice_text"), "practice_text"
    )
    return read_imported_rows(warehouse)


def gather_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pushed messages, then the import, appending new rows to the raw table after each."""
    warehouse = Warehouse.scratch(spark)
    load_messages(warehouse, read_input(spark, data_dir, "push_messages"))
    append_feeds_to_raw(warehouse)
    import_text(
        warehouse, read_input(spark, data_dir, "practice_text"), "practice_text"
    )
    append_feeds_to_raw(warehouse)
    return warehouse.read(RAW)


def recover_lost_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a backfill batch of pulled sessions and updates that are missing from the raw log."""
    return find_missing_sessions(
        read_input(spark, data_dir, "api_extracts"), read_raw_log(spark, data_dir)
    )
