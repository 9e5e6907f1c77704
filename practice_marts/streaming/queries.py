"""Predefined queries that replay a stored table through a streaming job, month by month.

The job stops after each month and resumes from its checkpoint for the next.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_marts.dataset import QUARTER, read_raw_delivery, read_raw_log
from practice_marts.ingest.pushes import PUSHED_SESSIONS
from practice_marts.models import CLEANSED, DAILY, SUMMARY
from practice_marts.plans.net_totals import NET_DAILY
from practice_marts.sources.scan import read_input
from practice_marts.sources.warehouse import TableSpec, Warehouse
from practice_marts.streaming.intake import (
    FEED_MONITOR,
    cleanse_once,
    ingest_pushes,
    monitor_feed,
)
from practice_marts.streaming.marts import follow_edits, maintain_daily, maintain_marts
from practice_marts.streaming.replay import (
    DELIVERY_COLUMN,
    StreamingJob,
    assign_deliveries,
    replay,
)
from practice_marts.streaming.sittings import SITTINGS, maintain_sittings

_MONTH_BOUNDARIES = [
    datetime.combine(month.start, time.min) for month in QUARTER.months()[1:]
]


def stream_ingest_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pushed messages into the raw table, each exactly once."""
    messages = read_input(spark, data_dir, "push_messages")
    deliveries = assign_deliveries(messages, "received_at", _MONTH_BOUNDARIES)
    return _replay_and_read(spark, ingest_pushes, deliveries, PUSHED_SESSIONS)


def stream_cleanse_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the cleansed table, deduplicating redelivered rows."""
    return _replay_and_read(
        spark, cleanse_once, _monthly_deliveries(spark, data_dir), CLEANSED.table
    )


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the daily table, including late-arriving sessions."""
    daily = _replay_and_read(
        spark, maintain_daily, _monthly_deliveries(spark, data_dir), DAILY.table
    )
    return daily.drop("processed_at")


def stream_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the lifetime summary."""
    summary = _replay_and_read(
        spark, maintain_marts, _monthly_deliveries(spark, data_dir), SUMMARY.table
    )
    return summary.drop("processed_at")


def stream_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and the delivery into daily totals, applying session edits as upserts."""
    final_delivery = read_raw_delivery(spark, data_dir).withColumn(
        DELIVERY_COLUMN, F.lit(len(QUARTER.months()))
    )
    deliveries = _monthly_deliveries(spark, data_dir).unionByName(final_delivery)
    return _replay_and_read(spark, follow_edits, deliveries, NET_DAILY)


def stream_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into hourly volume, freshness and data quality metrics."""
    return _replay_and_read(
        spark, monitor_feed, _monthly_deliveries(spark, data_dir), FEED_MONITOR
    )


def stream_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into each user's sittings."""
    return _replay_and_read(
        spark, maintain_sittings, _monthly_deliveries(spark, data_dir), SITTINGS
    )


def _monthly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_deliveries(
        read_raw_log(spark, data_dir), "created_at", _MONTH_BOUNDARIES
    )


def _replay_and_read(
    spark: SparkSession,
    job: StreamingJob,
    deliveries: DataFrame,
    target_spec: TableSpec,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    warehouse.table(target_spec)
    replay(job, warehouse, deliveries)
    return warehouse.read(target_spec)
