"""Freshness checks that detect when the application stops writing data."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from practice_marts.functions.text import lower_case
from practice_marts.functions.times import hours_between, time_literal
from practice_marts.operators.lookups import broadcast_if_small
from practice_marts.operators.spans import find_longest_gaps
from practice_marts.schemas import DOUBLE, LONG, TEXT, TIME, layout

log = logging.getLogger(__name__)

STALE_AFTER_HOURS = 24

FRESHNESS_SCHEMA = layout(
    as_of=TIME,
    status=TEXT,
    record_count=LONG,
    latest_record_time=TIME,
    hours_since_last=DOUBLE,
)


@dataclass(frozen=True)
class Freshness:
    """A table's status at ``as_of``: 'empty', 'unknown' (no write times), 'fresh' or 'stale'."""

    as_of: datetime
    status: str
    record_count: int
    latest_record_time: datetime | None
    hours_since_last: float | None

    def __str__(self) -> str:
        text = f"{self.status} at {self.as_of.isoformat()} with {self.record_count} records"
        if self.latest_record_time is None:
            return text
        latest = self.latest_record_time.isoformat()
        return f"{text}, the latest from {latest}, {self.hours_since_last:.2f} hours before"


def compute_freshness(
    raw: DataFrame, *check_times: datetime, stale_after_hours: float = STALE_AFTER_HOURS
) -> DataFrame:
    """Compute freshness from the whole table's latest ``created_at``, one row per check time."""
    as_of = F.explode(F.array(*map(time_literal, check_times))).alias("as_of")
    totals = raw.agg(*_freshness_aggregates()).select("*", as_of)
    return _with_status(totals, F.col("as_of"), stale_after_hours).select(
        *FRESHNESS_SCHEMA.names
    )


def check_freshness(
    raw: DataFrame, *check_times: datetime, stale_after_hours: float = STALE_AFTER_HOURS
) -> list[Freshness]:
    """Collect freshness results and log each at INFO if fresh, or WARNING otherwise."""
    freshness_df = compute_freshness(
        raw, *check_times, stale_after_hours=stale_after_hours
    )
    results = [Freshness(*row) for row in freshness_df.collect()]
    for result in results:
        level = logging.INFO if result.status == "fresh" else logging.WARNING
        log.log(level, "the raw table is %s", result)
    return results


def freshness_per_client(extracts: DataFrame, as_of: datetime) -> DataFrame:
    """Compute freshness per device type and app version to find clients that stopped sending."""
    device = F.nullif(lower_case(F.trim("device_type")), F.lit("")).alias("device_type")
    totals = extracts.groupBy(device, "app_version").agg(
        *_freshness_aggregates(), F.count_distinct("user_id").alias("users")
    )
    return _with_status(totals, time_literal(as_of)).select(
        "device_type",
        "app_version",
        "status",
        "record_count",
        "users",
        "latest_record_time",
        "hours_since_last",
    )


def compute_freshness_at_run_starts(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute freshness as of each run's start time in a single pass over ``raw``."""
    arrivals = _aggregate_arrivals_between_runs(raw, runs).withColumn(
        "time", F.col("latest_record_time")
    )
    run_starts = runs.select("run_id", "started_at", F.col("started_at").alias("time"))
    # This unpartitioned window has only a row or two per date and per run. Records written
    # exactly at a run's start time are included in that run.
    cumulative_window = Window.orderBy("time")
    run_totals = (
        arrivals.unionByName(run_starts, allowMissingColumns=True)
        .select(
            "run_id",
            "started_at",
            F.coalesce(F.sum("record_count").over(cumulative_window), F.lit(0)).alias(
                "record_count"
            ),
            F.max("latest_record_time")
            .over(cumulative_window)
            .alias("latest_record_time"),
        )
        .filter(F.col("run_id").isNotNull())
    )
    return _with_status(run_totals, F.col("started_at")).select(
        "run_id",
        "started_at",
        "status",
        "record_count",
        "latest_record_time",
        "hours_since_last",
    )


def longest_silences(raw: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` longest gaps between consecutive writes, ranked from 1."""
    start, end = F.col("gap_start"), F.col("gap_end")
    return find_longest_gaps(raw, "created_at", count).select(
        F.row_number()
        .over(Window.orderBy((end - start).desc(), start))
        .alias("gap_rank"),
        start,
        end,
        hours_between(start, end).alias("gap_hours"),
        (hours_between(start, end) >= STALE_AFTER_HOURS).alias("went_stale"),
    )


def _aggregate_arrivals_between_runs(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Split each day into intervals at run start times and aggregate the rows written in each."""
    run_starts = runs.select(
        "started_at", F.to_date("started_at").alias("run_date")
    ).distinct()
    intervals = run_starts.withColumn(
        "previous",
        F.lag("started_at").over(Window.partitionBy("run_date").orderBy("started_at")),
    )
    created_at = F.col("created_at")
    in_interval = (
        (F.to_date(created_at) == F.col("run_date"))
        & (created_at <= F.col("started_at"))
        & (F.col("previous").isNull() | (created_at > F.col("previous")))
    )
    return (
        raw.select(created_at)
        .filter(created_at.isNotNull())
        .join(broadcast_if_small(intervals), in_interval, "left")
        .groupBy(F.to_date(created_at), "started_at")
        .agg(*_freshness_aggregates())
        .select("record_count", "latest_record_time")
    )


def _freshness_aggregates() -> list[Column]:
    return [
        F.count("*").alias("record_count"),
        F.max("created_at").alias("latest_record_time"),
    ]


def _with_status(
    totals: DataFrame, as_of: Column, stale_after_hours: float = STALE_AFTER_HOURS
) -> DataFrame:
    age_hours = hours_between(F.col("latest_record_time"), as_of)
    status = (
        F.when(F.col("record_count") == 0, "empty")
        .when(age_hours.isNull(), "unknown")
        .when(age_hours < stale_after_hours, "fresh")
        .otherwise("stale")
    )
    return totals.withColumns({"hours_since_last": age_hours, "status": status})
