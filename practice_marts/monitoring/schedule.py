"""Run schedule coverage: unbuilt dates, late-arriving sessions and lookback windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from practice_marts.functions.times import explode_date_range
from practice_marts.models.cleansed import event_date
from practice_marts.operators.lookups import Lookup
from practice_marts.operators.spans import label_consecutive_dates

NIGHTLY_RUN_AT = timedelta(hours=3)


def with_last_run(sessions: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``event_date`` plus the ``run_id`` and ``last_built_at`` of the latest run covering it.

    ``seen`` indicates whether the session had been written by the time that run started.
    """
    latest_run = F.max(F.struct(F.col("started_at").alias("last_built_at"), "run_id"))
    latest_run_by_date = (
        runs.withColumn(
            "event_date", explode_date_range(F.col("start_ds"), F.col("end_ds"))
        )
        .groupBy("event_date")
        .agg(latest_run.alias("last"))
        .select("event_date", "last.*")
    )
    return (
        Lookup.of(latest_run_by_date, "event_date")
        .join(sessions.select("*", event_date()), "left")
        .withColumn(
            "seen", (F.col("created_at") <= F.col("last_built_at")).eqNullSafe(True)
        )
    )


def count_missed_sessions(sessions: DataFrame, runs: DataFrame) -> DataFrame:
    """For each date, count the sessions missed by its latest run and the users affected."""
    is_missed = ~F.col("seen")
    return (
        with_last_run(sessions, runs)
        .groupBy("event_date", "last_built_at")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_missed).alias("missed_rows"),
            F.count_distinct(F.when(is_missed, F.col("user_id"))).alias("missed_users"),
        )
        .withColumn("missed_share", F.col("missed_rows") / F.col("row_count"))
    )


def find_unbuilt_date_ranges(sessions: DataFrame, runs: DataFrame) -> DataFrame:
    """Find contiguous date ranges that have sessions but are not covered by any run."""
    unbuilt_sessions = with_last_run(sessions, runs).filter(F.col("run_id").isNull())
    daily_counts = unbuilt_sessions.groupBy("event_date").agg(
        F.count("*").alias("row_count")
    )
    return (
        label_consecutive_dates(daily_counts, [], "event_date")
        .groupBy("stretch")
        .agg(
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("end_date"),
            F.count("*").alias("days"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("stretch")
    )


def lookback_needed(
    sessions: DataFrame, run_at: timedelta = NIGHTLY_RUN_AT
) -> DataFrame:
    """Compute the cumulative fraction of sessions a nightly run covers for each lookback window.

    The run starts ``run_at`` after midnight and builds yesterday plus ``lookback_days`` prior days.
    """
    # The latest date built by the first run that starts at or after ``created_at``.
    run_end_date = F.to_date(F.col("created_at") - F.lit(run_at + timedelta.resolution))
    lookback = F.greatest(
        F.date_diff(run_end_date, F.to_date("recitation_timestamp")), F.lit(0)
    )
    # These unpartitioned windows process only one row per lookback value.
    cumulative_window = Window.orderBy("lookback_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count_sum = F.sum("row_count")
    return (
        sessions.filter(F.col("created_at").isNotNull())
        .groupBy(lookback.alias("lookback_days"))
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "covered_share",
            row_count_sum.over(cumulative_window) / row_count_sum.over(total_window),
        )
    )
