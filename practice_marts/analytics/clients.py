"""Usage metrics by application version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from practice_marts.functions.times import period_start
from practice_marts.operators.ranking import greatest_per_key

# Sort order for deduplicating overlapping pulls; the last row per session is kept.
_PULL_SORT_COLUMNS = (
    "extracted_at",
    "updated_at",
    "event_timestamp",
    "app_version",
    "user_id",
    "duration_seconds",
)


def weekly_version_usage(extracts: DataFrame) -> DataFrame:
    """Aggregate sessions, users, duration and weekly session share by week and app version."""
    sessions_df = extracts.select("recitation_id", *_PULL_SORT_COLUMNS).dropna(
        subset=["recitation_id", "event_timestamp"]
    )
    weekly_session_total = F.sum("sessions").over(Window.partitionBy("week_start"))
    return (
        greatest_per_key(sessions_df, "recitation_id", _PULL_SORT_COLUMNS)
        .groupBy(
            period_start("event_timestamp", "week").alias("week_start"), "app_version"
        )
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.sum("duration_seconds").alias("total_duration_seconds"),
        )
        .withColumn("session_share", F.col("sessions") / weekly_session_total)
    )
