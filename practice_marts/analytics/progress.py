"""Per-user progress metrics: streaks, running totals, activity summary and net practice time.

Window functions run over daily aggregates, so even the most active user has only one row per date
and mantra.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from practice_marts.functions.aggregates import most_frequent
from practice_marts.functions.times import date_literal
from practice_marts.operators.spans import label_consecutive_dates, merge_spans

LAPSED_AFTER_DAYS = 14

_USER_MANTRA_KEY = ("user_id", "mantra_name")


def streaks(daily: DataFrame, report_date: date) -> DataFrame:
    """Compute the longest and current streak of consecutive active days per user and mantra."""
    as_of_date = date_literal(report_date)
    active_dates_df = (
        daily.select(*_USER_MANTRA_KEY, "event_date")
        .dropna()
        .filter(F.col("event_date") <= as_of_date)
    )
    streaks_df = (
        label_consecutive_dates(active_dates_df, _USER_MANTRA_KEY, "event_date")
        .groupBy(*_USER_MANTRA_KEY, "stretch")
        .agg(
            F.count("*").alias("days"),
            F.min("event_date").alias("first"),
            F.max("event_date").alias("last"),
        )
    )
    return streaks_df.groupBy(*_USER_MANTRA_KEY).agg(
        F.count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        most_frequent("first", "days").alias("longest_start"),
        F.max(F.when(F.col("last") == as_of_date, F.col("days")).otherwise(0)).alias(
            "current_days"
        ),
    )


def totals_to_date(daily: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and cumulative repetitions per user, mantra and active date."""
    running_window = Window.partitionBy(*_USER_MANTRA_KEY).orderBy("day_number")
    daily_counts_df = daily.select(
        *_USER_MANTRA_KEY,
        "event_date",
        F.coalesce("total_count", F.lit(0)).alias("day_count"),
        F.unix_date("event_date").alias("day_number"),
    )
    return daily_counts_df.withColumns(
        {
            "count_7d": F.sum("day_count").over(running_window.rangeBetween(-6, 0)),
            "count_to_date": F.sum("day_count").over(running_window),
            "days_to_date": F.count("*").over(running_window),
        }
    ).drop("day_number")


def overview(sessions: DataFrame, report_date: date) -> DataFrame:
    """Summarize each user's activity as of ``report_date``, with favourite mantra and idle days."""
    as_of_date = date_literal(report_date)
    filtered_df = sessions.withColumn(
        "event_date", F.to_date("recitation_timestamp")
    ).filter(F.col("user_id").isNotNull() & (F.col("event_date") <= as_of_date))
    # Aggregate by (user, mantra) and (user, date) in one pass. Per-mantra rows have a null date.
    totals_df = filtered_df.groupingSets(
        [_USER_MANTRA_KEY, ("user_id", "event_date")], *_USER_MANTRA_KEY, "event_date"
    ).agg(F.count("*").alias("sessions"), F.sum("count").alias("total_count"))

    def sum_daily_totals(column: str) -> Column:
        return F.sum(F.when(F.col("event_date").isNotNull(), F.col(column))).alias(
            column
        )

    return (
        totals_df.groupBy("user_id")
        .agg(
            sum_daily_totals("sessions"),
            F.count("event_date").alias("days_active"),
            F.count("mantra_name").alias("mantras"),
            sum_daily_totals("total_count"),
            most_frequent("mantra_name", "sessions").alias("favourite_mantra"),
            F.max("event_date").alias("last_activity_date"),
        )
        .withColumn("days_idle", F.date_diff(as_of_date, "last_activity_date"))
        .withColumn("lapsed", F.col("days_idle") >= LAPSED_AFTER_DAYS)
    )


def time_practised(sessions: DataFrame) -> DataFrame:
    """Compute each user's logged minutes, and net minutes after merging overlapping sessions."""
    start = F.col("recitation_timestamp")
    intervals_df = sessions.filter(
        F.col("user_id").isNotNull() & (F.col("duration_minutes") > 0)
    ).select(
        "user_id",
        start.alias("start"),
        (start + F.make_dt_interval(mins="duration_minutes")).alias("end"),
        F.lit(1).alias("sessions"),
        F.col("duration_minutes").alias("logged_minutes"),
    )
    # Every interval lasts at least a minute, so intervals starting in the same minute overlap.
    merged_df = merge_spans(
        intervals_df,
        "user_id",
        "start",
        "end",
        gap=timedelta(0),
        slot=timedelta(minutes=1),
    )
    net_seconds = F.sum(F.col("end") - F.col("start")).cast("decimal(20, 6)")
    return merged_df.groupBy("user_id").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("logged_minutes").alias("logged_minutes"),
        F.count("*").alias("blocks"),
        (net_seconds.cast("double") / 60).alias("net_minutes"),
    )
