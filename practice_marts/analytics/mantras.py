"""Per-mantra metrics: period rollups, user leaderboards and session duration quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from practice_marts.functions.times import explode_periods
from practice_marts.operators.ranking import top_n_per_key

_QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def totals_by_period(daily: DataFrame) -> DataFrame:
    """Aggregate sessions, users and totals per mantra by day, week and month.

    Users are counted only on their first active date in a period, so no distinct count is needed.
    """
    user_mantra_window = Window.partitionBy("user_id", "mantra_name").orderBy(
        "event_date"
    )
    already_counted = (F.col("previous_date") >= F.col("period_start")).eqNullSafe(True)
    return (
        daily.withColumn("previous_date", F.lag("event_date").over(user_mantra_window))
        .select("*", explode_periods("event_date", ("day", "week", "month")))
        .groupBy("period", "period_start", "mantra_name")
        .agg(
            F.sum("recitation_count").alias("sessions"),
            F.count_if(F.col("user_id").isNotNull() & ~already_counted).alias("users"),
            F.sum("total_count").alias("total_count"),
            F.sum("total_duration_minutes").alias("total_duration_minutes"),
            F.try_divide(
                F.sum("total_duration_minutes"), F.sum("timed_recitations")
            ).alias("avg_duration_minutes"),
        )
    )


def leaderboard(daily: DataFrame, places: int) -> DataFrame:
    """Return the top users per mantra by total repetitions, breaking ties by ascending user id."""
    totals_df = (
        daily.groupBy("mantra_name", "user_id")
        .agg(
            F.sum("total_count").alias("total_count"), F.count("*").alias("days_active")
        )
        .dropna()
    )
    ranked_df = top_n_per_key(
        totals_df, "mantra_name", [F.desc("total_count"), "user_id"], places
    )
    return ranked_df.select(
        "mantra_name", "place", "user_id", "total_count", "days_active"
    )


def duration_quantiles(sessions: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 session duration per mantra using mergeable quantile sketches.

    Each estimate is an observed duration with a relative rank error of at most ``rank_error``.
    """
    quantiles = F.percentile_approx(
        "duration_minutes", list(_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        sessions.filter(F.col("duration_minutes").isNotNull())
        .groupBy("mantra_name")
        .agg(
            F.count("*").alias("sessions"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
