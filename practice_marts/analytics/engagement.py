"""User engagement metrics: active users, cohort retention and churn."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from practice_marts.functions.times import date_literal, period_start

_WINDOW_DAYS = (1, 7, 28)


def active_user_counts(daily: DataFrame) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active users and new users per date with activity.

    On each date, a user is counted only through their most recent visit. This turns sliding-window
    distinct counts into sums, so visits can be pre-aggregated before being exploded across dates.
    """
    max_window_days = max(_WINDOW_DAYS)
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_to_next_visit = F.date_diff(
        F.lead("event_date").over(user_window), "event_date"
    )
    visit_counts_df = (
        daily.select("user_id", "event_date")
        .dropna()
        .distinct()
        .select(
            "event_date",
            F.least(days_to_next_visit, F.lit(max_window_days)).alias(
                "latest_for_days"
            ),
            F.lag("event_date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("event_date", "latest_for_days")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("newcomers"))
    )

    def rolling_sum(days: int, column: str) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col(column)))

    return (
        visit_counts_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("latest_for_days") - 1))
        )
        .groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(
            *(
                rolling_sum(days, "users").alias(f"users_{days}d")
                for days in _WINDOW_DAYS
            ),
            rolling_sum(1, "newcomers").alias("new_users"),
        )
        .filter(F.col("users_1d").isNotNull())
        .withColumn(
            "stickiness", F.col("users_1d") / F.col(f"users_{max_window_days}d")
        )
    )


def weekly_retention(daily: DataFrame) -> DataFrame:
    """Compute retention by week offset, grouping users into cohorts by their first active week."""
    user_weeks_df = daily.select(
        "user_id", period_start("event_date", "week").alias("week")
    )
    week_offset = (
        (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    cohort_activity_df = (
        user_weeks_df.dropna()
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("active_users"))
    )
    # Every cohort member is active in the first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity_df.select(
        "cohort_week", "week_offset", cohort_size.alias("cohort_users"), "active_users"
    ).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def weekly_turnover(daily: DataFrame, report_date: date) -> DataFrame:
    """Count weekly users who are new, retained from the previous week, or returning after a gap.

    ``absent_next_week`` counts those who are inactive in the following week. It is null unless
    that week has ended by ``report_date``, the last observed date.
    """
    is_next_week_complete = F.date_diff(date_literal(report_date), "week_start") >= 13
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    days_since = F.col("days_since")
    days_until = F.col("days_until")
    return (
        daily.select("user_id", period_start("event_date", "week").alias("week_start"))
        .dropna()
        .distinct()
        .select(
            "week_start",
            F.date_diff("week_start", F.lag("week_start").over(user_window)).alias(
                "days_since"
            ),
            F.date_diff(F.lead("week_start").over(user_window), "week_start").alias(
                "days_until"
            ),
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(days_since.isNull()).alias("new_users"),
            F.count_if(days_since == 7).alias("retained_users"),
            F.count_if(days_since > 7).alias("returned_users"),
            F.when(is_next_week_complete, F.count_if(~days_until.eqNullSafe(7))).alias(
                "absent_next_week"
            ),
        )
    )
