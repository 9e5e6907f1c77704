"""The daily mart: one row per user, mantra and date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.functions.times import is_within_dates
from practice_marts.intervals import Days
from practice_marts.models.cleansed import event_date
from practice_marts.models.declaration import Model
from practice_marts.schemas import DATE, DOUBLE, LONG, TEXT, TIME, layout
from practice_marts.sources.folds import Fold
from practice_marts.sources.warehouse import TableSpec

_GRAIN = ("user_id", "mantra_name", "event_date")


def merge_day_totals(partial_totals: DataFrame, *by: str) -> DataFrame:
    """Merge partial daily totals, grouping by the grain and the ``by`` columns."""
    sum_columns = (
        "recitation_count",
        "total_count",
        "total_duration_minutes",
        "timed_recitations",
    )
    metadata_columns = {"processed_at"} & set(partial_totals.columns)
    totals = partial_totals.groupBy(*by, *_GRAIN).agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        F.min("first_recitation_timestamp").alias("first_recitation_timestamp"),
        F.max("last_recitation_timestamp").alias("last_recitation_timestamp"),
        *(F.max(name).alias(name) for name in metadata_columns),
    )
    return _with_avg_duration(totals)


DAILY = Model(
    name="daily",
    table=TableSpec(
        "marts.daily",
        layout(
            user_id=TEXT,
            mantra_name=TEXT,
            event_date=DATE,
            recitation_count=LONG,
            total_count=LONG,
            total_duration_minutes=LONG,
            avg_duration_minutes=DOUBLE,
            first_recitation_timestamp=TIME,
            last_recitation_timestamp=TIME,
            processed_at=TIME,
            timed_recitations=LONG,
        ),
        time_column="event_date",
        # Store the average's denominator so new sessions can be merged without reading old ones.
        internal=("timed_recitations",),
        fold=Fold.by(merge_day_totals, *_GRAIN),
    ),
    grain=_GRAIN,
    not_null=_GRAIN,
)


def roll_up_days(
    sessions: DataFrame, processed_at: datetime, days: Days = None
) -> DataFrame:
    """Aggregate the cleansed sessions within ``days`` into daily mart rows.

    Null users and mantras form their own groups. Sums and averages ignore nulls.
    """
    totals = aggregate_daily_totals(
        sessions.filter(is_within_dates("recitation_timestamp", days))
    )
    return DAILY.stamp(totals, processed_at)


def session_aggregates() -> list[Column]:
    """Return aggregate expressions for the number of sessions, total count and total duration."""
    return [
        F.count("*").alias("recitation_count"),
        F.sum("count").alias("total_count"),
        F.sum("duration_minutes").alias("total_duration_minutes"),
    ]


def aggregate_daily_totals(sessions: DataFrame, *by: str) -> DataFrame:
    """Compute daily metrics from cleansed sessions, grouped by the grain and the ``by`` columns."""
    totals = sessions.groupBy(*by, "user_id", "mantra_name", event_date()).agg(
        *session_aggregates(),
        F.count("duration_minutes").alias("timed_recitations"),
        F.min("recitation_timestamp").alias("first_recitation_timestamp"),
        F.max("recitation_timestamp").alias("last_recitation_timestamp"),
    )
    return _with_avg_duration(totals)


def _with_avg_duration(totals: DataFrame) -> DataFrame:
    avg_duration = F.try_divide("total_duration_minutes", "timed_recitations")
    return totals.withColumn("avg_duration_minutes", avg_duration)
