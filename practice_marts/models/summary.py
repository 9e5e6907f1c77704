"""The summary mart: each user's lifetime activity per mantra."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from practice_marts.models.declaration import Model
from practice_marts.operators.lookups import KeyFilter
from practice_marts.schemas import DATE, DOUBLE, LONG, TEXT, TIME, layout
from practice_marts.sources.folds import Fold
from practice_marts.sources.warehouse import TableSpec

_GRAIN = ("user_id", "mantra_name")
_ADDITIVE_MEASURES = (
    "days_active",
    "total_sessions",
    "total_recitations",
    "total_count",
    "total_duration_minutes",
    "timed_days",
)


def merge_lifetime_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge stored totals and their deltas into one row per user and mantra."""
    totals = partial_totals.groupBy(*_GRAIN).agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES),
        F.min("first_activity_date").alias("first_activity_date"),
        F.max("last_activity_date").alias("last_activity_date"),
        F.max("processed_at").alias("processed_at"),
    )
    return _with_avg_duration_and_span(totals)


SUMMARY = Model(
    name="summary",
    table=TableSpec(
        "marts.summary",
        layout(
            user_id=TEXT,
            mantra_name=TEXT,
            days_active=LONG,
            total_sessions=LONG,
            total_recitations=LONG,
            total_count=LONG,
            total_duration_minutes=LONG,
            avg_session_duration=DOUBLE,
            first_activity_date=DATE,
            last_activity_date=DATE,
            days_span=LONG,
            processed_at=TIME,
            timed_days=LONG,
        ),
        # Store the average's denominator so new days can be merged without reading old ones.
        internal=("timed_days",),
        fold=Fold.by(merge_lifetime_totals, *_GRAIN),
    ),
    grain=_GRAIN,
    not_null=_GRAIN,
)


def summarize(daily: DataFrame, processed_at: datetime) -> DataFrame:
    """Aggregate the daily mart by user and mantra.

    In this mart a "session" is a day's practice: ``total_sessions`` counts daily rows and
    ``avg_session_duration`` is the mean of daily totals. ``total_recitations`` counts the
    logged sessions.
    """
    return SUMMARY.stamp(aggregate_lifetime_totals(daily), processed_at)


def aggregate_lifetime_totals(daily: DataFrame, *by: str) -> DataFrame:
    """Compute lifetime metrics from daily rows, grouped by the grain and the ``by`` columns."""
    # Each user-mantra pair has one row per date, each in a different file. Map-side aggregation
    # would not help and no key can be skewed, so one shuffle also covers the distinct count.
    totals = (
        daily.repartition(*SUMMARY.grain)
        .groupBy(*by, *SUMMARY.grain)
        .agg(
            F.count_distinct("event_date").alias("days_active"),
            F.count("*").alias("total_sessions"),
            F.sum("recitation_count").alias("total_recitations"),
            F.sum("total_count").alias("total_count"),
            F.sum("total_duration_minutes").alias("total_duration_minutes"),
            F.count("total_duration_minutes").alias("timed_days"),
            F.min("event_date").alias("first_activity_date"),
            F.max("event_date").alias("last_activity_date"),
        )
    )
    return _with_avg_duration_and_span(totals)


def running_lifetime_totals(daily_deltas: DataFrame, batch_column: str) -> DataFrame:
    """Compute cumulative metrics for each user-mantra pair after every batch that updates it.

    ``daily_deltas`` has one row per batch, pair and date. A date counts as active only in the first
    batch that contains it, and as timed only in the first with a duration, so deltas are additive.
    """
    day_window = Window.partitionBy(*_GRAIN, "event_date").orderBy(batch_column)
    lifetime_window = Window.partitionBy(*_GRAIN).orderBy(batch_column)

    def is_first_non_null(name: str) -> Column:
        return F.col(name).isNotNull() & (F.count(name).over(day_window) == 1)

    first_seen_flags = {
        "days_active": is_first_non_null("event_date"),
        "total_sessions": is_first_non_null("recitation_count"),
        "timed_days": is_first_non_null("total_duration_minutes"),
    }
    # Rows per pair are bounded by dates and batches, so the sums and both windows share a shuffle.
    batch_deltas = (
        daily_deltas.repartition(*_GRAIN)
        .withColumns(first_seen_flags)
        .groupBy(batch_column, *_GRAIN)
        .agg(
            *(F.count_if(name).alias(name) for name in first_seen_flags),
            F.sum("recitation_count").alias("total_recitations"),
            F.sum("total_count").alias("total_count"),
            F.sum("total_duration_minutes").alias("total_duration_minutes"),
            F.min("event_date").alias("first_activity_date"),
            F.max("event_date").alias("last_activity_date"),
        )
    )
    totals = batch_deltas.select(
        batch_column,
        *_GRAIN,
        *(F.sum(name).over(lifetime_window).alias(name) for name in _ADDITIVE_MEASURES),
        F.min("first_activity_date").over(lifetime_window).alias("first_activity_date"),
        F.max("last_activity_date").over(lifetime_window).alias("last_activity_date"),
    )
    return _with_avg_duration_and_span(totals)


def compute_summary_deltas(
    existing_daily: DataFrame, daily_deltas: DataFrame, processed_at: datetime
) -> DataFrame:
    """Compute summary deltas from ``daily_deltas`` and the existing daily rows for their dates.

    Returns one row per user-mantra pair in ``daily_deltas``. Days already recorded for a pair are
    not counted again. A Bloom filter prunes ``existing_daily`` so only possible matches shuffle.
    """
    day_keys = (*_GRAIN, "event_date")
    is_timed = F.col("total_duration_minutes").isNotNull()
    existing_days = (
        KeyFilter.of(daily_deltas, *day_keys)
        .passing(existing_daily)
        .select(*day_keys, is_timed.alias("was_timed"))
    )
    sum_columns = ("recitation_count", "total_count", "total_duration_minutes")
    new_day_count = F.count_if(F.col("was_timed").isNull())
    totals = (
        daily_deltas.unionByName(existing_days, allowMissingColumns=True)
        .repartition(*_GRAIN)
        .groupBy(*day_keys)
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("was_timed").alias("was_timed"),
        )
        .filter(F.col("recitation_count").isNotNull())
        .groupBy(*_GRAIN)
        .agg(
            new_day_count.alias("days_active"),
            new_day_count.alias("total_sessions"),
            F.sum("recitation_count").alias("total_recitations"),
            F.sum("total_count").alias("total_count"),
            F.sum("total_duration_minutes").alias("total_duration_minutes"),
            F.count_if(is_timed & ~F.col("was_timed").eqNullSafe(True)).alias(
                "timed_days"
            ),
            F.min("event_date").alias("first_activity_date"),
            F.max("event_date").alias("last_activity_date"),
        )
    )
    return SUMMARY.stamp(_with_avg_duration_and_span(totals), processed_at)


def _with_avg_duration_and_span(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "avg_session_duration": F.try_divide(
                "total_duration_minutes", "timed_days"
            ),
            "days_span": F.date_diff("last_activity_date", "first_activity_date").cast(
                "long"
            )
            + 1,
        }
    )
