"""Tests for the cleansed, daily and summary models against hand-computed results."""

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import functions as F

from practice_marts.intervals import DateInterval
from practice_marts.models import cleanse, roll_up_days, summarize
from practice_marts.models.cleansed import Bounds
from practice_marts.schemas import SESSIONS, SchemaMismatchError
from tests.support import (
    FIRST_RUN_TIME,
    at,
    day,
    frame,
    lookup,
    make_daily_sessions,
    session,
    values,
)

TWO_DAYS = DateInterval(day("2024-01-02"), day("2024-01-03"))
BOUNDARY_SESSIONS = [
    session("before", "2024-01-01 23:59:59.999999"),
    session("first midnight", "2024-01-02 00:00"),
    session("last midnight", "2024-01-03 00:00"),
    session("last moment", "2024-01-03 23:59:59.999999"),
    session("after", "2024-01-04 00:00"),
    session("undated", None),
    session(None, "2024-01-02 12:00"),
]


def test_whole_day_bounds_include_entire_end_date(spark):
    cleansed_df = cleanse(frame(spark, BOUNDARY_SESSIONS), TWO_DAYS)
    assert values(cleansed_df, "id") == [
        "first midnight",
        "last midnight",
        "last moment",
    ]


def test_literal_bounds_stop_at_start_of_end_date(spark):
    cleansed_df = cleanse(frame(spark, BOUNDARY_SESSIONS), TWO_DAYS, Bounds.LITERAL)
    assert values(cleansed_df, "id") == ["first midnight", "last midnight"]


def test_cleanse_casts_to_declared_schema(spark):
    raw_df = frame(spark, [session("7", "2024-03-10 02:30")])
    string_df = raw_df.select(
        *(F.col(name).cast("string") for name in raw_df.columns), F.lit(1)
    )
    cleansed_df = cleanse(string_df.withColumn("id", F.col("id").cast("long")))
    assert cleansed_df.schema == SESSIONS
    assert cleansed_df.collect() == raw_df.collect()


def test_cleanse_raises_on_invalid_cast(spark):
    with pytest.raises(NumberFormatException):
        cleanse(frame(spark, [session()]).withColumn("count", F.lit("many"))).collect()


def test_missing_column_error_uses_source_column_names(spark):
    incomplete_df = frame(spark, [session()]).drop("count", "user_id", "notes")
    with pytest.raises(SchemaMismatchError, match="columns: user_id, repetitions$"):
        cleanse(incomplete_df, renames={"repetitions": "count"}, optional=["notes"])


def test_daily_rollup_ignores_nulls_and_avoids_int32_overflow(spark):
    sessions = [
        session("a", "2024-01-01 00:00", count=2**31 - 1, duration_minutes=3),
        session("b", "2024-01-01 12:00", count=2**31 - 1, duration_minutes=None),
        session("c", "2024-01-01 23:59", count=None, duration_minutes=4),
    ]
    (row,) = roll_up_days(frame(spark, sessions), FIRST_RUN_TIME).collect()
    assert row[:7] == ("ann", "dawn", day("2024-01-01"), 3, 2**32 - 2, 7, 3.5)
    assert row[7:10] == (at("2024-01-01 00:00"), at("2024-01-01 23:59"), FIRST_RUN_TIME)


def test_null_keys_are_grouped_and_all_null_sums_are_null(spark):
    sessions = [session(user_id=None, count=None)] * 2 + [session(user_id="", count=-1)]
    daily_df = roll_up_days(frame(spark, sessions), FIRST_RUN_TIME)
    assert lookup(daily_df, "user_id", "total_count") == {None: None, "": -1}


def test_daily_rollup_includes_only_requested_dates(spark):
    daily_df = roll_up_days(
        frame(spark, make_daily_sessions(1, 2, 3, 4)), FIRST_RUN_TIME, TWO_DAYS
    )
    assert values(daily_df, "event_date") == list(TWO_DAYS)


def test_summary_counts_days_as_sessions_and_averages_daily_totals(spark):
    sessions = [
        session("a", "2024-01-01 06:00", duration_minutes=10),
        session("b", "2024-01-01 18:00", duration_minutes=20),
        session("c", "2024-01-02 06:00", duration_minutes=None),
        session("d", "2024-01-10 06:00", duration_minutes=10),
    ]
    (row,) = summarize(
        roll_up_days(frame(spark, sessions), FIRST_RUN_TIME), FIRST_RUN_TIME
    ).collect()
    assert (row.days_active, row.total_sessions, row.total_recitations) == (3, 3, 4)
    assert (row.total_duration_minutes, row.avg_session_duration, row.days_span) == (
        40,
        20.0,
        10,
    )
