"""Tests for merging incoming batches and updates into existing tables."""

import pytest

from practice_marts.models import DAILY, SUMMARY, roll_up_days, summarize
from practice_marts.plans.build import build_models
from practice_marts.plans.edits import CURRENT_SESSIONS, upsert_sessions
from practice_marts.plans.versions import find_newer_versions
from practice_marts.sources import compaction
from practice_marts.sources.buckets import BUCKETS_SETTING
from tests.support import (
    FIRST_RUN_TIME,
    at,
    day,
    frame,
    collect_row_counts,
    session,
    settings,
    shuffled_rows,
    values,
)

EXISTING_SESSIONS = [
    # These durations sum to zero, so their count can't be recovered from their sum and mean.
    session("a", "2024-01-01 06:00", duration_minutes=5),
    session("b", "2024-01-01 07:00", duration_minutes=-5),
    session("c", "2024-01-02 06:00", duration_minutes=None),
    session("d", "2024-01-02 06:00", user_id=None),
    session("e", "2024-01-02 06:00", user_id="bob"),
]
INCOMING_SESSIONS = [
    session("f", "2024-01-01 05:00", duration_minutes=9),
    session("g", "2024-01-02 08:00", duration_minutes=4),
    session("h", "2024-01-09 06:00", duration_minutes=None),
    session("i", "2024-01-02 09:00", user_id=None),
]
LATER_TIMESTAMP = at("2024-02-01")


@pytest.fixture
def marts(spark, warehouse):
    build_models(warehouse, frame(spark, EXISTING_SESSIONS), None, FIRST_RUN_TIME)
    return warehouse


def assert_marts_match_sessions(warehouse, sessions):
    daily_df = roll_up_days(frame(warehouse.spark, sessions), FIRST_RUN_TIME)
    for model, expected_df in [
        (DAILY, daily_df),
        (SUMMARY, summarize(daily_df, FIRST_RUN_TIME)),
    ]:
        actual_df = warehouse.table(model.table).read()
        assert collect_row_counts(actual_df.drop("processed_at")) == collect_row_counts(
            expected_df.drop("processed_at")
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("merge, table", [(upsert_sessions, CURRENT_SESSIONS.table)])
def test_upsert_does_not_shuffle_existing_rows_even_without_broadcast(
    spark, warehouse, merge, table
):
    existing_rows = [session(f"s{i}", notes="wide " * 20) for i in range(500)]
    with settings(spark, {BUCKETS_SETTING: "3"}):
        merge(warehouse, frame(spark, existing_rows), "history")
    update_df = frame(spark, [session("s7", count=1, updated_at=LATER_TIMESTAMP)])
    assert shuffled_rows(find_newer_versions(warehouse.table(table), update_df)) < 5

    merge(warehouse, update_df, "edit")
    assert warehouse.table(table).manifest.commit.rows_written == 1
    for _ in range(2):
        assert shuffled_rows(warehouse.read(table)) == 0
        assert values(warehouse.read(table), "count") == [1] + [10] * 499
        compaction.compact(warehouse.table(table))
