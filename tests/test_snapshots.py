"""Tests for publishing snapshots and comparing table versions."""

import pytest

from practice_marts.intervals import DateInterval
from practice_marts.models import DAILY
from practice_marts.plans.build import build_daily
from practice_marts.plans.snapshots import (
    diff_daily_snapshots,
    totals_by_version,
)
from practice_marts.sources.warehouse import RAW
from tests.support import (
    FIRST_RUN_TIME,
    SECOND_RUN_TIME,
    at,
    day,
    frame,
    lookup,
    make_daily_sessions,
    collect_row_counts,
    session,
)

THREE_DAYS = DateInterval(day("2024-01-01"), day("2024-01-03"))


def test_snapshot_diff_includes_removed_rows(spark, warehouse):
    build_daily(
        warehouse, frame(spark, make_daily_sessions(1, 2, 5)), None, FIRST_RUN_TIME
    )
    warehouse.table(DAILY.table).tag(1)
    build_daily(
        warehouse,
        frame(spark, make_daily_sessions(2, 2, 3)),
        THREE_DAYS,
        SECOND_RUN_TIME,
    )
    warehouse.table(DAILY.table).tag(2)
    changes_df = diff_daily_snapshots(warehouse.table(DAILY.table)).filter(
        "snapshot_id = 2"
    )
    assert lookup(changes_df, "event_date", "change_type") == dict(
        zip(THREE_DAYS, ["removed", "changed", "added"], strict=True)
    )


def test_totals_by_version_reflect_duplicate_load(spark, warehouse):
    raw_table = warehouse.table(RAW)
    for _ in range(2):
        raw_table.append(frame(spark, make_daily_sessions(1)))
    assert sorted(collect_row_counts(totals_by_version(raw_table))) == [
        (1, day("2024-01-01"), 1, 1, 10),
        (2, day("2024-01-01"), 2, 1, 20),
    ]
