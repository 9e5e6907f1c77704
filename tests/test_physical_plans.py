"""Tests that physical plans scale to large tables."""

import re

import pytest

from practice_marts.dataset import QUARTER, QUARTER_RUN_TIME, read_raw_log
from practice_marts.plans.build import build_models
from practice_marts.registry import discover_queries
from practice_marts.sources.warehouse import RAW
from tests.support import frame, make_daily_sessions, written_frames

# Maximum number of shuffles allowed for each report that runs as a single lazy plan.
SHUFFLE_COUNTS = {
    "active_users": 4,
    "cleanse_extract_layout": 0,
    "cohort_retention": 4,
    "duplicate_ids": 1,
    "freshness_history": 4,
    "late_rows_missed": 3,
    "missing_intervals": 3,
    "net_practice_time": 2,
    "practice_streaks": 2,
    "reconcile_extracts": 1,
    "running_totals": 2,
    "user_overview": 2,
    "verify_daily_mart": 3,
}


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def shuffles(explained: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", explained, re.MULTILINE))


def test_build_from_files_pushes_down_date_filters_and_repartitions_by_date(
    spark, warehouse, sample_dir, plan, monkeypatch
):
    with written_frames(monkeypatch) as written_dfs:
        build_models(
            warehouse, read_raw_log(spark, sample_dir), QUARTER, QUARTER_RUN_TIME
        )
    cleansed_plan, daily_plan, summary_plan = map(plan, written_dfs)
    assert list(map(shuffles, (cleansed_plan, daily_plan, summary_plan))) == [1, 2, 1]
    assert "GreaterThanOrEqual(recitation_timestamp,2024-01-01T00:00)" in cleansed_plan
    assert "LessThan(recitation_timestamp,2024-04-01T00:00)" in cleansed_plan
    assert "partial_sum" in daily_plan and "notes" not in daily_plan


def test_nightly_build_from_raw_table_shuffles_only_for_aggregation(
    spark, warehouse, plan, monkeypatch
):
    raw_table = warehouse.table(RAW)
    raw_table.append(frame(spark, make_daily_sessions(1, 2)))
    with written_frames(monkeypatch) as written_dfs:
        build_models(warehouse, raw_table, {QUARTER.start}, QUARTER_RUN_TIME)
    assert [shuffles(plan(df)) for df in written_dfs] == [0, 1, 1]


@pytest.mark.usefixtures("as_if_large")
def test_run_dates_are_not_broadcast_above_threshold(spark, sample_dir, plan):
    plan_text = plan(discover_queries()["late_rows_missed"](spark, sample_dir))
    assert re.search(r"SortMergeJoin\nLeft keys \[\d\]: \[event_date", plan_text)


def test_leaderboard_applies_partial_limit_before_shuffle(spark, sample_dir, plan):
    plan_text = plan(discover_queries()["top_users_per_mantra"](spark, sample_dir))
    assert "row_number(), 10, Partial" in plan_text


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_reports_limit_shuffles_and_avoid_cross_joins_and_python_udfs(
    spark, sample_dir, plan, name
):
    plan_text = plan(discover_queries()[name](spark, sample_dir))
    assert shuffles(plan_text) <= SHUFFLE_COUNTS[name]
    assert not re.search("Cartesian|NestedLoop|Python", plan_text)
