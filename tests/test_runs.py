"""Tests for nightly runs, catch-up runs, backfills, and audited publication."""

import random
from functools import partial

import pytest

from practice_marts.intervals import DateInterval
from practice_marts.models import CLEANSED, DAILY, MODELS, SUMMARY, roll_up_days
from practice_marts.plans.backfill import BACKFILL_PROGRESS, backfill
from practice_marts.plans.build import build_daily, build_models
from practice_marts.plans.deliveries import restate_days
from practice_marts.plans.nightly import (
    RUNS,
    RunOptions,
    run_catch_up,
    run_nightly,
    run_transformations,
)
from practice_marts.plans.publication import QUARANTINED_DAYS, publish_passing_days
from practice_marts.quality.validation import (
    FailedChecksError,
    check_tables,
    declared_audits,
    validations,
)
from practice_marts.session import run_concurrently
from practice_marts.sources.compaction import compact
from practice_marts.sources.warehouse import RAW, Warehouse
from tests.support import (
    FIRST_RUN_TIME,
    SECOND_RUN_TIME,
    SimulatedJobFailure,
    at,
    day,
    frame,
    lookup,
    make_daily_sessions,
    collect_row_counts,
    session,
    shuffled_rows,
    values,
    written_frames,
)

THREE_DAYS = DateInterval(day("2024-01-01"), day("2024-01-03"))


def read_model_tables(warehouse):
    return [collect_row_counts(warehouse.read(model.table)) for model in MODELS]


def get_build_times(warehouse):
    build_times = lookup(warehouse.read(DAILY.table), "event_date", "processed_at")
    return {str(date): time for date, time in build_times.items()}


def test_valid_run_passes_and_is_recorded(spark, warehouse):
    raw_df = frame(spark, make_daily_sessions(1, 2, 5))
    report = run_nightly(
        raw_df, warehouse, THREE_DAYS, FIRST_RUN_TIME, RunOptions(enforce=True)
    )
    assert report.rows_written == {"cleansed": 2, "daily": 2, "summary": 1}
    assert {row.stage for row in report.checks.results} == {"audit", "validation"}
    (record,) = warehouse.read(RUNS).collect()
    assert (record.raw_status, record.build_status, record.passed) == (
        "fresh",
        "ran",
        True,
    )
    assert record.days == "2024-01-01 to 2024-01-03"


def test_incremental_builds_are_idempotent_and_match_single_build(
    spark, warehouse, tmp_path
):
    raw_df = frame(
        spark,
        [
            *make_daily_sessions(1, 1, 3, 4),
            session("x", "2024-01-02 23:59", user_id=None),
        ],
    )
    build_models(warehouse, raw_df, THREE_DAYS, FIRST_RUN_TIME)
    incremental_warehouse = Warehouse(spark, str(tmp_path / "piecemeal"))
    for date in [*THREE_DAYS, THREE_DAYS.start]:
        build_models(
            incremental_warehouse, raw_df, DateInterval(date, date), FIRST_RUN_TIME
        )
    assert read_model_tables(incremental_warehouse) == read_model_tables(warehouse)


def test_orc_tables_match_default_format(spark, warehouse, tmp_path):
    orc_warehouse = Warehouse(spark, str(tmp_path / "orc"), "orc")
    sessions = [
        *make_daily_sessions(1, 3, 4),
        session("x", "2024-01-03 23:59:59.999999"),
    ]
    for target_warehouse in (warehouse, orc_warehouse):
        raw_table = target_warehouse.table(RAW)
        raw_table.append(frame(spark, sessions))
        assert (
            build_models(target_warehouse, raw_table, THREE_DAYS, FIRST_RUN_TIME)[
                "cleansed"
            ]
            == 3
        )
    assert read_model_tables(orc_warehouse) == read_model_tables(warehouse)


def test_day_deleted_from_source_is_removed_from_all_models(spark, warehouse):
    build_models(
        warehouse, frame(spark, make_daily_sessions(1, 2, 5)), None, FIRST_RUN_TIME
    )
    build_models(
        warehouse, frame(spark, make_daily_sessions(1)), THREE_DAYS, SECOND_RUN_TIME
    )
    assert values(warehouse.read(CLEANSED.table), "id") == ["s1", "s5"]
    assert get_build_times(warehouse) == {
        "2024-01-01": SECOND_RUN_TIME,
        "2024-01-05": FIRST_RUN_TIME,
    }
    assert values(warehouse.read(SUMMARY.table), "days_active") == [2]


def test_empty_source_skips_build_and_records_reason(spark, warehouse):
    report = run_nightly(frame(spark, []), warehouse, None, FIRST_RUN_TIME)
    assert (report.build_status, report.rows_written) == ("skipped", {})
    assert warehouse.table_names() == ["reports.checks", "reports.runs"]
    assert values(warehouse.read(RUNS), "skip_reason") == ["the raw table is empty"]


@pytest.mark.parametrize(
    "written, status", [(at("2020-01-01"), "stale"), (None, "unknown")]
)
def test_stale_or_unknown_freshness_does_not_block_build(
    spark, warehouse, written, status
):
    raw_df = frame(spark, [session(created_at=written)])
    report = run_transformations(raw_df, warehouse, None, FIRST_RUN_TIME)
    assert (report.freshness.status, report.build_status) == (status, "ran")
    assert warehouse.read(SUMMARY.table).count() == 1


def test_enforced_run_writes_report_before_raising_all_failures(spark, warehouse):
    raw_df = frame(
        spark, [session("a", user_id=None), session("a", "2024-01-02 06:00")]
    )
    with pytest.raises(FailedChecksError) as exc_info:
        run_nightly(raw_df, warehouse, None, FIRST_RUN_TIME, RunOptions(enforce=True))
    for check_name in (
        "cleansed: unique_values(id)",
        "daily: not_null(user_id)",
        "summary: not_null",
    ):
        assert check_name in str(exc_info.value)
    assert values(warehouse.read(RUNS), "passed") == [False]
    assert warehouse.read(SUMMARY.table).count() == 2


def test_catch_up_rebuilds_only_days_with_new_rows(spark, warehouse):
    raw_table = warehouse.table(RAW)
    raw_table.append(frame(spark, make_daily_sessions(1, 2, 3)))
    # These rows arrive after the first run's table handle is opened, so the second run reads them.
    warehouse.table(RAW).append(
        frame(spark, [session("late"), session("undated", None)])
    )
    assert (
        run_catch_up(raw_table, warehouse, FIRST_RUN_TIME).rows_written["cleansed"] == 3
    )

    assert (
        run_catch_up(warehouse.table(RAW), warehouse, SECOND_RUN_TIME).rows_written[
            "cleansed"
        ]
        == 2
    )
    assert get_build_times(warehouse) == {
        "2024-01-01": SECOND_RUN_TIME,
        "2024-01-02": FIRST_RUN_TIME,
        "2024-01-03": FIRST_RUN_TIME,
    }
    assert values(warehouse.read(SUMMARY.table), "total_recitations") == [4]


def test_compaction_and_undated_rows_do_not_trigger_rebuild(spark, warehouse):
    raw_table = warehouse.table(RAW)
    for _ in range(2):
        raw_table.append(frame(spark, make_daily_sessions(1, 2)))
    run_catch_up(raw_table, warehouse, FIRST_RUN_TIME)
    assert compact(raw_table).rows_rewritten == 4
    raw_table.append(frame(spark, [session("undated", None)]))
    assert run_catch_up(raw_table, warehouse, SECOND_RUN_TIME).build_status == "skipped"
    assert [warehouse.table(model.table).version for model in MODELS] == [1, 1, 1]


def test_builds_during_concurrent_appends_read_atomic_commits_without_data_loss(
    spark, warehouse
):
    warehouse.table(RAW).append(frame(spark, make_daily_sessions(1, 2, 3)))

    def append_batches():
        for _ in range(4):
            warehouse.table(RAW).append(frame(spark, make_daily_sessions(1, 2, 3)))

    def build_and_verify():
        raw_table = warehouse.table(RAW)
        run_catch_up(raw_table, warehouse, FIRST_RUN_TIME)
        assert (
            values(warehouse.read(DAILY.table), "recitation_count")
            == [raw_table.version] * 3
        )

    run_concurrently(
        spark,
        [
            append_batches,
            append_batches,
            lambda: [build_and_verify() for _ in range(2)],
        ],
    )
    build_and_verify()
    assert values(warehouse.read(SUMMARY.table), "total_recitations") == [27]


@pytest.mark.usefixtures("either_plan")
def test_incremental_checks_match_full_table_checks(spark, warehouse):
    rng = random.Random(3)

    def make_random_sessions():
        ids = [f"s{i}" for i in range(25)]
        users = ["ann", None]
        return [
            session(
                rng.choice(ids),
                f"2024-01-0{rng.randint(1, 5)}",
                user_id=rng.choice(users),
            )
            for _ in range(rng.randint(5, 30))
        ]

    for run_index, dates in enumerate([None, [3], [1, 5], [2, 3, 4]]):
        days = dates and {day(f"2024-01-0{date}") for date in dates}
        run_job = run_nightly
        suites = [declared_audits, validations]
        if run_index == 1:
            run_job = run_transformations
            suites = [declared_audits]
            build_models(
                warehouse, frame(spark, []), {day("2024-01-02")}, FIRST_RUN_TIME
            )
        report = run_job(
            frame(spark, make_random_sessions()), warehouse, days, FIRST_RUN_TIME
        )
        assert (
            report.checks.results
            == check_tables(warehouse, FIRST_RUN_TIME, MODELS, suites).results
        )


def test_detects_duplicate_id_across_dates_without_full_shuffle(
    spark, warehouse, monkeypatch
):
    history = [session(f"s{i}") for i in [*range(1000), *range(500, 1000)]]
    run_nightly(frame(spark, history), warehouse, None, FIRST_RUN_TIME)
    duplicate_df = frame(spark, make_daily_sessions(2))
    with written_frames(monkeypatch) as written_dfs:
        report = run_nightly(
            duplicate_df, warehouse, {day("2024-01-02")}, SECOND_RUN_TIME
        )
    assert "cleansed: unique_values(id) observed 501" in report.checks.failures
    assert max(map(shuffled_rows, written_dfs)) < 10


@pytest.mark.parametrize("job", ["restate", "backfill"])
def test_restate_and_backfill_read_only_affected_partitions(
    spark, warehouse, monkeypatch, job
):
    raw_table = warehouse.table(RAW)
    raw_table.append(frame(spark, make_daily_sessions(2, 9)))
    jobs = {
        "restate": partial(
            restate_days, warehouse, raw_table, frame(spark, make_daily_sessions(2))
        ),
        "backfill": partial(backfill, raw_table, warehouse, "new year", THREE_DAYS),
    }
    with written_frames(monkeypatch) as written_dfs:
        jobs[job](FIRST_RUN_TIME)
    input_files = [file for df in written_dfs for file in df.inputFiles()]
    assert input_files and all("2024-01-02" in file for file in input_files)


def test_backfill_resumes_at_first_month_without_checkpoint(spark, warehouse):
    quarter = DateInterval(day("2024-01-01"), day("2024-03-31"))
    sessions = [session(f"s{month}", f"2024-0{month}-10 06:00") for month in (1, 2, 3)]
    withdrawn_session = session("withdrawn", "2024-02-20 06:00")

    def fail_in_february(month):
        if month.start.month == 2:
            raise SimulatedJobFailure

    with pytest.raises(SimulatedJobFailure):
        raw_df = frame(spark, [*sessions, withdrawn_session])
        backfill(raw_df, warehouse, "q1", quarter, FIRST_RUN_TIME, fail_in_february)
    assert warehouse.read(DAILY.table).count() == 3
    assert warehouse.read(BACKFILL_PROGRESS).count() == 1

    corrected_df = frame(spark, sessions)
    assert (
        backfill(corrected_df, warehouse, "q1", quarter, SECOND_RUN_TIME)
        == quarter.months()[1:]
    )
    assert backfill(corrected_df, warehouse, "q1", quarter, SECOND_RUN_TIME) == []
    assert get_build_times(warehouse) == {
        "2024-01-10": FIRST_RUN_TIME,
        "2024-02-10": SECOND_RUN_TIME,
        "2024-03-10": SECOND_RUN_TIME,
    }


def test_entire_failing_day_is_quarantined_until_corrected(spark, warehouse):
    build_daily(warehouse, frame(spark, make_daily_sessions(2)), None, FIRST_RUN_TIME)
    valid_batch = make_daily_sessions(1, 2)
    invalid_batch = [*valid_batch, session("x", "2024-01-02 07:00", user_id=None)]

    publish_passing_days(
        warehouse, roll_up_days(frame(spark, invalid_batch), SECOND_RUN_TIME)
    )
    assert get_build_times(warehouse) == {
        "2024-01-01": SECOND_RUN_TIME,
        "2024-01-02": FIRST_RUN_TIME,
    }
    assert values(warehouse.read(QUARANTINED_DAYS), "user_id") == [None, "ann"]

    publish_passing_days(
        warehouse, roll_up_days(frame(spark, valid_batch), SECOND_RUN_TIME)
    )
    assert get_build_times(warehouse) == {
        "2024-01-01": SECOND_RUN_TIME,
        "2024-01-02": SECOND_RUN_TIME,
    }
    assert warehouse.read(QUARANTINED_DAYS).isEmpty()
