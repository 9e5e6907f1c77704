"""Tests for data quality checks, validation, freshness and quarantine."""

import pytest

from practice_marts.models import CLEANSED, DAILY
from practice_marts.monitoring.freshness import check_freshness
from practice_marts.plans.build import build_days
from practice_marts.quality import checks
from practice_marts.quality.quarantine import (
    ACCEPTED,
    QUARANTINED,
    quarantine_invalid_rows,
)
from practice_marts.quality.reconciliation import reconcile_layer_counts
from practice_marts.quality.validation import (
    CHECK_RESULTS,
    FailedChecksError,
    audit_tables,
    validate_tables,
)
from practice_marts.schemas import SESSIONS
from tests.support import (
    FIRST_RUN_TIME,
    at,
    day,
    frame,
    lookup,
    make_daily_sessions,
    collect_row_counts,
    session,
    values,
)


def evaluate_checks(df, *checks_to_run):
    return {
        (check.name, check.column): (observed, check.passes(observed))
        for check, observed in checks.measure(df, checks_to_run).items()
    }


def test_uniqueness_check_counts_distinct_non_null_duplicates(spark):
    df = frame(spark, [session("a")] * 3 + [session("b")] + [session(None)] * 2)
    assert evaluate_checks(df, checks.no_repeats("id"), checks.has_grain(["id"])) == {
        ("unique_values", "id"): (1, False),
        ("grain", "*"): (2, False),
    }


def test_non_negative_check_allows_zero_and_null(spark):
    df = frame(spark, [session(count=0, duration_minutes=-1), session(count=None)])
    assert evaluate_checks(
        df, *map(checks.no_negatives, ["count", "duration_minutes"])
    ) == {
        ("negative_values", "count"): (0, True),
        ("negative_values", "duration_minutes"): (1, False),
    }


def test_missing_column_fails_only_its_own_checks(spark):
    df = frame(spark, [session()]).drop("id")
    checks_to_run = [
        checks.has_column("id"),
        checks.no_repeats("id"),
        checks.row_count(at_least=1),
    ]
    assert evaluate_checks(df, *checks_to_run) == {
        ("missing_column", "id"): (1, False),
        ("unique_values", "id"): (None, False),
        ("row_count", "*"): (1, True),
    }


def test_only_cleansed_table_must_be_non_empty(warehouse):
    for model in (CLEANSED, DAILY):
        warehouse.table(model.table)
    assert validate_tables(warehouse, FIRST_RUN_TIME).failures == [
        "cleansed: row_count(*) observed 0"
    ]


def test_validation_reads_stored_tables_and_persists_report(spark, warehouse):
    build_days(
        warehouse, frame(spark, [session(user_id=None)] * 2), None, FIRST_RUN_TIME
    )
    warehouse.table(DAILY.table).drop_columns("recitation_count")
    with pytest.raises(FailedChecksError) as exc_info:
        validate_tables(warehouse, FIRST_RUN_TIME, enforce=True)

    for name in (
        "null_values(user_id)",
        "duplicate_ids(id)",
        "missing_column(recitation_count)",
    ):
        assert name in str(exc_info.value)
    report_df = warehouse.read(CHECK_RESULTS)
    assert values(report_df, "checked_at") == [FIRST_RUN_TIME] * 13
    assert lookup(report_df, "table_name", "table_columns")["cleansed"] == ", ".join(
        SESSIONS.names
    )
    assert warehouse.table(CLEANSED.table).version == 1


def test_only_full_table_audit_detects_duplicate_ids_across_dates(spark, warehouse):
    duplicates = [session("a", "2024-01-01 06:00"), session("a", "2024-01-02 06:00")]
    warehouse.table(CLEANSED.table).append(frame(spark, duplicates))
    assert audit_tables(
        warehouse, FIRST_RUN_TIME, [CLEANSED], {day("2024-01-02")}
    ).passed
    full_audit = audit_tables(warehouse, FIRST_RUN_TIME, [CLEANSED])
    assert full_audit.failures == ["cleansed: unique_values(id) observed 1"]


def test_data_is_stale_at_exactly_24_hours_and_fresh_if_future_dated(spark):
    raw_df = frame(spark, [session(start="2024-03-09 02:30"), session(created_at=None)])
    check_times = map(
        at, ["2024-03-09 01:00", "2024-03-10 02:29:59.999999", "2024-03-10 02:30"]
    )
    before_write, below_threshold, at_threshold = check_freshness(raw_df, *check_times)
    assert (before_write.status, before_write.hours_since_last) == ("fresh", -1.5)
    assert below_threshold.status == "fresh"
    assert str(at_threshold) == (
        "stale at 2024-03-10T02:30:00 with 2 records, "
        "the latest from 2024-03-09T02:30:00, 24.00 hours before"
    )


@pytest.mark.parametrize(
    "rows, status", [([], "empty"), ([session(created_at=None)], "unknown")]
)
def test_freshness_handles_missing_write_timestamps(spark, rows, status):
    (result,) = check_freshness(frame(spark, rows), FIRST_RUN_TIME)
    assert (result.status, result.hours_since_last) == (status, None)


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, warehouse):
    latest = session("a", count=2, updated_at=at("2024-02-01"))
    incomplete = session(
        "a", user_id=None, mantra_name=None, updated_at=at("2024-03-01")
    )
    raw_df = frame(
        spark, [session("a"), latest, latest, incomplete, session(None, None)]
    )
    quarantine_invalid_rows(warehouse, raw_df, FIRST_RUN_TIME)

    accepted_df = warehouse.read(ACCEPTED.table)
    quarantined_df = warehouse.read(QUARANTINED)
    assert values(accepted_df, "count") == [2]
    assert values(quarantined_df, "reason") == [
        *["duplicate_id"] * 2,
        "null_id",
        "null_user_id",
    ]
    assert collect_row_counts(accepted_df) + collect_row_counts(
        quarantined_df.drop("reason")
    ) == collect_row_counts(raw_df)


def test_reconciliation_flags_dates_with_rows_missing_from_marts(spark, warehouse):
    raw_df = frame(
        spark, [*make_daily_sessions(1, 2), session(None), session("undated", None)]
    )
    build_days(warehouse, raw_df, {day("2024-01-01")}, FIRST_RUN_TIME)
    counts_df = reconcile_layer_counts(
        raw_df, warehouse.read(CLEANSED.table), warehouse.read(DAILY.table)
    )
    assert lookup(counts_df, "event_date", "balanced") == {
        None: True,
        day("2024-01-01"): True,
        day("2024-01-02"): False,
    }
