"""Test each exact report on a small input against manually calculated results."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from practice_marts.models import roll_up_days
from practice_marts.quality.reconciliation import summarize_rebuild_changes
from practice_marts.registry import discover_queries
from practice_marts.sources.scan import INPUT_SCHEMAS
from tests.support import (
    FIRST_RUN_TIME,
    SECOND_RUN_TIME,
    at,
    day,
    frame,
    collect_row_counts,
    session,
)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given input tables and checks all output rows."""

    def assert_query_result(query, log, *expected, **other_tables):
        for name, records in (other_tables | {"practice_log": log}).items():
            table = pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[name]))
            pq.write_table(table, tmp_path / f"{name}.parquet")
        assert collect_row_counts(
            discover_queries()[query](spark, str(tmp_path))
        ) == Counter(expected)

    return assert_query_result


def d(month_and_day):
    """Parse an MM-DD string as a date in 2024. Note that 2024-01-01 is a Monday."""
    return day(f"2024-{month_and_day}")


def make_timestamp(moment):
    return at(f"2024-{moment}")


def on(moment, user="ann", **changes):
    return session(start=f"2024-{moment}", user_id=user, **changes)


def make_sessions_for_mantras(*names):
    return [session(mantra_name=name) for name in names]


def make_run_record(run_id, started_at, start_ds, end_ds):
    return {
        "run_id": run_id,
        "started_at": make_timestamp(started_at),
        "start_ds": d(start_ds),
        "end_ds": d(end_ds),
    }


def test_period_rollups(expect):
    log = [on("01-31", duration_minutes=1), on("01-31", None, duration_minutes=3)]
    expect(
        "period_rollups",
        [*log, on("02-01", "bob", count=None, duration_minutes=8)],
        ("day", d("01-31"), "dawn", 2, 1, 20, 4, 2.0),
        ("day", d("02-01"), "dawn", 1, 1, None, 8, 8.0),
        ("week", d("01-29"), "dawn", 3, 2, 20, 12, 4.0),
        ("month", d("01-01"), "dawn", 2, 1, 20, 4, 2.0),
        ("month", d("02-01"), "dawn", 1, 1, None, 8, 8.0),
    )


def test_active_users(expect):
    expect(
        "active_users",
        [
            on("01-01"),
            on("01-01"),
            *(on(date, "bob") for date in ("01-07", "01-08", "01-29")),
        ],
        (d("01-01"), 1, 1, 1, 1, 1.0),
        (d("01-07"), 1, 2, 2, 1, 0.5),
        (d("01-08"), 1, 1, 2, 0, 0.5),
        (d("01-29"), 1, 1, 1, 0, 1.0),
    )


def test_practice_streaks(expect):
    dates = "02-28", "02-29", "02-29 09:00", "03-02", "03-30", "03-31", "04-01"
    expect(
        "practice_streaks",
        [*map(on, dates), on("03-30", "bob")],
        ("ann", "dawn", 3, 2, d("02-28"), 2),
        ("bob", "dawn", 1, 1, d("03-30"), 0),
    )


def test_cohort_retention(expect):
    expect(
        "cohort_retention",
        [on("01-01"), on("01-07", "bob"), on("01-15"), on("01-16"), on("01-08", "cy")],
        (d("01-01"), 0, 2, 2, 1.0),
        (d("01-01"), 2, 2, 1, 0.5),
        (d("01-08"), 0, 1, 1, 1.0),
    )


def test_weekly_growth_reports_null_churn_for_unobserved_week(expect):
    expect(
        "weekly_growth",
        [on("03-11"), on("03-17", "bob"), on("03-18"), on("03-25"), on("03-31", "bob")],
        (d("03-11"), 2, 2, 0, 0, 1),
        (d("03-18"), 1, 0, 1, 0, 0),
        (d("03-25"), 2, 0, 1, 1, None),
    )


def test_top_users_per_mantra(expect):
    tied_sessions = [on("01-01", f"u{i}") for i in range(10)]
    expect(
        "top_users_per_mantra",
        [
            *tied_sessions,
            on("01-01", "z", count=20),
            on("01-02", "z", count=-9),
            on("01-01", count=None),
        ],
        ("dawn", 1, "z", 11, 2),
        *(("dawn", i + 2, f"u{i}", 10, 1) for i in range(9)),
    )


def test_user_overview(expect):
    log = [
        on("03-01", mantra_name="dusk"),
        on("03-17"),
        on("04-01", mantra_name="dusk"),
    ]
    expect(
        "user_overview",
        [*log, on("03-18", "bob", mantra_name=None, count=None)],
        ("ann", 2, 2, 2, 20, "dawn", d("03-17"), 14, True),
        ("bob", 1, 1, 0, None, None, d("03-18"), 13, False),
    )


def test_running_totals(expect):
    expect(
        "running_totals",
        [on("01-01"), on("01-01"), on("01-07", count=-3), on("01-08", count=None)],
        ("ann", "dawn", d("01-01"), 20, 20, 20, 1),
        ("ann", "dawn", d("01-07"), -3, 17, 17, 2),
        ("ann", "dawn", d("01-08"), 0, -3, 17, 3),
    )


def test_net_practice_time(expect):
    start_times = (
        "01-01 23:58",
        "01-01 23:58",
        "01-02 00:03",
        "01-02 00:03:30",
        "01-02 00:09",
    )
    log = [*map(on, start_times), on("01-03", duration_minutes=0)]
    expect("net_practice_time", log, ("ann", 5, 25, 2, 15.5))


def test_client_usage(expect):
    def make_extract(session_id, extracted_at, version, seconds):
        timestamps = {
            "event_timestamp": make_timestamp("01-03"),
            "extracted_at": make_timestamp(extracted_at),
        }
        attributes = {
            "user_id": "ann",
            "app_version": version,
            "duration_seconds": seconds,
        }
        return {"recitation_id": session_id} | timestamps | attributes

    extracts = [
        make_extract("a", "01-04", "1.0", 5),
        make_extract("a", "01-05", None, None),
    ]
    expect(
        "client_usage",
        [],
        (d("01-01"), None, 1, 1, None, 0.25),
        (d("01-01"), "1.0", 3, 1, 180, 0.75),
        api_extracts=extracts
        + [make_extract(session_id, "01-04", "1.0", 60) for session_id in "bbcd"],
    )


def test_freshness_history(expect):
    start_times = "01-01 05:00", "01-01 06:00", "01-02 05:30", "01-02 06:00"
    expect(
        "freshness_history",
        [on("01-01 06:00"), on("01-01 06:00", id=None), on("01-01", created_at=None)],
        (0, make_timestamp(start_times[0]), "empty", 0, None, None),
        (
            1,
            make_timestamp(start_times[1]),
            "fresh",
            2,
            make_timestamp("01-01 06:00"),
            0.0,
        ),
        (
            2,
            make_timestamp(start_times[2]),
            "fresh",
            2,
            make_timestamp("01-01 06:00"),
            23.5,
        ),
        (
            3,
            make_timestamp(start_times[3]),
            "stale",
            2,
            make_timestamp("01-01 06:00"),
            24.0,
        ),
        scheduled_runs=[
            make_run_record(*run, "01-01", "01-01") for run in enumerate(start_times)
        ],
    )


def test_freshness_by_client(expect):
    expect(
        "freshness_by_client",
        [],
        ("phone", None, "stale", 2, 1, make_timestamp("03-31 03:00"), 24.0),
        ("web", "2", "fresh", 1, 0, make_timestamp("04-01 04:30"), -1.5),
        (None, None, "unknown", 1, 0, None, None),
        api_extracts=[
            {
                "device_type": " Phone ",
                "user_id": "ann",
                "created_at": make_timestamp("03-31 03:00"),
            },
            {"device_type": "phone", "user_id": "ann"},
            {
                "device_type": "web",
                "app_version": "2",
                "created_at": make_timestamp("04-01 04:30"),
            },
            {"device_type": " "},
        ],
    )


def test_longest_push_gaps(expect):
    expect(
        "longest_push_gaps",
        list(
            map(
                on,
                [
                    "01-01 00:00",
                    "01-01 00:30",
                    "01-01 00:30",
                    "01-02 00:30",
                    "01-02 01:00",
                ],
            )
        ),
        (1, make_timestamp("01-01 00:30"), make_timestamp("01-02 00:30"), 24.0, True),
        (2, make_timestamp("01-01 00:00"), make_timestamp("01-01 00:30"), 0.5, False),
        (3, make_timestamp("01-02 00:30"), make_timestamp("01-02 01:00"), 0.5, False),
    )


def test_daily_volume_alerts(expect):
    volumes = dict(enumerate([2, 2, 1, 2, 9, 2, 2, 0, 4, 5], 1))
    expect(
        "daily_volume_alerts",
        [
            on(f"01-{date:02}")
            for date, row_count in volumes.items()
            for _ in range(row_count)
        ],
        *((d(f"01-0{date}"), volumes[date], None, "unknown") for date in range(1, 8)),
        (d("01-08"), 0, 2, "low"),
        (d("01-09"), 4, 2, "normal"),
        (d("01-10"), 5, 2, "high"),
    )


def test_missing_intervals(expect):
    expect(
        "missing_intervals",
        list(map(on, ["01-01", "01-02", "01-02", "01-03", "01-04", "01-06"])),
        (d("01-01"), d("01-02"), 2, 3),
        (d("01-04"), d("01-04"), 1, 1),
        (d("01-06"), d("01-06"), 1, 1),
        scheduled_runs=[
            make_run_record(1, "01-01", "01-03", "01-03"),
            make_run_record(2, "01-09", "01-06", "01-01"),
        ],
    )


LATE_ARRIVING_SESSIONS = [
    on("01-01", created_at=make_timestamp("01-03 03:00")),
    on("01-01", created_at=make_timestamp("01-03 03:01")),
    on("01-01", created_at=None),
    on("01-01", None, created_at=None),
    on("01-05"),
]
RUNS = [
    make_run_record(9, "01-02 03:00", "01-01", "01-01"),
    make_run_record(4, "01-03 03:00", "01-01", "01-02"),
]


def test_late_rows_missed(expect):
    expected = (d("01-01"), make_timestamp("01-03 03:00"), 4, 3, 1, 0.75), (
        d("01-05"),
        None,
        1,
        1,
        1,
        1.0,
    )
    expect("late_rows_missed", LATE_ARRIVING_SESSIONS, *expected, scheduled_runs=RUNS)


def test_replay_scheduled_runs(expect):
    expected = "ann", "dawn", d("01-01"), 1, 10, 5, 4, make_timestamp("01-03 03:00")
    expect(
        "replay_scheduled_runs", LATE_ARRIVING_SESSIONS, expected, scheduled_runs=RUNS
    )


def test_lookback_coverage(expect):
    creation_times = (
        "01-01 00:00",
        "01-06 03:00",
        "01-06 03:00:00.000001",
        "01-09 03:00",
    )
    log = [
        on("01-05 23:00", created_at=make_timestamp(created_at))
        for created_at in creation_times
    ]
    expect("lookback_coverage", log, (0, 2, 0.5), (1, 1, 0.75), (3, 1, 1.0))


def test_payload_field_drift(expect):
    payloads = {
        1: '{"count": 1, "Id": {"id": 2}}',
        2: '{"count": "1"}',
        3: '{"count": 2}',
        4: "{",
    }
    expect(
        "payload_field_drift",
        [],
        ("count", "number", 2, make_timestamp("01-01"), make_timestamp("01-03"), True),
        ("count", "string", 1, make_timestamp("01-02"), make_timestamp("01-02"), True),
        ("Id", "object", 1, make_timestamp("01-01"), make_timestamp("01-01"), False),
        push_messages=[
            {
                "message_id": i,
                "received_at": make_timestamp(f"01-0{i}"),
                "payload": payloads[i],
            }
            for i in (1, 1, 2, 3, 4)
        ],
    )


def test_value_drift(expect):
    second_week = [on("01-08", count=15), on("01-08", duration_minutes=300)] * 50
    expect(
        "value_drift",
        [on("01-01")] * 200 + second_week,
        ("count", d("01-08"), 100, 200, 0.0, False),
        ("duration_minutes", d("01-08"), 100, 200, 0.5, True),
        ("start_hour", d("01-08"), 100, 200, 0.0, False),
    )


def test_name_variants(expect):
    expect(
        "name_variants",
        make_sessions_for_mantras(
            "Śanti Om",
            " s\u0301anti\u00a0\tom",
            "śanti om",
            "śanti om",
            "Santi om",
            " ",
            None,
        ),
        ("Śanti Om", "śanti om", "śanti om", 1, 4),
        (" s\u0301anti\u00a0\tom", "śanti om", "śanti om", 1, 4),
        ("śanti om", "śanti om", "śanti om", 2, 4),
        ("Santi om", "santi om", "Santi om", 1, 1),
        (" ", "", " ", 1, 1),
    )


def test_summary_by_preferred_name(expect):
    log = [on("01-01"), on("01-01", mantra_name="DAWN "), on("01-03")]
    totals = 2, 2, 3, 30, 15, 7.5, d("01-01"), d("01-03"), 3
    expect(
        "summary_by_preferred_name",
        log,
        ("ann", "dawn", *totals, make_timestamp("04-01 03:00")),
    )


def test_name_typo_clusters(expect):
    expect(
        "name_typo_clusters",
        make_sessions_for_mantras(
            "lotus", " Lotus", "lotuss", "lotusz", "lotuszz", "lotu", "ltous", " "
        ),
        ("lotus", 2, "lotus", 4),
        ("lotuss", 1, "lotus", 4),
        ("lotusz", 1, "lotus", 4),
        ("lotuszz", 1, "lotus", 4),
        ("lotu", 1, "lotu", 1),
        ("ltous", 1, "ltous", 1),
    )


def test_duplicate_session_clusters(expect):
    id_date_pairs = zip(
        ["c", "b", "b", "a", "d", "d", ""], [1, 1, 2, 2, 3, 3, 3], strict=True
    )
    log = [on(f"01-0{date}", id=session_id) for session_id, date in id_date_pairs]
    expect(
        "duplicate_session_clusters", log, ("a", "a", 3), ("b", "a", 3), ("c", "a", 3)
    )


def test_column_profile(expect):
    expect(
        "column_profile",
        [session(""), session("a", user_id="Ann", count=None), session("😀😀", None)],
        ("id", 3, 0, 3, 1, 1, 2),
        ("user_id", 3, 0, 2, 2, 0, 3),
        ("mantra_name", 3, 0, 1, 3, 0, 4),
        ("count", 3, 1, 1, 2, None, None),
        ("duration_minutes", 3, 0, 1, 3, None, None),
        ("recitation_timestamp", 3, 1, 1, 2, None, None),
        ("notes", 3, 3, 0, 0, 0, None),
        ("created_at", 3, 1, 1, 2, None, None),
        ("updated_at", 3, 1, 1, 2, None, None),
    )


def test_duplicate_ids(expect):
    log = [
        on("01-01"),
        on("01-01"),
        on("01-04"),
        session("once"),
        session("once", None),
    ]
    expect("duplicate_ids", log, ("s1", 3, 2, 2, d("01-01"), d("01-04")))


def test_quality_by_day(expect):
    invalid_session = on("01-01", None, id=None, count=-1, duration_minutes=-1)
    undated_session = session(start=None, mantra_name=None)
    expect(
        "quality_by_day",
        [
            on("01-01", count=0),
            on("01-01", ""),
            invalid_session,
            invalid_session,
            undated_session,
        ],
        (d("01-01"), 4, 2, 2, 0, 2, 2, 1),
        (None, 1, 0, 0, 1, 0, 0, 0),
    )


def test_verify_daily_mart(expect):
    expect(
        "verify_daily_mart",
        [
            on("01-01", id="moved"),
            *[on("01-03", id="copied")] * 2,
            on("01-04", id="sound"),
        ],
        ("ann", "dawn", d("01-01"), "extra", 1, 0, 10, None),
        ("ann", "dawn", d("01-02"), "missing", 0, 1, None, 7),
        ("ann", "dawn", d("01-03"), "different", 2, 1, 20, 10),
        practice_batch=[on("01-02", id="moved", count=7)],
    )


def test_reconcile_extracts(expect):
    updated_at_by_id = {
        "lost": None,
        "behind": make_timestamp("01-02"),
        "ahead": None,
        "even": make_timestamp("01-01"),
    }
    expect(
        "reconcile_extracts",
        [
            on("01-01", id=session_id)
            for session_id in ("behind", "ahead", "even", "even", "unpulled")
        ],
        ("lost", "missing_in_log", 1, 0, None, None),
        (
            "behind",
            "log_behind",
            1,
            1,
            make_timestamp("01-02"),
            make_timestamp("01-01"),
        ),
        ("ahead", "log_ahead", 1, 1, None, make_timestamp("01-01")),
        ("even", "in_step", 1, 2, make_timestamp("01-01"), make_timestamp("01-01")),
        api_extracts=[
            {"recitation_id": session_id, "updated_at": updated_at_by_id[session_id]}
            for session_id in updated_at_by_id
        ],
    )


def test_session_version_history(expect):
    def make_version_row(version, count, valid_from, valid_to):
        start = make_timestamp("01-01")
        return (
            "s1",
            version,
            "ann",
            "dawn",
            count,
            5,
            start,
            None,
            start,
            valid_from,
            valid_to,
            version == 3,
        )

    expect(
        "session_version_history",
        [on("01-01"), on("01-01", count=11)],
        make_version_row(1, 99, None, make_timestamp("01-01")),
        make_version_row(2, 10, make_timestamp("01-01"), make_timestamp("01-01")),
        make_version_row(3, 11, make_timestamp("01-01"), None),
        practice_batch=[on("01-01"), on("01-01", count=99, updated_at=None)],
    )


def test_rebuild_preview_detects_metric_changes_and_ignores_run_time(spark):
    existing_sessions = [on(f"01-0{date} 06:00", None) for date in range(1, 6)]
    existing_sessions += [on("01-06", duration_minutes=minutes) for minutes in (0, 8)]
    updated_sessions = [
        on("01-01 06:00", None),
        on("01-02 06:00", None, duration_minutes=5000),
        on("01-03 07:00", None),
        on("01-04 06:00", None, count=None),
        on("01-05 06:00", "bob", count=12),
        *(on("01-06", duration_minutes=minutes) for minutes in (None, 8)),
    ]
    before_df = roll_up_days(frame(spark, existing_sessions), FIRST_RUN_TIME)
    after_df = roll_up_days(frame(spark, updated_sessions), SECOND_RUN_TIME)
    assert sorted(
        collect_row_counts(summarize_rebuild_changes(before_df, after_df))
    ) == [
        (d("01-02"), 0, 1, 0, 0, 0),
        (d("01-03"), 0, 1, 0, 0, 0),
        (d("01-04"), 0, 1, 0, 0, -10),
        (d("01-05"), 1, 0, 1, 0, 2),
        (d("01-06"), 0, 1, 0, 0, 0),
    ]
