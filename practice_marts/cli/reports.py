"""Reports that the ``report`` command computes from warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from practice_marts.analytics import clients, engagement, mantras, progress
from practice_marts.ingest.pulls import PULLED_SESSIONS
from practice_marts.intervals import DateInterval
from practice_marts.learning import (
    durations,
    forecast,
    lapse,
    outliers,
    segments,
    suggestions,
)
from practice_marts.matching import double_submits, names
from practice_marts.models import CLEANSED, DAILY
from practice_marts.monitoring import drift, freshness, schedule, volume
from practice_marts.plans import edits
from practice_marts.quality import faults, profile
from practice_marts.sources.warehouse import RAW, TableSpec


class Report(NamedTuple):
    """A report's source table and the transformation applied to it."""

    table: TableSpec
    compute: Callable[[DataFrame], DataFrame]


def get_reports(run_time: datetime) -> dict[str, Report]:
    """Return all reports by name.

    Reporting periods end the day before ``run_time``; predictions start on the run date.
    """
    today = run_time.date()
    yesterday = today - timedelta(days=1)
    two_weeks = DateInterval.starting(today, 14)
    sessions, daily = CLEANSED.table, DAILY.table
    return {
        "profile": Report(RAW, profile.profile_columns),
        "faults": Report(RAW, faults.faults_by_day),
        "volume": Report(RAW, volume.volume_alerts),
        "silences": Report(RAW, partial(freshness.longest_silences, count=20)),
        "drift": Report(RAW, drift.weekly_value_drift),
        "edits": Report(RAW, edits.version_history),
        "spellings": Report(RAW, names.preferred_spellings),
        "typos": Report(RAW, names.typo_clusters),
        "clients": Report(
            PULLED_SESSIONS, partial(freshness.freshness_per_client, as_of=run_time)
        ),
        "app-versions": Report(PULLED_SESSIONS, clients.weekly_version_usage),
        "repeated-ids": Report(sessions, faults.repeated_ids),
        "double-submits": Report(sessions, double_submits.session_clusters),
        "lookback": Report(sessions, schedule.lookback_needed),
        "users": Report(sessions, partial(progress.overview, report_date=yesterday)),
        "practice-time": Report(sessions, progress.time_practised),
        "durations": Report(sessions, mantras.duration_quantiles),
        "periods": Report(daily, mantras.totals_by_period),
        "leaderboard": Report(daily, partial(mantras.leaderboard, places=10)),
        "active-users": Report(daily, engagement.active_user_counts),
        "retention": Report(daily, engagement.weekly_retention),
        "growth": Report(
            daily, partial(engagement.weekly_turnover, report_date=yesterday)
        ),
        "streaks": Report(daily, partial(progress.streaks, report_date=yesterday)),
        "running-totals": Report(daily, progress.totals_to_date),
        "lapses": Report(sessions, partial(lapse.lapse_risks, cutoff=today)),
        "segments": Report(sessions, segments.segment_by_habit),
        "suggestions": Report(sessions, partial(suggestions.suggest_mantras, count=5)),
        "forecast": Report(
            sessions, partial(forecast.sessions_to_come, horizon=two_weeks)
        ),
        "missing-durations": Report(sessions, durations.estimate_missing_durations),
        "unusual-sessions": Report(sessions, outliers.unusual_sessions),
        "distortion": Report(sessions, outliers.distortion_by_mantra),
    }
