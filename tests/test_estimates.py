"""Tests that sketch- and sample-based estimates stay within error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from practice_marts.analytics.queries import (
    approx_active_users,
    approx_duration_quantiles,
)
from practice_marts.quality.queries import approx_heavy_keys, sampled_validation


@pytest.fixture(scope="module", params=["large sample", "border cases"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large sample" else awkward_dir


@pytest.fixture(scope="module")
def log(data_dir):
    return pq.read_table(f"{data_dir}/practice_log.parquet").to_pylist()


@pytest.fixture(scope="module")
def sessions(log):
    return [row for row in log if None not in (row["id"], row["recitation_timestamp"])]


def test_approx_distinct_users_within_error_bounds(spark, data_dir, sessions):
    users_by_group = defaultdict(list)
    for row in sessions:
        if None not in (row["user_id"], row["mantra_name"]):
            date = row["recitation_timestamp"].date()
            week_start = date - timedelta(days=date.weekday())
            for period in [
                ("week", week_start),
                ("month", date.replace(day=1)),
                ("all", None),
            ]:
                users_by_group[*period, row["mantra_name"]].append(row["user_id"])

    estimates = {row[:3]: row for row in approx_active_users(spark, data_dir).collect()}
    assert estimates.keys() == users_by_group.keys()
    for key, users in users_by_group.items():
        assert estimates[key].sessions == len(users)
        assert estimates[key].approx_users == pytest.approx(len(set(users)), rel=0.05)


def test_approx_duration_quantiles_within_error_bounds(spark, data_dir, sessions):
    durations = defaultdict(list)
    for row in sessions:
        if row["duration_minutes"] is not None:
            durations[row["mantra_name"]].append(row["duration_minutes"])

    estimates = approx_duration_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(durations)
    for name, count, *quantiles in estimates:
        sorted_values = sorted(durations[name])
        assert count == len(sorted_values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_heavy_hitters_within_error_bounds(spark, data_dir, log):
    columns = ("id", "user_id", "mantra_name")
    exact_counts = Counter(
        (name, row[name]) for row in log for name in columns if row[name] is not None
    )
    estimates = {
        row[:2]: row.approx_rows for row in approx_heavy_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * len(log)
    } <= estimates.keys()
    for key, count in estimates.items():
        assert exact_counts[key] >= 0.001 * len(log)
        assert abs(count - exact_counts[key]) <= 0.001 * len(log)


def test_sampled_failure_rates_within_error_bounds(spark, data_dir, sessions):
    failure_counts = {
        f"null_{name}": sum(row[name] is None for row in sessions)
        for name in ("user_id", "mantra_name", "count", "duration_minutes")
    }
    failure_counts["negative_count"] = sum((row["count"] or 0) < 0 for row in sessions)

    estimates = sampled_validation(spark, data_dir).collect()
    assert [row.check_name for row in estimates] == list(failure_counts)
    for name, sample_size, failures, failure_rate in estimates:
        expected = sample_size * failure_counts[name] / len(sessions)
        assert (
            abs(sample_size - len(sessions) / 10) <= 1.5 * math.sqrt(len(sessions)) + 1
        )
        assert abs(failures - expected) <= 5 * math.sqrt(expected) + 3
        assert failure_rate == failures / sample_size
