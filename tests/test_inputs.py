"""Tests for input scans, date intervals and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from practice_marts.dataset import read_raw_log
from practice_marts.intervals import DateInterval
from practice_marts.session import CHECKPOINT_SETTING, materialize, new_scratch_path
from practice_marts.sources.queries import scan_row_cap
from practice_marts.sources.scan import read_input
from tests.support import day, collect_row_counts


def test_preview_returns_capped_subset_of_matching_rows(spark, sample_dir):
    preview = collect_row_counts(scan_row_cap(spark, sample_dir))
    assert preview.total() == 1000
    assert preview <= collect_row_counts(
        read_raw_log(spark, sample_dir).filter("id IS NOT NULL")
    )


def test_preview_of_small_table_returns_all_matching_rows(spark, awkward_dir):
    expected_df = read_raw_log(spark, awkward_dir).filter("id IS NOT NULL")
    assert collect_row_counts(scan_row_cap(spark, awkward_dir)) == collect_row_counts(
        expected_df
    )


def test_read_input_returns_all_rows_by_default_and_none_with_zero_limit(
    spark, sample_dir
):
    expected_df = spark.read.parquet(f"{sample_dir}/practice_log.parquet")
    assert collect_row_counts(
        read_input(spark, sample_dir, "practice_log")
    ) == collect_row_counts(expected_df)
    assert read_input(spark, sample_dir, "practice_log", limit=0).isEmpty()


def test_interval_splits_at_month_boundaries():
    months = DateInterval(day("2023-12-31"), day("2024-03-02")).months()
    assert list(map(str, months)) == [
        "2023-12-31 to 2023-12-31",
        "2024-01-01 to 2024-01-31",
        "2024-02-01 to 2024-02-29",
        "2024-03-01 to 2024-03-02",
    ]


def test_reversed_interval_raises():
    with pytest.raises(ValueError, match="ends before it starts"):
        DateInterval(day("2024-01-02"), day("2024-01-01"))


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        new_scratch_path(spark, "probe").rpartition("/")[0].removeprefix("file:")
    )
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(checkpoint_dir in file for file in materialized_df.inputFiles())


def make_mock_cluster_session(**spark_conf):
    return SimpleNamespace(
        conf=spark_conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    mock_spark = make_mock_cluster_session(**{CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(mock_spark, "job").startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(make_mock_cluster_session(), "job")
