"""Tests for erasing users from all tables, including table history and future loads."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from practice_marts.models import MODELS
from practice_marts.plans.build import build_models
from practice_marts.plans.erasure import (
    ErasureResult,
    find_dormant_users,
    erase_users,
)
from practice_marts.schemas import ERASURE_REQUESTS
from practice_marts.sources.warehouse import RAW, Warehouse
from tests.support import (
    FIRST_RUN_TIME,
    at,
    day,
    frame,
    make_daily_sessions,
    collect_row_counts,
    session,
    values,
)

RETAINED_SESSIONS = [*make_daily_sessions(1, 2), session("anonymous", user_id=None)]
SESSIONS_TO_ERASE = [session("b1", user_id="bob")] * 5 + [
    session("b2", None, user_id="bob")
]


def populate_warehouse(warehouse, sessions):
    raw_table = warehouse.table(RAW)
    raw_table.append(frame(warehouse.spark, sessions))
    build_models(warehouse, raw_table, None, FIRST_RUN_TIME)
    return warehouse


def read_all_tables(warehouse):
    return [
        collect_row_counts(warehouse.read(table))
        for table in (RAW, *(model.table for model in MODELS))
    ]


@pytest.mark.usefixtures("either_plan")
def test_tables_after_erasure_match_warehouse_built_without_user(
    spark, warehouse, tmp_path
):
    populate_warehouse(warehouse, RETAINED_SESSIONS + SESSIONS_TO_ERASE)
    untouched_files = warehouse.read(RAW, {day("2024-01-02")}).inputFiles()
    assert erase_users(warehouse, frame(spark, SESSIONS_TO_ERASE)) == [
        ErasureResult("cleansed.sessions", 5, 1),
        ErasureResult("marts.daily", 1, 1),
        ErasureResult("marts.summary", 1, None),
        ErasureResult("raw.sessions", 6, 2),
    ]
    expected_warehouse = populate_warehouse(
        Warehouse(spark, str(tmp_path / "never")), RETAINED_SESSIONS
    )
    assert read_all_tables(warehouse) == read_all_tables(expected_warehouse)
    assert warehouse.read(RAW, {day("2024-01-02")}).inputFiles() == untouched_files


def test_users_with_recent_edits_or_null_timestamps_are_not_dormant(spark):
    sessions = [
        session(user_id="gone"),
        session(user_id="editing", updated_at=at("2024-02-01 00:00")),
        session(start=None, user_id="timeless"),
        session(user_id=None),
    ]
    assert values(
        find_dormant_users(frame(spark, sessions), day("2024-02-01")), "user_id"
    ) == ["gone"]


def read_user_ids_from_files(warehouse) -> set:
    files = map(pq.ParquetFile, Path(warehouse.root).rglob("part-*"))
    return {row.get("user_id") for file in files for row in file.read().to_pylist()} - {
        None
    }


def test_leftover_files_from_earlier_runs_are_reported_until_deleted(
    spark, warehouse, as_later_run
):
    warehouse.table(RAW).append(frame(spark, RETAINED_SESSIONS + SESSIONS_TO_ERASE))
    as_later_run()
    for _ in range(2):
        (result,) = erase_users(warehouse, frame(spark, SESSIONS_TO_ERASE))
        assert len(result.folders_left) == 2 and "bob" in read_user_ids_from_files(
            warehouse
        )
    for folder in result.folders_left:
        assert Path(folder).is_relative_to(warehouse.root)
        shutil.rmtree(folder)
    assert erase_users(warehouse, frame(spark, SESSIONS_TO_ERASE)) == [
        ErasureResult(RAW.name, 0, 0)
    ]
    assert read_user_ids_from_files(warehouse) == {"ann"}
