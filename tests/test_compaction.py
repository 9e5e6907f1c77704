"""Tests for small-file compaction."""

import pytest

from practice_marts.sources.compaction import compact
from practice_marts.sources.warehouse import RAW
from tests.support import day, frame, make_daily_sessions, collect_row_counts


@pytest.fixture
def fragmented(spark, warehouse):
    """Return a table with three files in each of two date partitions and one file in a third."""
    table = warehouse.table(RAW)
    for days in [(1, 2), (1, 2), (1, 2, 3)]:
        table.append(frame(spark, make_daily_sessions(*days)))
    return table


def test_rewrites_only_partitions_with_multiple_small_files(fragmented):
    expected_rows = collect_row_counts(fragmented.read())
    untouched_files = fragmented.read({day("2024-01-03")}).inputFiles()
    assert compact(fragmented) == (7, 3, 6)
    assert collect_row_counts(fragmented.read()) == expected_rows
    assert fragmented.read({day("2024-01-03")}).inputFiles() == untouched_files
    assert compact(fragmented) == (3, 3, 0)


def test_preserves_concurrently_appended_rows(spark, warehouse, fragmented):
    warehouse.table(RAW).append(frame(spark, make_daily_sessions(1)))
    compact(fragmented)
    assert warehouse.read(RAW).count() == 8
