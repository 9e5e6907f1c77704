"""Helpers for partitioning tables by date."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from practice_marts.functions.times import safe_to_date

# Derived from the table's time column and hidden from readers.
PARTITION_COLUMN = "stored_day"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_by_day(
    df: DataFrame, time_column: str | None, pre_partitioned: bool = False
) -> DataFrame:
    """Prepare ``df`` for a write partitioned by the date of ``time_column``, if given.

    Rows are shuffled by date to avoid every task writing a file for every date. The rebalance
    hint lets Spark split a skewed date across tasks. Set ``pre_partitioned`` to skip the shuffle
    when the rows already come from a date-partitioned table.
    """
    if time_column is None:
        return df
    with_date_df = df.withColumn(PARTITION_COLUMN, safe_to_date(time_column))
    return (
        with_date_df
        if pre_partitioned
        else with_date_df.hint("rebalance", PARTITION_COLUMN)
    )


def parse_partition_date(folder: str) -> date | None:
    """Return a folder's partition date, or None for the null partition or unpartitioned tables."""
    _, separator, value = folder.rpartition(f"/{PARTITION_COLUMN}=")
    return date.fromisoformat(value) if separator and value != _NULL_PARTITION else None


def group_folders_by_day(folders: Iterable[str]) -> dict[date | None, list[str]]:
    folders_by_day = defaultdict(list)
    for folder in folders:
        folders_by_day[parse_partition_date(folder)].append(folder)
    return folders_by_day
