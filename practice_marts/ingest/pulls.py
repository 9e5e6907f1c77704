"""Exactly-once ingestion of nightly pulls from the application's API."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import SparkSession

from practice_marts.schemas import EXTRACTS
from practice_marts.sources.files import HadoopFileSystem
from practice_marts.sources.table import Load
from practice_marts.sources.warehouse import TableSpec, Warehouse

PULLED_SESSIONS = TableSpec("raw.pulled_sessions", EXTRACTS, "extracted_at")

_PULL_FOLDER_PATTERN = re.compile(r"(?:\w+=)?(\d{4}-\d{2}-\d{2})")


def find_pulls(spark: SparkSession, landing_dir: str) -> dict[date, str]:
    """Map dates to the folders in ``landing_dir`` named ``YYYY-MM-DD`` or ``NAME=YYYY-MM-DD``."""
    matches = map(
        _PULL_FOLDER_PATTERN.fullmatch, HadoopFileSystem(spark).names(landing_dir)
    )
    return {
        date.fromisoformat(match[1]): f"{landing_dir}/{match[0]}"
        for match in matches
        if match
    }


def load_pulls(warehouse: Warehouse, pulls: Mapping[date, str]) -> list[date]:
    """Append the complete JSON Lines folders that are not yet loaded and return their dates.

    Rows and their load records are committed atomically, so an interrupted load is safe to
    retry. A line that doesn't match the declared schema fails the whole load.
    """
    table = warehouse.table(PULLED_SESSIONS)
    new_dates = sorted(day for day in pulls if not table.holds(_make_load_record(day)))
    if new_dates:
        df = warehouse.spark.read.json(
            [pulls[day] for day in new_dates],
            EXTRACTS,
            mode="FAILFAST",
            recursiveFileLookup=True,
        )
        table.append(df, [_make_load_record(day) for day in new_dates])
    return new_dates


def _make_load_record(day: date) -> Load:
    return Load(f"pull {day}")
