"""Model definition: target table, grain and data quality constraints."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from practice_marts.functions.times import time_literal
from practice_marts.sources.warehouse import TableSpec


@dataclass(frozen=True)
class Model:
    """A model's target table, its grain, and the audits it must pass.

    A table with a time column is rebuilt by date; one without is fully overwritten.
    """

    name: str
    table: TableSpec
    grain: tuple[str, ...]
    not_null: tuple[str, ...]
    unique: tuple[str, ...] = ()

    def stamp(self, metrics: DataFrame, processed_at: datetime) -> DataFrame:
        """Add ``processed_at`` to ``metrics`` and select the table's columns in schema order."""
        timestamped = metrics.withColumn("processed_at", time_literal(processed_at))
        return timestamped.select(*self.table.schema.names)
