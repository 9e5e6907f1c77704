"""Stage rows in a new table directory that is invisible to readers until committed."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from practice_marts.schemas import require_schema
from practice_marts.sources.days import (
    PARTITION_COLUMN,
    parse_partition_date,
    partition_by_day,
)
from practice_marts.sources.files import HadoopFileSystem
from practice_marts.sources.manifest import Manifest

# Subdirectory of the table path that holds the data files owned by the table.
DATA_FOLDER = "data"


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but is not yet visible to readers."""

    folders: tuple[str, ...]
    rows: int

    @property
    def days(self) -> set[date | None]:
        """The partition dates that contain rows."""
        return {parse_partition_date(folder) for folder in self.folders}


@dataclass(frozen=True)
class StagingArea:
    """Stages writes for the table at ``table_path``, using the layout in its ``manifest``.

    ``admit`` is an optional filter that drops rows that must not be written to the table.
    """

    spark: SparkSession
    table_path: str
    manifest: Manifest
    admit: Callable[[DataFrame], DataFrame] | None = None

    def write(self, rows: DataFrame, arranged: bool = False) -> StagedWrite:
        """Stage ``rows``, repartitioning by date unless the caller already did (``arranged``)."""
        folder, (count,) = self._save(rows, [F.count("*")], arranged=arranged)
        return self._describe(folder, count)

    def write_parts(
        self, rows: DataFrame, part_column: str, num_parts: int
    ) -> list[StagedWrite]:
        """Stage several commits in one job. ``part_column`` holds the zero-based commit index."""
        count_exprs = [
            F.count_if(F.col(part_column) == index) for index in range(num_parts)
        ]
        folder, row_counts = self._save(rows, count_exprs, by=[part_column])
        return [
            self._describe(f"{folder}/{part_column}={index}", count)
            for index, count in enumerate(row_counts)
        ]

    def _save(
        self,
        rows: DataFrame,
        count_exprs: list[Column],
        by: Sequence[str] = (),
        arranged: bool = False,
    ) -> tuple[str, list[int]]:
        manifest = self.manifest
        fs = HadoopFileSystem(self.spark)
        require_schema(rows.drop(*by), manifest.schema)
        rows = (self.admit(rows) if self.admit else rows).select(
            *manifest.schema.names, *by
        )
        folder = f"{DATA_FOLDER}/{uuid.uuid4().hex}"
        location = f"{self.table_path}/{folder}"
        fs.note_own(location)

        observation = Observation()
        metric = F.array(*count_exprs).alias("counts")
        if manifest.buckets:
            bucketed_df = manifest.buckets.deal(rows).observe(observation, metric)
            manifest.buckets.write(bucketed_df, location, manifest.file_format)
        else:
            partitioned_df = partition_by_day(
                rows, manifest.time_column, arranged
            ).observe(observation, metric)
            partition_columns = (
                [*by, PARTITION_COLUMN] if manifest.time_column else list(by)
            )
            partitioned_df.write.save(
                location, manifest.file_format, partitionBy=partition_columns
            )
        return folder, list(observation.get["counts"])

    def _describe(self, folder: str, count: int) -> StagedWrite:
        fs = HadoopFileSystem(self.spark)
        folders = [folder] if count else []
        if self.manifest.time_column:
            names = fs.names(f"{self.table_path}/{folder}")
            folders = [
                f"{folder}/{name}"
                for name in names
                if name.startswith(PARTITION_COLUMN)
            ]
        for staged_folder in folders:
            fs.note_own(f"{self.table_path}/{staged_folder}")
        return StagedWrite(tuple(folders), count)
