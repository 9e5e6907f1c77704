"""Versioned manifest files that list the data directories in each version of a table."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from practice_marts.sources.buckets import BucketSpec
from practice_marts.sources.files import HadoopFileSystem
from practice_marts.sources.folds import Fold

_COMMIT_FILE = "commit.json"
_MANIFEST_FILE = "manifest.json"


class Commit(NamedTuple):
    """Commit metadata, stored separately so it can be read without loading the full manifest.

    ``written_at`` is the wall-clock time and never decreases between versions. ``committed_at``
    equals it, unless the version was published as a snapshot with its own ID and timestamp.
    """

    version: int = 0
    operation: str = "create"
    rows_written: int = 0
    snapshot_id: int | None = None
    committed_at: datetime = datetime.min
    written_at: datetime = datetime.min

    @property
    def precedence(self) -> tuple:
        """Sort key that orders by commit time, breaking ties between snapshots by ID."""
        return (
            self.committed_at,
            self.snapshot_id is None,
            self.snapshot_id,
            self.version,
        )


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. Version 0 is the newly created, empty table.

    ``changed_in`` maps each date to the last version that added or removed rows for it. Versions
    before ``oldest_version`` have expired.
    """

    schema: StructType
    time_column: str | None
    file_format: str
    fold: Fold | None = None
    buckets: BucketSpec | None = None
    commit: Commit = Commit()
    folders: tuple[str, ...] = ()
    loads: Mapping[str, int] = field(default_factory=dict)
    dropped_columns: tuple[str, ...] = ()
    changed_in: Mapping[date | None, int] = field(default_factory=dict)
    snapshots: tuple[Commit, ...] = ()
    oldest_version: int = 0


class ManifestStore:
    """Reads and writes the manifests of a single table."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._files = HadoopFileSystem(spark)
        self._path = f"{table_path}/versions"

    def exists(self, version: int = 0) -> bool:
        """Return whether a manifest exists for ``version``."""
        return self._files.exists(f"{self._folder(version)}/{_MANIFEST_FILE}")

    def newest(self) -> Manifest:
        """Return the latest manifest. Versions are contiguous, so binary search avoids listing."""
        upper_bound = 1
        while self.exists(upper_bound):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda v: not self.exists(v),
        )
        return self.read(first_missing - 1)

    def read_commit(self, version: int) -> Commit:
        """Read the commit metadata of an existing version."""
        return _parse_commit(self._read_json(version, _COMMIT_FILE)["commit"])

    def read(self, version: int) -> Manifest:
        """Read the manifest of an existing version."""
        record = self._read_json(version, _MANIFEST_FILE)
        merge_spec = record["fold"]
        buckets = record["buckets"]
        changes = record["changed_in"]
        parsed = {
            "schema": StructType.fromJson(record["schema"]),
            "fold": merge_spec and Fold(merge_spec[0], tuple(merge_spec[1])),
            "buckets": buckets and BucketSpec(*buckets),
            "commit": _parse_commit(record["commit"]),
            "folders": tuple(record["folders"]),
            "dropped_columns": tuple(record["dropped_columns"]),
            "changed_in": {day and date.fromisoformat(day): v for day, v in changes},
            "snapshots": tuple(map(_parse_commit, record["snapshots"])),
        }
        return Manifest(**record | parsed)

    def claim(self, manifest: Manifest) -> bool:
        """Try to commit ``manifest``. Return False if its version already exists."""
        schema = manifest.schema.jsonValue()
        changes = list(manifest.changed_in.items())
        records = {
            _COMMIT_FILE: {"writer": uuid.uuid4().hex, "commit": manifest.commit},
            _MANIFEST_FILE: vars(manifest) | {"schema": schema, "changed_in": changes},
        }
        contents = {
            name: json.dumps(record, default=str) for name, record in records.items()
        }
        return self._files.write_once(self._folder(manifest.commit.version), contents)

    def _read_json(self, version: int, filename: str) -> dict:
        return json.loads(self._files.read_text(f"{self._folder(version)}/{filename}"))

    def _folder(self, version: int) -> str:
        return f"{self._path}/{version:010d}"


def _parse_commit(values: list) -> Commit:
    return Commit(*values[:-2], *map(datetime.fromisoformat, values[-2:]))
