"""Isolated environments for testing model changes and promoting them to production.

An environment builds only the models whose logic differs from production, plus their downstream
models. The output is staged in the production tables' folders without being published, so it is
invisible to production readers and promotion takes just one commit per table.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from practice_marts.models import (
    CLEANSED,
    DAILY,
    SUMMARY,
    Model,
    cleanse,
    roll_up_days,
    summarize,
)
from practice_marts.plans.build import Source, read_source
from practice_marts.quality.checks import measure
from practice_marts.quality.validation import (
    CheckReport,
    Findings,
    declared_audits,
    run_checks,
)
from practice_marts.schemas import LONG, TEXT, TIME, layout
from practice_marts.session import create_small_dataframe
from practice_marts.sources.staging import StagedWrite
from practice_marts.sources.table import ConcurrentWriteError, Load
from practice_marts.sources.warehouse import RAW, TableSpec, Warehouse

log = logging.getLogger(__name__)

PRODUCTION = "production"

# Name of the load marker that stores the lineage hash of a table's last promoted build.
_PROMOTED = "promoted build"
_BUILDS_SCHEMA = layout(
    table=TEXT,
    logic=LONG,
    lineage=LONG,
    built_at=TIME,
    based_on=LONG,
    folders=ArrayType(TEXT),
    rows=LONG,
)
_PROMOTIONS = TableSpec("reports.promotions", _BUILDS_SCHEMA)


@dataclass(frozen=True)
class ModelDefinition:
    """A model, its upstream models and the transformation that computes it.

    ``compute`` takes one DataFrame per input (or the raw data if there are no ``inputs``) and the
    run time. It must return the same columns as the model's production table.
    """

    model: Model
    inputs: tuple[Model, ...]
    compute: Callable[..., DataFrame]

    def logic(self, spark: SparkSession) -> int:
        """Hash the model's logical plan to detect any change to its logic."""
        specs = [model.table for model in self.inputs] or [RAW]
        df = self.compute(*(spec.no_rows(spark) for spec in specs), datetime.min)
        plan_json = df._jdf.queryExecution().analyzed().canonicalized().toJSON()
        return _digest(re.sub(r'"jvmId":"[^"]*"', "", plan_json), df.columns)


MODEL_DEFINITIONS = (
    ModelDefinition(CLEANSED, (), lambda raw_df, run_time: cleanse(raw_df)),
    ModelDefinition(DAILY, (CLEANSED,), roll_up_days),
    ModelDefinition(SUMMARY, (DAILY,), summarize),
)


@dataclass(frozen=True)
class Plan:
    """The models whose own logic has ``changed``, and their downstream ``dependent`` models."""

    changed: tuple[str, ...]
    dependent: tuple[str, ...]


@dataclass(frozen=True)
class _Build:
    """Metadata for one build of a model definition, staged against table version ``based_on``.

    ``lineage`` is a hash of the definition's ``logic`` and its inputs' lineage hashes.
    """

    table: str
    logic: int
    lineage: int
    built_at: datetime | None = None
    based_on: int = 0
    folders: Sequence[str] = ()
    rows: int = 0


@dataclass(frozen=True)
class Environment:
    """A named view of the tables in ``warehouse``. All of its state is persisted."""

    warehouse: Warehouse
    name: str = PRODUCTION

    def plan(self, definitions: Sequence[ModelDefinition]) -> Plan:
        """Preview what ``apply`` would rebuild. ``definitions`` must be in topological order."""
        return self._plan(definitions, self._wanted(definitions))

    def apply(
        self, definitions: Sequence[ModelDefinition], source: Source, run_time: datetime
    ) -> CheckReport:
        """Fully refresh and audit the models selected by ``plan``, and return the check report.

        Each table is checkpointed once written, so an interrupted run resumes where it left off.
        """
        desired = self._wanted(definitions)
        plan = self._plan(definitions, desired)
        log.info(
            "%s: changed %s, dependent %s", self.name, plan.changed, plan.dependent
        )
        to_build = [
            defn
            for defn in definitions
            if defn.model.name in plan.changed + plan.dependent
        ]

        builds = [
            build
            for build in self._current_builds()
            if _matches_build(build, desired.get(build.table))
        ]
        self._record(self._pending, builds)
        for definition in to_build:
            spec = definition.model.table
            input_dfs = list(map(self.read, definition.inputs)) or [read_source(source)]
            table = self.warehouse.table(spec)
            staged = table.staging.write(definition.compute(*input_dfs, run_time))
            metadata = vars(staged) | {"built_at": run_time, "based_on": table.version}
            builds.append(replace(desired[spec.name], **metadata))
            self._record(self._pending, builds)

        def audit(model: Model) -> Findings:
            df = self.read(model)
            return df.columns, measure(df, declared_audits(model))

        report = run_checks(
            self.warehouse, run_time, [defn.model for defn in to_build], audit
        )
        if self.name == PRODUCTION:
            self.promote()
        return report

    def promote(self) -> list[str]:
        """Publish this environment's tables to production, and return their names.

        If production has changed since they were built, publishing would overwrite that change, so
        nothing is promoted and ``apply`` must be rerun. An interrupted promotion is safe to retry.
        """
        builds = self._recorded(self._pending)
        if builds != self._current_builds():
            raise ConcurrentWriteError(
                f"production has changed since {self.name} was built"
            )
        for build in builds:
            if not self._is_promoted(build):
                staged = StagedWrite(tuple(build.folders), build.rows)
                loads = [_promotion_load(build)]
                self.warehouse.open(build.table).publish(staged, None, loads)
        promoted = {
            build.table: build for build in [*self._recorded(_PROMOTIONS), *builds]
        }
        self._record(_PROMOTIONS, list(promoted.values()))
        self._record(self._pending, [])
        return [build.table for build in builds]

    def read(self, model: Model) -> DataFrame:
        """Read this environment's build of the model, falling back to production."""
        for build in self._recorded(self._pending):
            if build.table == model.table.name:
                df = self.warehouse.open(build.table).read_folders(build.folders)
                return df.drop(*model.table.internal)
        return self.warehouse.read(model.table)

    def built_at(self, model: Model) -> datetime | None:
        """Return the run time of the model's last full refresh."""
        builds = [*self._recorded(_PROMOTIONS), *self._recorded(self._pending)]
        return {build.table: build.built_at for build in builds}.get(model.table.name)

    @property
    def _pending(self) -> TableSpec:
        return TableSpec(f"environments.{self.name}", _BUILDS_SCHEMA)

    def _wanted(self, definitions: Sequence[ModelDefinition]) -> dict[str, _Build]:
        desired: dict[str, _Build] = {}
        for definition in definitions:
            name = definition.model.table.name
            logic_hash = definition.logic(self.warehouse.spark)
            upstream_hashes = [
                desired[model.table.name].lineage for model in definition.inputs
            ]
            desired[name] = _Build(
                name, logic_hash, _digest(logic_hash, upstream_hashes)
            )
        return desired

    def _plan(
        self, definitions: Sequence[ModelDefinition], desired: dict[str, _Build]
    ) -> Plan:
        reusable_builds = [*self._recorded(_PROMOTIONS), *self._current_builds()]
        logic_hashes = {build.table: build.logic for build in reusable_builds}
        changed, dependent = [], []
        for model in (definition.model for definition in definitions):
            expected = desired[model.table.name]
            if not any(_matches_build(build, expected) for build in reusable_builds):
                (
                    dependent
                    if logic_hashes.get(expected.table) == expected.logic
                    else changed
                ).append(model.name)
        return Plan(tuple(changed), tuple(dependent))

    def _current_builds(self) -> list[_Build]:
        """Return this environment's builds, or none if a production change has made any stale."""

        def is_current(build: _Build) -> bool:
            table = self.warehouse.open(build.table)
            last_changed_version = max(
                table.content_version, table.manifest.oldest_version
            )
            return last_changed_version <= build.based_on or self._is_promoted(build)

        builds = self._recorded(self._pending)
        return builds if all(map(is_current, builds)) else []

    def _is_promoted(self, build: _Build) -> bool:
        return self.warehouse.open(build.table).last_load(_PROMOTED) == build.lineage

    def _recorded(self, spec: TableSpec) -> list[_Build]:
        """Collect the builds stored in ``spec``, which has at most one row per model."""
        rows = (
            self.warehouse.read(spec).collect() if self.warehouse.has(spec.name) else []
        )
        return [_Build(**row.asDict()) for row in rows]

    def _record(self, spec: TableSpec, builds: list[_Build]) -> None:
        table = self.warehouse.table(spec)
        if builds or not table.is_empty:
            table.overwrite(
                create_small_dataframe(
                    table.spark, map(vars, builds), _BUILDS_SCHEMA
                ).coalesce(1)
            )


def _matches_build(build: _Build, expected: _Build | None) -> bool:
    return expected is not None and (build.table, build.lineage) == (
        expected.table,
        expected.lineage,
    )


def _promotion_load(build: _Build) -> Load:
    return Load(_PROMOTED, build.lineage)


def _digest(*parts: object) -> int:
    return int.from_bytes(hashlib.sha256(repr(parts).encode()).digest()[:7])
