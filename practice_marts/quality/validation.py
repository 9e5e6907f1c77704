"""Run audits and validations on stored tables and persist the results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from practice_marts.intervals import Days
from practice_marts.models import CLEANSED, DAILY, MODELS, Model
from practice_marts.quality import checks
from practice_marts.quality.checks import Check
from practice_marts.quality.tallies import count_by_changes
from practice_marts.schemas import BOOLEAN, LONG, TEXT, TIME, layout
from practice_marts.session import run_concurrently, create_small_dataframe
from practice_marts.sources.catalog import Target, read_or_empty
from practice_marts.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

CHECK_RESULTS = TableSpec(
    "reports.checks",
    layout(
        checked_at=TIME,
        stage=TEXT,
        table_name=TEXT,
        table_columns=TEXT,
        check_name=TEXT,
        column_name=TEXT,
        observed=LONG,
        passed=BOOLEAN,
    ),
)

_VALIDATIONS = {
    CLEANSED.name: (
        checks.row_count(at_least=1),
        checks.has_column("id"),
        *map(checks.no_nulls, CLEANSED.not_null),
        checks.no_repeats("id", name="duplicate_ids"),
    ),
    # An empty daily table is allowed: the cleansed table's check already reports the root cause.
    DAILY.name: (
        checks.row_count(),
        *map(checks.has_column, (*DAILY.grain, "recitation_count")),
        checks.no_negatives("recitation_count"),
    ),
}

# Returns the checks to run on a model's table.
Suite = Callable[[Model], Sequence[Check]]
# A table's column names and the observed value of each check.
Findings = tuple[Sequence[str], Mapping[Check, int | None]]


class FailedChecksError(RuntimeError):
    """Raised when checks fail and enforcement is enabled."""


@dataclass(frozen=True)
class CheckResult:
    """A row in the check results table."""

    checked_at: datetime
    stage: str
    table_name: str
    table_columns: str
    check_name: str
    column_name: str
    observed: int | None
    passed: bool

    def __str__(self) -> str:
        return f"{self.table_name}: {self.check_name}({self.column_name}) observed {self.observed}"


@dataclass(frozen=True)
class CheckReport:
    """The results of one check run, as a DataFrame and as driver-side records."""

    frame: DataFrame
    results: tuple[CheckResult, ...]

    @property
    def failures(self) -> list[str]:
        """One message per failed check."""
        return [str(result) for result in self.results if not result.passed]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failures

    def enforce(self) -> None:
        """Raise a single error listing all failed checks, if any."""
        if self.failures:
            raise FailedChecksError("failed checks:\n  " + "\n  ".join(self.failures))


def declared_audits(model: Model) -> list[Check]:
    """Return the model's not-null and uniqueness audits, which run on every build."""
    audits = [
        *(checks.no_nulls(column, name="not_null") for column in model.not_null),
        *map(checks.no_repeats, model.unique),
    ]
    return [replace(audit, stage="audit") for audit in audits]


def declared_grain(model: Model) -> list[Check]:
    """Return an audit that checks that the model's grain uniquely identifies its rows.

    The audit shuffles the whole table, and builds skip it: the marts are unique on their grain
    by construction, and the cleansed table's grain is implied by its unique id audit.
    """
    return [replace(checks.has_grain(model.grain), stage="audit")]


def validations(model: Model) -> Sequence[Check]:
    """Return the checks for the guarantees that consumers of the model's table rely on."""
    return _VALIDATIONS.get(model.name, ())


def audit_tables(
    warehouse: Target,
    checked_at: datetime,
    models: Iterable[Model] = MODELS,
    days: Days = None,
    *,
    with_grain: bool = False,
) -> CheckReport:
    """Run each model's declared audits on its stored table."""
    suites = [declared_audits, declared_grain] if with_grain else [declared_audits]
    return check_tables(warehouse, checked_at, models, suites, days)


def validate_tables(
    warehouse: Target, checked_at: datetime, enforce: bool = False
) -> CheckReport:
    """Validate the stored cleansed and daily tables without rebuilding them."""
    report = check_tables(warehouse, checked_at, (CLEANSED, DAILY), [validations])
    if enforce:
        report.enforce()
    return report


def check_tables(
    warehouse: Target,
    checked_at: datetime,
    models: Iterable[Model],
    suites: Sequence[Suite],
    days: Days = None,
) -> CheckReport:
    """Run ``suites`` on the models' stored tables, log failures and persist all results.

    Raises if a table doesn't exist. ``days`` limits the scan of date-partitioned tables, so an
    id whose duplicate falls outside those dates is not detected.
    """
    dfs_by_model = {
        model: warehouse.read(model.table, days if model.table.time_column else None)
        for model in models
    }

    def compute_metrics(model: Model) -> Findings:
        return dfs_by_model[model].columns, checks.measure(
            dfs_by_model[model], _wanted(model, suites)
        )

    return run_checks(warehouse, checked_at, dfs_by_model, compute_metrics)


def check_after_run(
    warehouse: Target, checked_at: datetime, suites: Sequence[Suite]
) -> CheckReport:
    """Check all three tables incrementally, scanning only changed partitions where possible.

    Results match a full ``check_tables`` run, but a table not yet built is treated as empty.
    """

    def compute_metrics(model: Model) -> Findings:
        spec, count_fn = model.table, None
        if (
            isinstance(warehouse, Warehouse)
            and spec.time_column
            and warehouse.has(spec.name)
        ):
            count_fn = partial(count_by_changes, warehouse, spec.name)
            df = warehouse.read(spec, days=())
        else:
            df = read_or_empty(warehouse, spec)
        return df.columns, checks.measure(df, _wanted(model, suites), count_fn)

    return run_checks(warehouse, checked_at, MODELS, compute_metrics)


def run_checks(
    warehouse: Target,
    checked_at: datetime,
    models: Iterable[Model],
    compute_metrics: Callable[[Model], Findings],
) -> CheckReport:
    """Evaluate each model's check metrics, log failures and persist all results."""

    def check_table(model: Model) -> list[CheckResult]:
        columns, metrics = compute_metrics(model)
        return [
            CheckResult(
                checked_at=checked_at,
                stage=check.stage,
                table_name=model.name,
                table_columns=", ".join(columns),
                check_name=check.name,
                column_name=check.column,
                observed=observed,
                passed=check.passes(observed),
            )
            for check, observed in metrics.items()
        ]

    table_results = run_concurrently(
        warehouse.spark, (partial(check_table, model) for model in models)
    )
    results = tuple(chain.from_iterable(table_results))
    results_df = create_small_dataframe(
        warehouse.spark, map(vars, results), CHECK_RESULTS.schema
    )
    warehouse.table(CHECK_RESULTS).append(results_df.coalesce(1))
    report = CheckReport(results_df, results)
    for failure in report.failures:
        log.warning("check failed on %s", failure)
    return report


def _wanted(model: Model, suites: Sequence[Suite]) -> list[Check]:
    return [check for suite in suites for check in suite(model)]
