"""Declarative data quality checks, evaluated on every row of a table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_marts.session import run_concurrently

WHOLE_TABLE = "*"
DUPLICATE_CONDITION = "occurrences > 1"

# Takes keys and conditions, and returns the same counts as ``count_matches`` for a given table.
CountFunction = Callable[[tuple[str, ...], Sequence[str]], Sequence[int]]


@dataclass(frozen=True)
class Check:
    """A check that passes if the number of rows matching the SQL ``condition`` is within bounds.

    With ``keys`` it counts key combinations instead of rows, and the condition can reference their
    number of ``occurrences``. If a column that the check names is missing, the count is
    ``if_absent``, where None means the check cannot be evaluated and fails. ``stage`` identifies
    the pipeline stage that the check belongs to.
    """

    name: str
    column: str
    condition: str
    keys: tuple[str, ...] = ()
    at_least: int = 0
    at_most: int | None = 0
    if_absent: int | None = None
    stage: str = "validation"

    def passes(self, observed: int | None) -> bool:
        """Return whether the observed count is within bounds."""
        if observed is None:
            return False
        return observed >= self.at_least and (
            self.at_most is None or observed <= self.at_most
        )


def row_count(at_least: int = 0) -> Check:
    """Check that the table has ``at_least`` rows or more."""
    return Check("row_count", WHOLE_TABLE, "true", at_least=at_least, at_most=None)


def has_column(column: str) -> Check:
    """Check that the column exists."""
    return Check("missing_column", column, "false", if_absent=1)


def no_nulls(column: str, name: str = "null_values") -> Check:
    """Check that the column contains no nulls."""
    return Check(name, column, f"`{column}` IS NULL")


def no_negatives(column: str) -> Check:
    """Check that the column contains no negative values."""
    return Check("negative_values", column, f"`{column}` < 0")


def no_repeats(column: str, name: str = "unique_values") -> Check:
    """Check that the column's non-null values are unique. Counts duplicated values, not rows."""
    return Check(
        name,
        column,
        f"{DUPLICATE_CONDITION} AND `{column}` IS NOT NULL",
        keys=(column,),
    )


def has_grain(columns: Sequence[str]) -> Check:
    """Check that the columns form a unique key, treating nulls as equal."""
    return Check("grain", WHOLE_TABLE, DUPLICATE_CONDITION, keys=tuple(columns))


def count_matches(
    rows: DataFrame, keys: tuple[str, ...], conditions: Sequence[str]
) -> Sequence[int]:
    """Count the ``rows``, or the combinations of ``keys`` if given, that match each condition."""
    df = rows.groupBy(*keys).agg(F.count("*").alias("occurrences")) if keys else rows
    return df.selectExpr(
        *(f"count_if({condition})" for condition in conditions)
    ).first()


def measure(
    rows: DataFrame, checks: Sequence[Check], count_fn: CountFunction | None = None
) -> dict[Check, int | None]:
    """Return each check's observed count, using ``count_fn`` if given or else scanning ``rows``.

    All row-level checks share one pass, and checks on the same keys share one shuffle.
    """
    count_fn = count_fn or partial(count_matches, rows)
    checks_by_keys = defaultdict(list)
    for check in checks:
        if {check.column, *check.keys} <= {WHOLE_TABLE, *rows.columns}:
            checks_by_keys[check.keys].append(check)

    def evaluate(keys: tuple[str, ...]) -> dict[Check, int]:
        counts = count_fn(keys, [check.condition for check in checks_by_keys[keys]])
        return dict(zip(checks_by_keys[keys], counts, strict=True))

    observed = {check: check.if_absent for check in checks}
    for counts in run_concurrently(
        rows.sparkSession, (partial(evaluate, keys) for keys in checks_by_keys)
    ):
        observed |= counts
    return observed
