"""Check a table incrementally, recomputing results for the dates changed since the last check.

Row-level check counts are stored per date, and duplicate keys are stored in a separate table. Both
record the source table version they reflect, so no change is missed, regardless of which job made
it. The results always match those of a full table scan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from practice_marts.functions.times import safe_to_date, date_literal
from practice_marts.operators.lookups import KeyFilter
from practice_marts.quality.checks import DUPLICATE_CONDITION, count_matches
from practice_marts.schemas import DATE, INT, LONG, TEXT, extend_schema, layout
from practice_marts.session import create_small_dataframe
from practice_marts.sources.table import Load, Table
from practice_marts.sources.warehouse import TableSpec, Warehouse

_TALLIES_SCHEMA = layout(condition=TEXT, day=DATE, observed=LONG)


def count_by_changes(
    warehouse: Warehouse, name: str, keys: tuple[str, ...], conditions: Sequence[str]
) -> Sequence[int]:
    """Compute ``count_matches`` incrementally for the date-partitioned table ``name``."""
    table = warehouse.open(name)
    prefix = f"reports.{name.replace('.', '_')}"
    if not keys:
        counts_table = warehouse.table(TableSpec(f"{prefix}_tallies", _TALLIES_SCHEMA))
        return _count_rows(table, counts_table, conditions)
    if not all(condition.startswith(DUPLICATE_CONDITION) for condition in conditions):
        return count_matches(table.read(), keys, conditions)

    key_fields = StructType([table.manifest.schema[key] for key in keys])
    schema = extend_schema(key_fields, occurrences=LONG, first_day=INT, last_day=INT)
    duplicates_table = warehouse.table(
        TableSpec(f"{prefix}_repeated_{'_'.join(keys)}", schema)
    )
    _update_duplicate_keys(table, duplicates_table, keys)
    return count_matches(duplicates_table.read(), (), conditions)


def _count_rows(
    table: Table, counts_table: Table, conditions: Sequence[str]
) -> list[int]:
    changed_days = table.days_changed_since(
        min(counts_table.last_load(cond) or 0 for cond in conditions)
    )
    # Safe to collect: at most one row per condition and calendar date.
    counts = {
        (row.condition, row.day): row.observed for row in counts_table.read().collect()
    }
    if changed_days:
        by_day = table.read(changed_days).groupBy(
            safe_to_date(table.manifest.time_column)
        )
        daily_counts = by_day.agg(
            F.array(*(F.count_if(F.expr(cond)) for cond in conditions))
        ).collect()
        counts |= {
            (condition, day): 0 for condition in conditions for day in changed_days
        }
        for day, observed in daily_counts:
            counts |= {
                (condition, day): count
                for condition, count in zip(conditions, observed)
            }
        records = (
            dict(zip(_TALLIES_SCHEMA.names, (*key, counts[key])))
            for key in counts
            if counts[key]
        )
        loads = [Load(condition, table.version) for condition in conditions]
        counts_table.overwrite(
            create_small_dataframe(table.spark, records, _TALLIES_SCHEMA).coalesce(1),
            loads,
        )

    totals: Counter[str] = Counter()
    for (condition, _), count in counts.items():
        totals[condition] += count
    return [totals[condition] for condition in conditions]


def _update_duplicate_keys(
    table: Table, duplicates_table: Table, keys: tuple[str, ...]
) -> None:
    """Recount the keys that are or may have been in a changed partition, shuffling only those."""
    changed_days = table.days_changed_since(duplicates_table.last_load("counted") or 0)
    if not changed_days:
        return
    if changed_days >= table.days:
        duplicates = _find_duplicate_keys(
            table.read(), keys, table.manifest.time_column
        )
    else:
        stored_df = duplicates_table.read()
        stale_keys = stored_df.filter(_spans_any_day(changed_days)).select(*keys)
        key_filter = KeyFilter.of(
            table.read(changed_days).select(*keys).union(stale_keys), *keys
        )
        recounted_df = _find_duplicate_keys(
            key_filter.passing(table.read()), keys, table.manifest.time_column
        )
        duplicates = key_filter.failing(stored_df).unionByName(recounted_df)
    duplicates_table.overwrite(duplicates, [Load("counted", table.version)])


def _find_duplicate_keys(
    df: DataFrame, keys: tuple[str, ...], time_column: str
) -> DataFrame:
    day_ordinal = F.zeroifnull(
        F.date_diff(safe_to_date(time_column), date_literal(date.min)) + 1
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("occurrences"),
            F.min(day_ordinal).alias("first_day"),
            F.max(day_ordinal).alias("last_day"),
        )
        .filter(DUPLICATE_CONDITION)
    )


def _spans_any_day(days: Collection[date | None]) -> Column:
    day_ordinals = F.lit([day.toordinal() if day else 0 for day in days])
    return F.exists(
        day_ordinals, lambda day: day.between(F.col("first_day"), F.col("last_day"))
    )
