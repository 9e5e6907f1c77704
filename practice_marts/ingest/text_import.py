"""Type casting for all-string bulk imports, with every invalid value reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.functions.casts import read_date_or_time, read_integer
from practice_marts.ingest.numbering import append_with_load_number, feed_table_spec
from practice_marts.schemas import (
    INT,
    SESSIONS,
    SESSIONS_AS_TEXT,
    TEXT,
    TIME,
    extend_schema,
)
from practice_marts.session import run_concurrently
from practice_marts.sources.table import Load
from practice_marts.sources.warehouse import TableSpec, Warehouse

IMPORTED_SESSIONS = feed_table_spec(
    "raw.imported_sessions", SESSIONS, "recitation_timestamp"
)
QUARANTINED_IMPORTS = TableSpec(
    "quarantine.imported_text", extend_schema(SESSIONS_AS_TEXT, bad_columns=TEXT)
)

_PARSERS_BY_TYPE = {INT: read_integer, TIME: read_date_or_time}


class BadValuesError(ValueError):
    """Raised when a strict import contains a value that can't be cast to its column's type."""


def cast_text(text_df: DataFrame) -> DataFrame:
    """Cast to the session schema. Failed casts become null and are listed in ``bad_columns``."""
    cast_exprs = _typed_columns()
    return text_df.select(
        *(cast_exprs.get(name, F.col(name)).alias(name) for name in SESSIONS.names),
        _bad_columns(),
    )


def import_text(
    warehouse: Warehouse, text_df: DataFrame, name: str, strict: bool = False
) -> None:
    """Cast and store the valid rows of import ``name``, and quarantine invalid rows unchanged.

    Re-importing under the same name is a no-op. A ``strict`` import fails on any invalid value
    before writing anything.
    """
    invalid_df = text_df.select(*SESSIONS.names, _bad_columns()).filter(
        F.col("bad_columns") != ""
    )
    if strict:
        # Safe to collect: at most one row per combination of non-string columns.
        error_counts = (
            invalid_df.groupBy("bad_columns").count().orderBy("bad_columns").collect()
        )
        if error_counts:
            details = "; ".join(
                f"{count} rows in {columns}" for columns, count in error_counts
            )
            raise BadValuesError(f"the import {name} has bad values: {details}")
    valid_df = cast_text(text_df).filter(F.col("bad_columns") == "").drop("bad_columns")
    loads = [Load(f"import {name}")]
    run_concurrently(
        warehouse.spark,
        [
            lambda: append_with_load_number(
                warehouse.table(IMPORTED_SESSIONS), valid_df, loads
            ),
            lambda: warehouse.table(QUARANTINED_IMPORTS).append(invalid_df, loads),
        ],
    )


def read_imported_rows(warehouse: Warehouse) -> DataFrame:
    """Return all imported rows, including quarantined rows with values cast where possible."""
    valid_df = warehouse.read(IMPORTED_SESSIONS).withColumn("bad_columns", F.lit(""))
    return valid_df.unionByName(cast_text(warehouse.read(QUARANTINED_IMPORTS)))


def _typed_columns() -> dict[str, Column]:
    return {
        field.name: _PARSERS_BY_TYPE[field.dataType](F.trim(field.name))
        for field in SESSIONS
        if field.dataType != TEXT
    }


def _bad_columns() -> Column:
    names = (
        F.when(F.col(name).isNotNull() & value.isNull(), name)
        for name, value in _typed_columns().items()
    )
    return F.concat_ws(",", *names).alias("bad_columns")
