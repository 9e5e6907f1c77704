"""Session change tracking: current versions and SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_marts.models import Model
from practice_marts.operators.ranking import number_distinct_rows
from practice_marts.plans.versions import find_newer_versions, versioned_table_spec
from practice_marts.schemas import (
    BOOLEAN,
    INT,
    SESSIONS,
    TEXT,
    TIME,
    VERSION_ORDER,
    extend_schema,
    layout,
)
from practice_marts.sources.compaction import append_and_compact
from practice_marts.sources.warehouse import TableSpec, Warehouse

CURRENT_SESSIONS = Model(
    name="current",
    table=versioned_table_spec(
        "cleansed.current_sessions",
        extend_schema(SESSIONS, last_change=TEXT, changed_by=TEXT),
    ),
    grain=("id",),
    not_null=("id",),
    unique=("id",),
)

SESSION_HISTORY = TableSpec(
    "cleansed.session_history",
    layout(
        id=TEXT,
        version=INT,
        **{field.name: field.dataType for field in SESSIONS if field.name != "id"},
        valid_to=TIME,
        is_current=BOOLEAN,
    ),
)


def upsert_sessions(warehouse: Warehouse, delivery: DataFrame, name: str) -> int:
    """Upsert the delivery ``name`` into the current sessions table in a single commit.

    Only a strictly newer version replaces a stored one, so the upsert is idempotent. Writes only
    the inserted and updated sessions, and returns their count.
    """
    current_table = warehouse.table(CURRENT_SESSIONS.table)
    change_type = F.when(F.col("displaced").isNull(), "inserted").otherwise("updated")
    audit_cols = change_type.alias("last_change"), F.lit(name).alias("changed_by")
    changes_df = find_newer_versions(current_table, delivery).select(
        *SESSIONS.names, *audit_cols
    )
    return append_and_compact(current_table, changes_df)


def get_merge_outcomes(warehouse: Warehouse, name: str) -> DataFrame:
    """Label current sessions as 'inserted', 'updated' or 'kept' by the last delivery, ``name``."""
    outcome = F.when(F.col("changed_by") == name, F.col("last_change")).otherwise(
        "kept"
    )
    return warehouse.read(CURRENT_SESSIONS.table).select(
        *SESSIONS.names, outcome.alias("outcome")
    )


def version_history(raw: DataFrame) -> DataFrame:
    """Return each session's distinct versions, with a version number and ``valid_to`` timestamp."""
    versions_df = number_distinct_rows(
        raw.filter(F.col("id").isNotNull()), "id", VERSION_ORDER
    )
    return versions_df.withColumns(
        {
            "version": F.col("position").cast(INT),
            "valid_to": F.col("following.updated_at"),
            "is_current": F.col("following").isNull(),
        }
    ).select(*SESSION_HISTORY.schema.names)
