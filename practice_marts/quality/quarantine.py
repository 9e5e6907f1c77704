"""Split raw rows into those that pass the cleansed audits and those to quarantine."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_marts.models import CLEANSED
from practice_marts.operators.ranking import exclude_greatest_per_key, greatest_per_key
from practice_marts.quality.validation import audit_tables
from practice_marts.schemas import (
    SESSIONS,
    TEXT,
    VERSION_ORDER,
    align_to_schema,
    extend_schema,
)
from practice_marts.session import run_concurrently
from practice_marts.sources.warehouse import TableSpec, Warehouse

ACCEPTED = replace(
    CLEANSED,
    name="accepted",
    table=replace(CLEANSED.table, name="cleansed.accepted_sessions"),
)
QUARANTINED = TableSpec("quarantine.sessions", extend_schema(SESSIONS, reason=TEXT))

# If several of these columns are null, the first one determines the quarantine reason.
_REQUIRED_COLUMNS = ("id", "recitation_timestamp", "user_id", "mantra_name")


def split_valid_invalid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest complete version of each session, and all other rows with a ``reason``."""
    reason = F.coalesce(
        *(F.when(F.col(name).isNull(), f"null_{name}") for name in _REQUIRED_COLUMNS)
    )
    incomplete_df = raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    complete_df = raw.dropna(subset=_REQUIRED_COLUMNS)
    duplicates = exclude_greatest_per_key(complete_df, "id", VERSION_ORDER)
    return (
        greatest_per_key(complete_df, "id", VERSION_ORDER),
        incomplete_df.unionByName(
            duplicates.withColumn("reason", F.lit("duplicate_id"))
        ),
    )


def quarantine_invalid_rows(
    warehouse: Warehouse, raw: DataFrame, run_time: datetime
) -> None:
    """Write the accepted and quarantined rows, then raise if the accepted rows fail an audit."""
    valid_df, invalid_df = split_valid_invalid(align_to_schema(raw, SESSIONS))
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table(ACCEPTED.table).overwrite(valid_df),
            lambda: warehouse.table(QUARANTINED).overwrite(invalid_df),
        ],
    )
    audit_tables(warehouse, run_time, [ACCEPTED]).enforce()
