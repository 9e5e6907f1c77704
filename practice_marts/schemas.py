"""Input table schemas, and helpers for schema validation and alignment."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
# Devices report wall-clock times, so timestamps have no time zone.
TIME = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame lacks a required column or doesn't match the target schema."""


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns; nulls are caught by audits rather than by the schema."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *layout(**columns)])


SESSIONS = layout(
    id=TEXT,
    user_id=TEXT,
    mantra_name=TEXT,
    count=INT,
    duration_minutes=INT,
    recitation_timestamp=TIME,
    notes=TEXT,
    created_at=TIME,
    updated_at=TIME,
)

# The session columns used to compute the marts.
SESSION_FACTS = StructType(
    [
        SESSIONS[name]
        for name in (
            "user_id",
            "mantra_name",
            "recitation_timestamp",
            "count",
            "duration_minutes",
        )
    ]
)

# Sort order for picking the latest version among rows with the same id. All other columns are
# included as tiebreakers, so the result is deterministic regardless of arrival order.
VERSION_ORDER = (
    "updated_at",
    "created_at",
    "recitation_timestamp",
    "count",
    "duration_minutes",
    "user_id",
    "mantra_name",
    "notes",
)

EXTRACTS = layout(
    recitation_id=TEXT,
    user_id=TEXT,
    mantra_name=TEXT,
    repetitions=INT,
    duration_seconds=INT,
    event_timestamp=TIME,
    created_at=TIME,
    updated_at=TIME,
    device_type=TEXT,
    app_version=TEXT,
    extracted_at=TIME,
)

SESSIONS_AS_TEXT = layout(**dict.fromkeys(SESSIONS.names, TEXT))
MESSAGES = layout(message_id=LONG, received_at=TIME, payload=TEXT)
SCHEDULED_RUNS = layout(
    run_id=LONG, started_at=TIME, start_ds=DATE, end_ds=DATE, cause=TEXT
)
SNAPSHOT_COMMITS = layout(snapshot_id=LONG, committed_at=TIME)
ERASURE_REQUESTS = layout(request_id=LONG, user_id=TEXT, requested_at=TIME)


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise an error listing all required columns missing from ``df``, if any."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise SchemaMismatchError(f"missing required columns: {', '.join(missing)}")


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Raise unless ``df`` has exactly the columns and types of ``schema``, in any order."""
    actual = [field.simpleString() for field in df.schema]
    expected = [field.simpleString() for field in schema]
    mismatches = [f"missing {column}" for column in expected if column not in actual]
    mismatches += [
        f"unexpected {column}" for column in actual if column not in expected
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"the rows don't fit the table: {', '.join(mismatches)}"
        )


def align_to_schema(
    df: DataFrame,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
    optional: Iterable[str] = (),
) -> DataFrame:
    """Rename, cast and reorder the columns of ``df`` to match ``schema``, dropping any extras.

    ``renames`` maps source column names to target names. A missing column is filled with nulls
    if it is ``optional``; otherwise an error is raised that reports its source name.
    """
    source_names = {name: name for name in schema.names}
    source_names |= {target: source for source, target in (renames or {}).items()}
    optional = set(optional)
    require_columns(
        df, (source_names[name] for name in schema.names if name not in optional)
    )
    return df.select(
        *(
            (
                F.col(source_names[field.name])
                if source_names[field.name] in df.columns
                else F.lit(None)
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )
