"""Ingestion of JSON messages pushed by the application, with a quarantine for invalid ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from practice_marts.functions.payloads import parse_json_struct, cast_json_value
from practice_marts.ingest.numbering import append_with_load_number, feed_table_spec
from practice_marts.operators.spans import collect_distinct_days
from practice_marts.schemas import (
    LONG,
    MESSAGES,
    SESSIONS,
    TEXT,
    TIME,
    extend_schema,
    layout,
)
from practice_marts.session import cached, run_concurrently
from practice_marts.sources.warehouse import TableSpec, Warehouse

_ACCEPTED_SCHEMA = StructType([*layout(message_id=LONG, received_at=TIME), *SESSIONS])

PUSHED_SESSIONS = feed_table_spec(
    "raw.pushed_sessions", _ACCEPTED_SCHEMA, "received_at"
)
QUARANTINED_MESSAGES = TableSpec(
    "quarantine.messages", extend_schema(MESSAGES, reason=TEXT), "received_at"
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into session columns and add a rejection ``reason`` if it is invalid.

    The reason is 'malformed' unless the payload is exactly one JSON object, and 'bad_value' if an
    integer or timestamp field has the wrong type or an invalid value. Missing fields are null.
    """
    fields = F.col("_fields")
    values = {
        field.name: cast_json_value(fields[field.name], field.dataType)
        for field in SESSIONS
    }
    cast_failures = [
        fields[field.name].isNotNull() & F.col(field.name).isNull()
        for field in SESSIONS
        if field.dataType != TEXT
    ]
    reason = F.when(fields.isNull(), "malformed").when(
        F.greatest(*cast_failures), "bad_value"
    )
    return (
        messages.withColumn("_fields", parse_json_struct(F.col("payload"), SESSIONS))
        .withColumns(values)
        .withColumn("reason", reason)
        .drop("_fields")
    )


def route_messages(parsed_df: DataFrame) -> list[tuple[TableSpec, DataFrame]]:
    """Split parsed messages into accepted and quarantined rows, paired with their target tables."""
    is_accepted = F.col("reason").isNull()
    return [
        (
            PUSHED_SESSIONS,
            parsed_df.filter(is_accepted).select(*_ACCEPTED_SCHEMA.names),
        ),
        (
            QUARANTINED_MESSAGES,
            parsed_df.filter(~is_accepted).select(*QUARANTINED_MESSAGES.schema.names),
        ),
    ]


def load_messages(warehouse: Warehouse, messages: DataFrame) -> tuple[int, int]:
    """Append messages that are not yet stored and return the accepted and rejected counts.

    Redelivered messages keep their original ``received_at``, so deduplication only scans the
    dates in this batch. Loads must not run concurrently.
    """
    days = collect_distinct_days(messages, "received_at")

    def append_new(spec: TableSpec, df: DataFrame) -> int:
        table = warehouse.table(spec)
        new_df = df.join(table.read(days), "message_id", "left_anti")
        return (
            append_with_load_number(table, new_df)
            if spec is PUSHED_SESSIONS
            else table.append(new_df)
        )

    # The payload is only needed downstream for rejected messages.
    payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    with cached(
        parse_messages(messages).withColumn("payload", payload).distinct()
    ) as parsed_df:
        append_tasks = (
            partial(append_new, *route) for route in route_messages(parsed_df)
        )
        accepted_count, rejected_count = run_concurrently(warehouse.spark, append_tasks)
    return accepted_count, rejected_count


def read_message_statuses(warehouse: Warehouse) -> DataFrame:
    """Return each stored message's ``status``, with session columns populated if 'loaded'."""
    loaded_df = warehouse.read(PUSHED_SESSIONS).withColumn("status", F.lit("loaded"))
    rejected_df = warehouse.read(QUARANTINED_MESSAGES).withColumnRenamed(
        "reason", "status"
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "message_id", "status", *SESSIONS.names
    )
