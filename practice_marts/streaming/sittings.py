"""Sessionization: group a user's sessions into sittings with at most 30 minutes between starts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from practice_marts.models import cleanse
from practice_marts.operators.spans import merge_spans
from practice_marts.schemas import LONG, TEXT, TIME, layout
from practice_marts.sources.compaction import append_and_compact
from practice_marts.sources.folds import Fold
from practice_marts.sources.table import Load
from practice_marts.sources.warehouse import TableSpec, Warehouse
from practice_marts.streaming.runner import StreamOptions, start_foreach_batch

MAX_SITTING_GAP = timedelta(minutes=30)


def merge_sittings(sittings: DataFrame) -> DataFrame:
    """Merge each user's sittings that overlap or are within ``MAX_SITTING_GAP`` of each other."""
    return merge_spans(
        sittings,
        "user_id",
        "first_start",
        "last_start",
        gap=MAX_SITTING_GAP,
        slot=MAX_SITTING_GAP,
    )


SITTINGS = TableSpec(
    "marts.sittings",
    layout(
        user_id=TEXT, first_start=TIME, last_start=TIME, sessions=LONG, total_count=LONG
    ),
    fold=Fold.by(merge_sittings, "user_id"),
)


def maintain_sittings(
    raw: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Maintain the sittings table. A late-arriving session can extend a sitting or merge two.

    Each micro-batch appends sittings built from its own sessions, without reading existing rows.
    """
    single_session_sittings = (
        cleanse(raw)
        .filter(F.col("user_id").isNotNull())
        .select(
            "user_id",
            F.col("recitation_timestamp").alias("first_start"),
            F.col("recitation_timestamp").alias("last_start"),
            F.lit(1).alias("sessions"),
            F.col("count").alias("total_count"),
        )
    )

    def write_batch(batch: DataFrame, load: Load) -> None:
        append_and_compact(warehouse.table(SITTINGS), merge_sittings(batch), [load])

    return start_foreach_batch(single_session_sittings, options, write_batch)
