"""Update the marts from a stream of raw rows by merging each micro-batch as a delivery."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from practice_marts.intervals import utc_now
from practice_marts.models import cleanse
from practice_marts.plans.deliveries import merge_into_daily, merge_into_marts
from practice_marts.plans.net_totals import apply_edits
from practice_marts.schemas import SESSION_FACTS
from practice_marts.sources.table import Load
from practice_marts.sources.warehouse import Warehouse
from practice_marts.streaming.runner import StreamOptions, start_foreach_batch


def maintain_daily(
    raw: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Merge incoming sessions into the daily table by event date, however late they arrive."""

    def merge_batch(sessions: DataFrame, load: Load) -> None:
        merge_into_daily(warehouse, sessions, load, utc_now())

    return start_foreach_batch(_cleanse_session_facts(raw), options, merge_batch)


def maintain_marts(
    raw: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Merge incoming sessions into the daily table and the lifetime summary."""

    def merge_batch(sessions: DataFrame, load: Load) -> None:
        merge_into_marts(warehouse, sessions, load, utc_now())

    return start_foreach_batch(_cleanse_session_facts(raw), options, merge_batch)


def follow_edits(
    raw: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Maintain the latest version of each session, and daily totals over only those versions."""
    return start_foreach_batch(cleanse(raw), options, partial(apply_edits, warehouse))


def _cleanse_session_facts(raw: DataFrame) -> DataFrame:
    # Select explicitly because Spark cannot prune columns across the foreachBatch boundary.
    return cleanse(raw).select(*SESSION_FACTS.names)
