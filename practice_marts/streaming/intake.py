"""Exactly-once streaming ingestion of messages and raw rows, and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from practice_marts.ingest.pushes import load_messages
from practice_marts.models import CLEANSED, cleanse
from practice_marts.monitoring.volume import feed_by_hour
from practice_marts.operators.lookups import KeyFilter
from practice_marts.operators.sets import distinct_except
from practice_marts.operators.spans import collect_distinct_days
from practice_marts.schemas import LONG, TIME, layout
from practice_marts.sources.table import Load
from practice_marts.sources.warehouse import TableSpec, Warehouse
from practice_marts.streaming.runner import StreamOptions, start_foreach_batch

FEED_MONITOR = TableSpec(
    "reports.feed_by_hour",
    layout(
        load_hour=TIME,
        row_count=LONG,
        latest_record_time=TIME,
        null_key_rows=LONG,
        negative_rows=LONG,
        late_rows=LONG,
    ),
)


def ingest_pushes(
    messages: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Append each message exactly once to the raw table, or quarantine it if malformed."""
    return start_foreach_batch(
        messages, options, lambda batch, _: load_messages(warehouse, batch)
    )


def cleanse_once(
    raw: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Append cleansed rows, dropping exact duplicates of any previously written row."""

    def write_batch(sessions: DataFrame, load: Load) -> None:
        table = warehouse.table(CLEANSED.table)
        # Duplicates share a start date. Probe those partitions with a Bloom filter on two narrow
        # columns first, then compare full rows only in the partitions that have candidates.
        bloom_filter = KeyFilter.of(sessions, "id", "updated_at")
        candidates_df = bloom_filter.passing(
            table.read(collect_distinct_days(sessions, "recitation_timestamp"))
        )
        existing_df = bloom_filter.passing(
            table.read(collect_distinct_days(candidates_df, "recitation_timestamp"))
        )
        table.append(distinct_except(sessions, existing_df), [load])

    return start_foreach_batch(cleanse(raw), options, write_batch)


def monitor_feed(
    raw: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Maintain volume and data quality metrics. The state store holds one row per hour."""

    def write_batch(hourly_metrics: DataFrame, load: Load) -> None:
        warehouse.table(FEED_MONITOR).overwrite(hourly_metrics.repartition(1), [load])

    return start_foreach_batch(
        feed_by_hour(raw), options, write_batch, output_mode="complete"
    )
