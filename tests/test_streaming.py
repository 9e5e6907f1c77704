"""Test that streaming results match batch results regardless of arrival order or interruptions."""

import pytest
from pyspark.sql import functions as F
from practice_marts.models import DAILY, SUMMARY
from practice_marts.operators.sets import union_all
from practice_marts.schemas import SESSIONS
from practice_marts.streaming import queries
from practice_marts.streaming.intake import cleanse_once, ingest_pushes, monitor_feed
from practice_marts.streaming.marts import follow_edits, maintain_daily, maintain_marts
from practice_marts.streaming.replay import DELIVERY_COLUMN, replay
from practice_marts.streaming.runner import StreamOptions, start_foreach_batch
from practice_marts.streaming.sittings import SITTINGS, maintain_sittings
from tests.support import (
    at,
    frame,
    lookup,
    make_daily_sessions,
    collect_row_counts,
    session,
    values,
)

LOG = ["practice_log"]


def make_deliveries_df(spark, *deliveries):
    return union_all(
        frame(spark, records).withColumn(DELIVERY_COLUMN, F.lit(delivery_index))
        for delivery_index, records in enumerate(deliveries)
    )


def test_late_session_merges_sittings_that_started_days_apart(spark, warehouse):
    multi_day_sitting = [
        session(start=f"2024-01-0{date} {hour:02}:{minute:02}")
        for date in (1, 2, 3)
        for hour in range(24)
        for minute in (15, 45)
    ]
    next_day_session = session(start="2024-01-04 00:45")
    late_session = session(start="2024-01-04 00:15")
    replay(
        maintain_sittings,
        warehouse,
        make_deliveries_df(
            spark, [*multi_day_sitting, next_day_session], [late_session]
        ),
    )
    assert list(collect_row_counts(warehouse.read(SITTINGS))) == [
        ("ann", at("2024-01-01 00:15"), at("2024-01-04 00:45"), 146, 1460)
    ]


def test_sittings_extend_both_ways_across_midnight_without_rewriting_unaffected_rows(
    spark, warehouse
):
    initial_starts = ["2024-01-01 23:50", "2024-01-10 12:00", "2024-01-20 00:10"]
    late_starts = ["2024-01-02 00:20", "2024-01-19 23:40"]
    deliveries = (
        [session(start=start) for start in starts]
        for starts in (initial_starts, late_starts)
    )
    replay(maintain_sittings, warehouse, make_deliveries_df(spark, *deliveries))
    assert lookup(warehouse.read(SITTINGS), "first_start", "sessions") == {
        at("2024-01-01 23:50"): 2,
        at("2024-01-10 12:00"): 1,
        at("2024-01-19 23:40"): 2,
    }
    assert [commit.rows_written for commit in warehouse.table(SITTINGS).history()] == [
        3,
        2,
    ]


def test_batch_spanning_many_dates_updates_marts_immediately(spark, warehouse):
    replay(
        maintain_marts,
        warehouse,
        make_deliveries_df(spark, *[make_daily_sessions(*range(1, 13))] * 2),
    )
    assert values(warehouse.read(DAILY.table), "recitation_count") == [2] * 12
    assert lookup(
        warehouse.read(SUMMARY.table), "days_active", "total_recitations"
    ) == {12: 24}


def test_new_stream_batches_are_not_skipped_as_already_processed(spark, warehouse):
    for _ in range(2):
        replay(maintain_daily, warehouse, make_deliveries_df(spark, [session()]))
    assert values(warehouse.read(DAILY.table), "recitation_count") == [2]


def test_running_stream_ingests_new_files_with_adaptive_execution(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    processed_batches = []
    frame(spark, [session()]).write.parquet(landing_dir)

    def record_batch(batch_df, load):
        processed_batches.append(
            (
                load.sequence,
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
            )
        )

    options = StreamOptions(str(tmp_path / "progress"), interval="100 milliseconds")
    query = start_foreach_batch(
        spark.readStream.schema(SESSIONS).parquet(landing_dir), options, record_batch
    )
    try:
        query.processAllAvailable()
        frame(spark, [session()]).write.mode("append").parquet(landing_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert processed_batches == [(0, "true"), (1, "true")]
