"""Tests for table writes, partition replacement, versioning, and schema evolution."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from practice_marts.intervals import DateInterval
from practice_marts.schemas import SESSIONS, TEXT, SchemaMismatchError
from practice_marts.session import run_concurrently
from practice_marts.sources.warehouse import RAW, UNPARTITIONED_RAW, TableSpec
from tests.support import (
    at,
    day,
    frame,
    make_daily_sessions,
    session,
    settings,
    values,
)

JAN_2_TO_4 = DateInterval(day("2024-01-02"), day("2024-01-04"))


@pytest.fixture
def table(spark, warehouse):
    """Return a table with one session on each of the first five days of January."""
    raw_table = warehouse.table(RAW)
    raw_table.append(frame(spark, make_daily_sessions(1, 2, 3, 4, 5)))
    return raw_table


def read_ids(table, days=None):
    return values(table.read(days), "id")


@pytest.mark.parametrize(
    "spoil, complaint",
    [
        (lambda df: df.drop("notes"), "missing notes:string"),
        (lambda df: df.withColumn("mood", F.lit(1)), "unexpected mood:int"),
        (lambda df: df.withColumn("count", F.lit("7")), "unexpected count:string"),
    ],
)
def test_append_rejects_schema_mismatch(spark, warehouse, table, spoil, complaint):
    with pytest.raises(SchemaMismatchError, match=complaint):
        table.append(spoil(frame(spark, make_daily_sessions(6))))
    assert warehouse.open(RAW.name).version == 1


def test_replace_days_clears_days_without_rows_and_preserves_other_partitions(
    spark, table
):
    other_days = {day("2024-01-01"), day("2024-01-05")}
    original_files = set(table.read(other_days).inputFiles())
    replacement_df = frame(
        spark,
        [session("new2", "2024-01-02 00:00"), session("new4", "2024-01-04 23:59")],
    )
    for _ in range(2):
        assert table.replace_days(replacement_df, JAN_2_TO_4) == 2
        assert read_ids(table) == ["new2", "new4", "s1", "s5"]
    assert set(table.read(other_days).inputFiles()) == original_files


def test_replace_days_rejects_rows_outside_interval(spark, warehouse, table):
    with pytest.raises(ValueError, match="2024-01-09"):
        table.replace_days(frame(spark, make_daily_sessions(2, 9)), JAN_2_TO_4)
    assert warehouse.open(RAW.name).version == 1


def test_table_can_be_overwritten_from_itself(table):
    assert table.overwrite(table.read().filter("id > 's3'")) == 2
    assert read_ids(table) == ["s4", "s5"]


def test_failed_overwrite_preserves_existing_data(warehouse, table):
    failing_expr = F.when(F.col("id") == "s4", F.raise_error("disk on fire")).otherwise(
        "fine"
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.overwrite(table.read().withColumn("notes", failing_expr))
    assert read_ids(warehouse.open(RAW.name)) == ["s1", "s2", "s3", "s4", "s5"]


def test_write_task_retry_does_not_lose_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        from pyspark import TaskContext

        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = frame(spark, make_daily_sessions(1, 2, 3, 4, 5)).mapInArrow(
        fail_first_attempt, SESSIONS
    )
    unpartitioned_table = warehouse.table(UNPARTITIONED_RAW)
    assert unpartitioned_table.append(df) == 5
    assert read_ids(unpartitioned_table) == ["s1", "s2", "s3", "s4", "s5"]


def test_write_splits_only_skewed_partitions_across_tasks(spark, warehouse):
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "make_date(2024, 1, if(id % 1000 = 0, 2, 1)) AS day"
    )
    target_table = warehouse.table(TableSpec("raw.numbers", skewed_df.schema, "day"))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        target_table.append(skewed_df)
    assert len(target_table.read({day("2024-01-01")}).inputFiles()) >= 4
    assert len(target_table.read({day("2024-01-02")}).inputFiles()) == 1


def test_staged_rows_are_not_visible_to_readers(spark, warehouse, table):
    table.staging.write(frame(spark, make_daily_sessions(6)))
    assert warehouse.read(RAW).count() == 5


@pytest.mark.parametrize("spec", [RAW, UNPARTITIONED_RAW], ids=["by date", "undivided"])
def test_single_job_stages_multiple_commits(spark, warehouse, spec):
    target_table = warehouse.table(spec)
    df = frame(spark, make_daily_sessions(1, 1, 2)).withColumn(
        "push", F.expr("if(id = 's1', 0, 2)")
    )
    staged_parts = target_table.staging.write_parts(df, "push", 3)
    assert [part.rows for part in staged_parts] == [2, 0, 1]
    for part in staged_parts:
        target_table.add(part)
    assert [
        len(read_ids(target_table.at_version(version))) for version in (1, 2, 3)
    ] == [2, 2, 3]


def test_read_between_prunes_partitions_outside_time_range(table):
    df = table.read_between(at("2024-01-02 06:00"), at("2024-01-04 00:00"))
    assert values(df, "id") == ["s2", "s3"]
    assert len(df.inputFiles()) == 2
    assert table.read_between(at("2024-01-02 06:01"), at("2024-01-03 06:00")).isEmpty()


def test_rows_with_out_of_range_years_are_stored_in_null_partition(spark, table):
    far_future_timestamp = F.expr("make_timestamp_ntz(56000, 1, 1, 0, 0, 0)")
    table.append(
        frame(spark, [session("far")]).withColumn(
            "recitation_timestamp", far_future_timestamp
        )
    )
    assert read_ids(table, {None}) == ["far"]


def test_concurrent_appends_are_all_committed(spark, warehouse):
    def append_day(day_of_month):
        warehouse.table(RAW).append(frame(spark, make_daily_sessions(day_of_month)))

    run_concurrently(
        spark, (partial(append_day, day_of_month) for day_of_month in range(1, 10))
    )
    raw_table = warehouse.open(RAW.name)
    assert read_ids(raw_table) == [f"s{day_of_month}" for day_of_month in range(1, 10)]
    assert [commit.version for commit in raw_table.history()] == list(range(1, 10))


def test_table_handle_reads_pinned_version(spark, warehouse, table):
    warehouse.table(RAW).overwrite(frame(spark, make_daily_sessions(9)))
    assert read_ids(table) == ["s1", "s2", "s3", "s4", "s5"]


def test_unsafe_schema_changes_are_rejected(table):
    table.drop_columns("notes")
    with pytest.raises(SchemaMismatchError, match="Notes"):
        table.add_columns(Notes=TEXT)
    with pytest.raises(SchemaMismatchError, match="recitation_timestamp"):
        table.drop_columns("recitation_timestamp")


def test_tables_can_be_queried_with_sql(spark, warehouse, table):
    warehouse.register_views()
    assert spark.sql("SELECT sum(count) FROM raw_sessions").first()[0] == 50
