"""Tests for building the models in a Spark catalog.

Spark's built-in file-based tables stand in for a transactional table format. They do not support
conditional overwrite, so the tests emulate it.
"""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriterV2

from practice_marts.intervals import DateInterval
from practice_marts.models import CLEANSED, MODELS, SUMMARY
from practice_marts.plans.backfill import backfill
from practice_marts.plans.nightly import RUNS, run_nightly
from practice_marts.schemas import TEXT, SchemaMismatchError
from practice_marts.session import materialize
from practice_marts.sources.catalog import CatalogWarehouse
from practice_marts.sources.listing import RegisteredWarehouse
from practice_marts.sources.warehouse import RAW
from tests.support import (
    FIRST_RUN_TIME,
    SECOND_RUN_TIME,
    day,
    frame,
    lookup,
    make_daily_sessions,
    collect_row_counts,
    session,
    values,
)

THREE_DAYS = DateInterval(day("2024-01-01"), day("2024-01-03"))


class RewritingWriter(DataFrameWriterV2):
    last_condition = None

    def __init__(self, rows, name):
        super().__init__(rows, name)
        self.rows, self.name = rows, name

    def overwrite(self, condition):
        RewritingWriter.last_condition = condition
        retained_df = self.rows.sparkSession.table(self.name).filter(
            ~condition.eqNullSafe(True)
        )
        combined_df = materialize(retained_df.unionByName(self.rows), "content")
        combined_df.write.insertInto(self.name, overwrite=True)


@pytest.fixture
def empty_catalog(spark):
    def drop_namespaces():
        for layer in ("raw", "cleansed", "marts", "reports"):
            spark.sql(f"DROP NAMESPACE IF EXISTS spark_catalog.{layer} CASCADE")

    drop_namespaces()
    yield
    drop_namespaces()


@pytest.fixture
def listed(warehouse, empty_catalog):
    return RegisteredWarehouse(warehouse.spark, warehouse.root)


@pytest.fixture
def catalog(spark, monkeypatch, empty_catalog):
    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls, "writeTo", lambda rows, name: RewritingWriter(rows, name)
    )
    return CatalogWarehouse(spark, "spark_catalog", "parquet", {"team": "data"})


def test_append_returns_row_count_and_read_filters_by_date(spark, catalog):
    raw_table = catalog.table(RAW)
    df = frame(spark, [*make_daily_sessions(1, 2, 5), session("undated", None)])
    assert raw_table.append(df.select(*reversed(df.columns))) == 4
    with pytest.raises(SchemaMismatchError):
        raw_table.append(df.drop("notes"))
    assert collect_row_counts(raw_table.read()) == collect_row_counts(df)
    assert values(raw_table.read(THREE_DAYS), "id") == ["s1", "s2"]
    assert values(raw_table.read({None, day("2024-01-05")}), "id") == ["s5", "undated"]


def test_replace_days_rejects_rows_outside_target_partitions(spark, catalog):
    with pytest.raises(Exception, match="outside the days to replace"):
        catalog.table(RAW).replace_days(
            frame(spark, make_daily_sessions(2, 9)), THREE_DAYS
        )
    assert catalog.read(RAW).isEmpty()


def test_nightly_run_output_matches_file_based_warehouse(spark, catalog, warehouse):
    for target in (catalog, warehouse):
        run_nightly(
            frame(spark, make_daily_sessions(1, 2, 5)), target, None, FIRST_RUN_TIME
        )
        run_nightly(
            frame(spark, make_daily_sessions(1, 1, 3)),
            target,
            THREE_DAYS,
            SECOND_RUN_TIME,
        )
    for table in (*(model.table for model in MODELS), RUNS):
        assert collect_row_counts(catalog.read(table)) == collect_row_counts(
            warehouse.read(table)
        )


def test_backfill_skips_completed_intervals(spark, catalog):
    raw_df = frame(spark, make_daily_sessions(1, 5))
    assert backfill(raw_df, catalog, "new year", THREE_DAYS, FIRST_RUN_TIME) == [
        THREE_DAYS
    ]
    assert backfill(raw_df, catalog, "new year", THREE_DAYS, SECOND_RUN_TIME) == []
    assert values(catalog.read(CLEANSED.table), "id") == ["s1"]


@pytest.mark.parametrize(
    "days, replaced",
    [(THREE_DAYS, [1, 2, 3]), ({None, day("2024-01-04")}, [0, 4]), (None, range(5))],
)
def test_overwrite_condition_matches_only_target_partitions(
    spark, catalog, days, replaced
):
    catalog.table(RAW).replace_days(frame(spark, []), days)
    partitions_df = spark.range(5).selectExpr(
        "id", "make_date(2024, 1, nullif(id, 0)) AS stored_day"
    )
    assert values(partitions_df.filter(RewritingWriter.last_condition), "id") == list(
        replaced
    )


def test_time_travel_and_drop_columns_are_delegated_to_table_format(catalog):
    raw_table = catalog.table(RAW)
    assert raw_table.as_of(FIRST_RUN_TIME).read_options == {
        "timestampAsOf": "2024-01-06T03:00:00Z"
    }
    assert raw_table.at_snapshot(7).read_options == {"versionAsOf": "7"}
    for snapshot in (raw_table.as_of(FIRST_RUN_TIME), raw_table.at_snapshot(7)):
        with pytest.raises(AnalysisException, match="TIME_TRAVEL"):
            snapshot.read()
    with pytest.raises(AnalysisException, match="does not support DROP COLUMN"):
        raw_table.drop_columns("notes")
    with pytest.raises(SchemaMismatchError):
        raw_table.drop_columns(RAW.time_column)


def test_add_columns_evolves_schema(spark, catalog):
    raw_table = catalog.table(RAW)
    raw_table.append(frame(spark, make_daily_sessions(1)))
    raw_table.add_columns(device=TEXT)
    raw_table.append(
        frame(spark, make_daily_sessions(2)).selectExpr("*", "'watch' AS device")
    )
    assert lookup(raw_table.read(THREE_DAYS), "id", "device") == {
        "s1": None,
        "s2": "watch",
    }


def test_catalog_registration_rejects_name_conflicts(spark, listed):
    listed.table(RAW)
    with pytest.raises(ValueError, match="not that of"):
        RegisteredWarehouse(spark, f"{listed.root}-other").table(RAW)
    spark.sql("CREATE SCHEMA marts")
    spark.sql("CREATE VIEW marts.summary AS SELECT 1 AS theirs")
    with pytest.raises(ValueError, match="someone else's"):
        listed.table(SUMMARY.table)
