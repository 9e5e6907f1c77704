"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime

import duckdb
from pyspark.sql import DataFrameWriter

from practice_marts.schemas import SESSIONS
from practice_marts.session import create_small_dataframe
from practice_marts.sources.scan import INPUT_SCHEMAS

at = datetime.fromisoformat
day = date.fromisoformat

FIRST_RUN_TIME = at("2024-01-06 03:00")
SECOND_RUN_TIME = at("2024-01-07 03:00")


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def session(session_id="s1", start="2024-01-01 06:00", **changes) -> dict:
    """Build a valid raw row created and updated at ``start``, then apply ``changes`` as overrides."""
    started_at = start and at(start)
    return {
        "id": session_id,
        "user_id": "ann",
        "mantra_name": "dawn",
        "count": 10,
        "duration_minutes": 5,
        "recitation_timestamp": started_at,
        "notes": None,
        "created_at": started_at,
        "updated_at": started_at,
    } | changes


def make_daily_sessions(*days_of_january: int) -> list[dict]:
    return [
        session(f"s{day_num}", f"2024-01-{day_num:02} 06:00")
        for day_num in days_of_january
    ]


def frame(spark, records, schema=SESSIONS):
    return create_small_dataframe(spark, records, schema)


def collect_row_counts(rows) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect()))


def values(rows, column) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in rows.select(column).orderBy(column).collect()]


def lookup(rows, key_column, value_column) -> dict:
    return dict(rows.select(key_column, value_column).collect())


def shuffled_rows(rows) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    rows.collect()
    return count_shuffle_records(rows._jdf.queryExecution().executedPlan())


def measure_max_intermediate_rows(rows) -> int:
    """Execute the DataFrame and return the largest output row count of any physical plan node."""

    def get_max_output_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_max_output_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_max_output_rows(node.plan())
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        child_maxima = (
            get_max_output_rows(children.apply(i)) for i in range(children.size())
        )
        return max([metric.get().value() if metric.isDefined() else 0, *child_maxima])

    rows.collect()
    return get_max_output_rows(rows._jdf.queryExecution().executedPlan())


@contextmanager
def written_frames(monkeypatch):
    """Capture the DataFrames written to tables, exactly as Spark's writer receives them."""
    captured_dfs = []

    def spy_on(write_method):
        def wrapper(writer, *args, **kwargs):
            captured_dfs.append(writer._df)
            return write_method(writer, *args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("save", "saveAsTable"):
            patch.setattr(DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name)))
        yield captured_dfs


def assert_matches_sql(result_df, query: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the columns, types and rows DuckDB returns for ``query``."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        conn.execute(f"CREATE TABLE expected AS {query}")
        conn.register("actual", result_df.toArrow())

        def fetch_schema(name):
            return [
                column[:2] for column in conn.execute(f"DESCRIBE {name}").fetchall()
            ]

        def fetch_rows(name):
            return Counter(conn.execute(f"FROM {name}").fetchall())

        assert fetch_schema("actual") == fetch_schema("expected")
        extra = fetch_rows("actual") - fetch_rows("expected")
        missing = fetch_rows("expected") - fetch_rows("actual")
        assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


@contextmanager
def settings(spark, changes: dict):
    previous = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
