"""Read input tables with an optional filter and row limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from practice_marts import schemas

# Input table schemas by name. Each table is stored in the data directory as NAME.parquet.
INPUT_SCHEMAS = {
    "practice_log": schemas.SESSIONS,
    "practice_batch": schemas.SESSIONS,
    "practice_text": schemas.SESSIONS_AS_TEXT,
    "api_extracts": schemas.EXTRACTS,
    "push_messages": schemas.MESSAGES,
    "scheduled_runs": schemas.SCHEDULED_RUNS,
    "snapshot_commits": schemas.SNAPSHOT_COMMITS,
    "erasure_requests": schemas.ERASURE_REQUESTS,
}


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    where: Column | str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read the table ``name`` from ``data_dir``, using its declared schema if it has one."""
    df = spark.read.load(
        f"{data_dir}/{name}.parquet", "parquet", INPUT_SCHEMAS.get(name)
    )
    return filter_and_limit(df, where, limit)


def filter_and_limit(
    df: DataFrame, where: Column | str | None = None, limit: int | None = None
) -> DataFrame:
    """Filter by ``where``, then take up to ``limit`` arbitrary rows. None skips that step."""
    if where is not None:
        df = df.filter(where)
    return df if limit is None else df.limit(limit)
