"""Commands that inspect tables and run reports."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from practice_marts.cli.inputs import get_table, get_warehouse
from practice_marts.cli.reports import get_reports
from practice_marts.registry import discover_queries
from practice_marts.sources.scan import filter_and_limit


def show(spark: SparkSession, given: Namespace) -> None:
    """Show rows from a table, with optional time travel to an earlier version."""
    table = get_table(spark, given)
    if given.as_of is not None:
        table = table.as_of(given.as_of)
    if given.snapshot is not None:
        table = table.at_snapshot(given.snapshot)
    if given.version is not None:
        table = table.at_version(given.version)
    filter_and_limit(table.read(), given.where).show(given.rows)


def history(spark: SparkSession, given: Namespace) -> None:
    """List the versions of a table."""
    table = get_table(spark, given)
    for commit in table.history():
        snapshot_label = (
            "" if commit.snapshot_id is None else f", snapshot {commit.snapshot_id}"
        )
        expired_label = (
            " (expired)" if commit.version < table.manifest.oldest_version else ""
        )
        print(
            f"version {commit.version}{snapshot_label} at {commit.committed_at}: "
            f"{commit.operation}, {commit.rows_written} rows{expired_label}"
        )


def sql(spark: SparkSession, given: Namespace) -> None:
    """Show the first rows of a Spark SQL query; tables are exposed as views like marts_daily."""
    get_warehouse(spark, given).register_views()
    spark.sql(given.statement).show(given.rows, truncate=False)


def report(spark: SparkSession, given: Namespace) -> None:
    """Compute a report from the stored tables; show the first rows or save the full result."""
    table_spec, build_report = get_reports(given.run_time)[given.name]
    _show_or_save(
        build_report(get_warehouse(spark, given).open(table_spec.name).read()), given
    )


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query on a data folder; show the first rows or save the full result."""
    _show_or_save(discover_queries()[given.name](spark, given.data_dir), given)


def _show_or_save(result_df: DataFrame, given: Namespace) -> None:
    if given.output:
        result_df.write.parquet(given.output)
    else:
        result_df.show(given.rows)
