"""Commands that build or incrementally update the models."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from practice_marts.cli.inputs import (
    get_delivery_load,
    get_source,
    get_target,
    get_warehouse,
)
from practice_marts.intervals import DateInterval
from practice_marts.models import DAILY, cleanse, roll_up_days
from practice_marts.models.cleansed import Bounds
from practice_marts.plans import backfill as backfills
from practice_marts.plans import nightly as runs
from practice_marts.plans.build import build_summary, read_source
from practice_marts.plans.deliveries import merge_into_marts
from practice_marts.plans.edits import CURRENT_SESSIONS, upsert_sessions
from practice_marts.plans.environments import MODEL_DEFINITIONS, Environment
from practice_marts.plans.publication import publish_passing_days
from practice_marts.quality.reconciliation import summarize_rebuild_changes
from practice_marts.quality.validation import audit_tables
from practice_marts.schemas import MESSAGES, SESSIONS
from practice_marts.sources.catalog import read_or_empty
from practice_marts.streaming import intake, marts
from practice_marts.streaming.runner import StreamOptions, read_parquet_stream
from practice_marts.streaming.sittings import maintain_sittings

# Maps each streaming job name to its function and input schema.
STREAMS = {
    "pushes": (intake.ingest_pushes, MESSAGES),
    "cleansed": (intake.cleanse_once, SESSIONS),
    "daily": (marts.maintain_daily, SESSIONS),
    "marts": (marts.maintain_marts, SESSIONS),
    "edits": (marts.follow_edits, SESSIONS),
    "sittings": (maintain_sittings, SESSIONS),
    "monitor": (intake.monitor_feed, SESSIONS),
}


def nightly(spark: SparkSession, given: Namespace) -> None:
    """Check freshness, build the models, then audit and validate the tables."""
    source = get_source(spark, given)
    target = get_target(spark, given)
    runs.run_nightly(
        source,
        target,
        _get_date_interval(given),
        given.run_time,
        _get_run_options(given),
    )


def transform(spark: SparkSession, given: Namespace) -> None:
    """Check freshness, build the models and audit them."""
    source = get_source(spark, given)
    target = get_target(spark, given)
    runs.run_transformations(
        source,
        target,
        _get_date_interval(given),
        given.run_time,
        _get_run_options(given),
    )


def preview(spark: SparkSession, given: Namespace) -> None:
    """Show how a rebuild would change the daily table, latest date first (dry run)."""
    existing_df = read_or_empty(
        get_target(spark, given), DAILY.table, _get_date_interval(given)
    )
    changes_df = summarize_rebuild_changes(
        existing_df, _build_daily_rollup(spark, given)
    )
    changes_df.orderBy("event_date", ascending=False).show(given.rows)


def publish(spark: SparkSession, given: Namespace) -> None:
    """Build the daily table for the selected dates and publish only those that pass its audit."""
    publish_status_df = publish_passing_days(
        get_warehouse(spark, given), _build_daily_rollup(spark, given)
    )
    publish_status_df.orderBy("published", "event_date").show(given.rows)


def catch_up(spark: SparkSession, given: Namespace) -> None:
    """Run the nightly pipeline for dates that changed in a raw table since the last catch-up."""
    warehouse = get_warehouse(spark, given)
    options = runs.RunOptions(enforce=given.enforce)
    runs.run_catch_up(warehouse.open(given.table), warehouse, given.run_time, options)


def backfill(spark: SparkSession, given: Namespace) -> None:
    """Backfill a date range month by month; rerun with the same name to resume."""
    target = get_target(spark, given)
    interval = DateInterval(given.start, given.end)
    backfills.backfill(
        get_source(spark, given), target, given.name, interval, given.run_time
    )
    build_summary(target, given.run_time)


def merge(spark: SparkSession, given: Namespace) -> None:
    """Merge Parquet session files directly into the marts, skipping folders already merged."""
    sessions_df = cleanse(spark.read.parquet(given.folder))
    merge_into_marts(
        get_warehouse(spark, given),
        sessions_df,
        get_delivery_load(given),
        given.run_time,
    )


def upsert(spark: SparkSession, given: Namespace) -> None:
    """Upsert Parquet session files into the current sessions table."""
    warehouse = get_warehouse(spark, given)
    upsert_sessions(warehouse, spark.read.parquet(given.folder), given.folder)
    audit_tables(warehouse, given.run_time, [CURRENT_SESSIONS]).enforce()


def stream(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job over Parquet files as they arrive in a folder."""
    job, schema = STREAMS[given.job]
    stream_df = read_parquet_stream(spark, given.folder, schema, given.batch_bytes)
    options = StreamOptions(given.progress, given.interval)
    job(stream_df, get_warehouse(spark, given), options).awaitTermination()


def plan(spark: SparkSession, given: Namespace) -> None:
    """List models changed since an environment was built, and their downstream models (dry run)."""
    change_plan = Environment(get_warehouse(spark, given), given.environment).plan(
        MODEL_DEFINITIONS
    )
    print(f"changed: {', '.join(change_plan.changed) or 'none'}")
    print(f"dependent: {', '.join(change_plan.dependent) or 'none'}")


def apply(spark: SparkSession, given: Namespace) -> None:
    """Rebuild and audit the changed and downstream models in an environment."""
    environment = Environment(get_warehouse(spark, given), given.environment)
    audit_report = environment.apply(
        MODEL_DEFINITIONS, get_source(spark, given), given.run_time
    )
    if given.enforce:
        audit_report.enforce()


def promote(spark: SparkSession, given: Namespace) -> None:
    """Promote an environment's tables to production without recomputing them."""
    Environment(get_warehouse(spark, given), given.environment).promote()


def _build_daily_rollup(spark: SparkSession, given: Namespace) -> DataFrame:
    interval = _get_date_interval(given)
    return roll_up_days(
        cleanse(read_source(get_source(spark, given), interval), interval),
        given.run_time,
    )


def _get_date_interval(given: Namespace) -> DateInterval | None:
    if given.all_dates:
        return None
    if given.dates:
        return DateInterval(*given.dates)
    return DateInterval.before(given.run_time.date(), given.lookback + 1)


def _get_run_options(given: Namespace) -> runs.RunOptions:
    return runs.RunOptions(
        enforce=given.enforce,
        check_whole_tables=not given.check_dates_only,
        bounds=Bounds.LITERAL if given.literal_bounds else Bounds.WHOLE_DAYS,
    )
