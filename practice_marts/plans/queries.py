"""Predefined queries that run end-to-end jobs against a scratch warehouse."""

from __future__ import annotations

import logging
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_marts.dataset import (
    DELIVERY_DAYS,
    DELIVERY_RUN_TIME,
    QUARTER,
    QUARTER_RUN_TIME,
    get_daily_rollup,
    get_cleansed_sessions,
    read_raw_after_delivery,
    read_raw_delivery,
    read_raw_log,
)
from practice_marts.functions.times import time_literal
from practice_marts.ingest.pulls import PULLED_SESSIONS
from practice_marts.intervals import DateInterval
from practice_marts.models import (
    CLEANSED,
    DAILY,
    MODELS,
    SUMMARY,
    cleanse,
    roll_up_days,
)
from practice_marts.models.cleansed import event_date
from practice_marts.operators.sets import union_all
from practice_marts.plans import nightly, snapshots
from practice_marts.plans.backfill import BackfillStopped, backfill
from practice_marts.plans.build import build_daily, build_models, build_summary
from practice_marts.plans.deliveries import merge_into_marts, restate_days
from practice_marts.plans.edits import (
    CURRENT_SESSIONS,
    SESSION_HISTORY,
    get_merge_outcomes,
    upsert_sessions,
    version_history,
)
from practice_marts.plans.environments import MODEL_DEFINITIONS, Environment
from practice_marts.plans.erasure import (
    ERASURE_SCHEMA,
    find_dormant_users,
    get_accounts_due_for_erasure,
    process_erasure_requests,
    erase_users,
)
from practice_marts.plans.publication import publish_passing_days
from practice_marts.plans.run_history import DAILY_AS_SCHEDULED, daily_as_scheduled
from practice_marts.quality.reconciliation import (
    mantra_totals,
    count_rows_per_account,
    table_totals,
)
from practice_marts.quality.validation import audit_tables
from practice_marts.schemas import LONG, SNAPSHOT_COMMITS, TEXT, extend_schema
from practice_marts.session import materialize, run_concurrently, create_small_dataframe
from practice_marts.sources.scan import read_input
from practice_marts.sources.warehouse import RAW, Warehouse

log = logging.getLogger(__name__)

_READ_TIMES = (
    datetime(2024, 1, 1),
    datetime(2024, 2, 1, 3, 5),
    datetime(2024, 2, 20, 12),
    datetime(2024, 5, 1),
)
_RETENTION_HORIZON = datetime(2024, 2, 20, 12)


def nightly_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job for all dates and return the summary with freshness and check status."""
    warehouse = Warehouse.scratch(spark)
    report = nightly.run_nightly(
        read_raw_log(spark, data_dir), warehouse, None, QUARTER_RUN_TIME
    )
    return warehouse.read(SUMMARY.table).withColumns(
        {
            "raw_status": F.lit(report.freshness.status),
            "run_passed": F.lit(report.checks.passed),
        }
    )


def run_transformations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three model tables for the quarter and return the totals for each."""
    warehouse = Warehouse.scratch(spark)
    nightly.run_transformations(
        read_raw_log(spark, data_dir), warehouse, QUARTER, QUARTER_RUN_TIME
    )
    return table_totals(warehouse)


def replay_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily table that results from the recorded runs, retries and backfills."""
    runs = read_input(spark, data_dir, "scheduled_runs")
    table = Warehouse.scratch(spark).table(DAILY_AS_SCHEDULED)
    table.overwrite(daily_as_scheduled(get_cleansed_sessions(spark, data_dir), runs))
    return table.read()


def upsert_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the current sessions table and return the merge outcomes."""
    warehouse = Warehouse.scratch(spark)
    upsert_sessions(warehouse, read_raw_log(spark, data_dir), "practice_log")
    upsert_sessions(warehouse, read_raw_delivery(spark, data_dir), "practice_batch")
    audit_tables(warehouse, DELIVERY_RUN_TIME, [CURRENT_SESSIONS]).enforce()
    return get_merge_outcomes(warehouse, "practice_batch")


def session_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every session version in the log and the delivery, with its validity interval."""
    history = Warehouse.scratch(spark).table(SESSION_HISTORY)
    history.overwrite(version_history(read_raw_after_delivery(spark, data_dir)))
    return history.read()


def publish_audited_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the daily partitions that pass their audit and return a report per date."""
    return publish_passing_days(
        Warehouse.scratch(spark), get_daily_rollup(spark, data_dir)
    )


def promote_model_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily model without negative counts in dev, promote it, and return stage totals."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw_log(spark, data_dir)
    production = Environment(warehouse)
    development = Environment(warehouse, "development")
    production.apply(MODEL_DEFINITIONS, raw, QUARTER_RUN_TIME)

    def roll_up_without_negatives(sessions: DataFrame, run_time: datetime) -> DataFrame:
        return roll_up_days(sessions.filter(F.zeroifnull("count") >= 0), run_time)

    def get_stage_totals(stage: str, environment: Environment) -> DataFrame:
        return union_all(
            mantra_totals(environment.read(model)).select(
                F.lit(stage).alias("stage"),
                F.lit(model.name).alias("table_name"),
                "*",
                time_literal(environment.built_at(model)).alias("built_at"),
            )
            for model in MODELS
        )

    cleansed, daily, summary = MODEL_DEFINITIONS
    updated_models = (
        cleansed,
        replace(daily, compute=roll_up_without_negatives),
        summary,
    )
    development.apply(updated_models, raw, QUARTER_RUN_TIME + timedelta(days=1))
    stages = [
        get_stage_totals("dev", development),
        get_stage_totals("prod_before", production),
    ]
    development.promote()
    return union_all([*stages, get_stage_totals("prod_after", production)])
