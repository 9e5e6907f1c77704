"""Predefined queries for matching mantra names and session ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from practice_marts.dataset import QUARTER_RUN_TIME, get_cleansed_sessions, read_raw_log
from practice_marts.matching.double_submits import session_clusters
from practice_marts.matching.names import (
    preferred_spellings,
    typo_clusters,
    with_preferred_names,
)
from practice_marts.models import SUMMARY, roll_up_days, summarize


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map names differing only in case, whitespace or Unicode composition to a preferred spelling."""
    return preferred_spellings(read_raw_log(spark, data_dir))


def summary_by_preferred_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime summary with all variants of a name counted as one mantra."""
    spellings = preferred_spellings(read_raw_log(spark, data_dir))
    sessions = with_preferred_names(get_cleansed_sessions(spark, data_dir), spellings)
    return summarize(roll_up_days(sessions, QUARTER_RUN_TIME), QUARTER_RUN_TIME).drop(
        *SUMMARY.table.internal
    )


def name_typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster mistyped mantra names under their most frequent spelling."""
    return typo_clusters(read_raw_log(spark, data_dir))


def duplicate_session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that refer to the same session because of double submits and edits."""
    return session_clusters(get_cleansed_sessions(spark, data_dir))
