"""Table maintenance commands."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from practice_marts.cli.inputs import get_table, get_warehouse
from practice_marts.plans.erasure import get_accounts_due_for_erasure, erase_users
from practice_marts.sources import compaction, retention


def tag(spark: SparkSession, given: Namespace) -> None:
    """Tag the current version of a table with a snapshot ID."""
    get_table(spark, given).tag(given.snapshot_id)


def restore(spark: SparkSession, given: Namespace) -> None:
    """Restore a table to an earlier version."""
    get_table(spark, given).restore(given.version)


def compact(spark: SparkSession, given: Namespace) -> None:
    """Compact a table's small files, along with the files added by merges and streaming writes."""
    compaction.compact(get_table(spark, given), given.target_bytes)


def erase(spark: SparkSession, given: Namespace) -> None:
    """Erase the users listed by ``user_id`` in Parquet files and print the folders to delete.

    If the input has a ``requested_at`` column, only requests that are due are processed.
    """
    users = spark.read.parquet(given.folder)
    if "requested_at" in users.columns:
        users = get_accounts_due_for_erasure(users, given.run_time)
    for erasure in erase_users(get_warehouse(spark, given), users):
        for folder in erasure.folders_left:
            print(folder)


def expire(spark: SparkSession, given: Namespace) -> None:
    """Expire versions superseded as of the retention horizon and print the folders to delete."""
    for folder in retention.expire(get_table(spark, given), given.horizon).folders_left:
        print(folder)
