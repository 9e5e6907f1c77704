"""Account deletion for erasure requests and data retention limits."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_marts.functions.times import date_literal, time_literal
from practice_marts.operators.lookups import Lookup
from practice_marts.operators.sets import distinct_except
from practice_marts.operators.spans import count_rows_per_day
from practice_marts.schemas import DATE, LONG, TEXT, layout
from practice_marts.session import run_concurrently
from practice_marts.sources.retention import purge
from practice_marts.sources.table import Load, Table
from practice_marts.sources.warehouse import ERASED_ACCOUNTS, Warehouse, account_digest

log = logging.getLogger(__name__)

ERASURE_SCHEMA = layout(table_name=TEXT, rows_erased=LONG, dates_rewritten=LONG)


class IncompleteErasureError(RuntimeError):
    """Raised when a table still contains rows for an erased account. Rerun the erasure."""


@dataclass(frozen=True)
class ErasureResult:
    """Erasure result for one table. ``dates_rewritten`` is None if it isn't partitioned by date.

    ``folders_left`` lists orphaned folders from earlier runs that the table no longer references.
    The erasure is complete only once a storage administrator has deleted them.
    """

    table_name: str
    rows_erased: int
    dates_rewritten: int | None
    folders_left: tuple[str, ...] = ()


def get_accounts_due_for_erasure(
    requests_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the accounts that requested erasure at or before ``run_time``."""
    due_df = requests_df.filter(F.col("requested_at") <= time_literal(run_time))
    return due_df.select("user_id").dropna().distinct()


def find_dormant_users(raw_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the accounts whose sessions were all started and written before ``cutoff_date``."""
    return (
        raw_df.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.max(F.greatest("recitation_timestamp", "created_at", "updated_at")).alias(
                "seen"
            )
        )
        .filter(F.to_date("seen") < date_literal(cutoff_date))
        .select("user_id")
    )


def process_erasure_requests(
    warehouse: Warehouse, requests_df: DataFrame, run_time: datetime
) -> list[ErasureResult]:
    """Erase the accounts that are due. ``requests_df`` may include already processed requests."""
    return erase_users(warehouse, get_accounts_due_for_erasure(requests_df, run_time))


def erase_users(warehouse: Warehouse, users_df: DataFrame) -> list[ErasureResult]:
    """Permanently delete the users in ``users_df`` from every table with a ``user_id`` column.

    They are first added to a suppression list, so every later write filters out their rows. Then
    the affected partitions are rewritten, the tables are verified, and all table history is purged.
    An interrupted erasure is safe to retry, but no other job may write concurrently. Unparsed
    payloads in quarantine are not scanned.
    """
    accounts_table = warehouse.table(ERASED_ACCOUNTS)
    digests_df = users_df.select(account_digest()).dropna()
    staged = accounts_table.staging.write(
        distinct_except(digests_df, accounts_table.read())
    )
    if staged.rows:
        accounts_table.add(staged)
    erased = Lookup.of(accounts_table.read(), "account_digest")
    erasure_load = Load(ERASED_ACCOUNTS.name, accounts_table.content_version)

    tables = {name: warehouse.open(name) for name in warehouse.table_names()}
    pii_tables = (
        name
        for name, table in tables.items()
        if "user_id" in table.manifest.schema.names
    )
    jobs = (
        partial(_erase_from_table, warehouse, name, erased, erasure_load)
        for name in pii_tables
    )
    return run_concurrently(warehouse.spark, jobs)


def _erase_from_table(
    warehouse: Warehouse, name: str, erased: Lookup, done: Load
) -> ErasureResult:
    table = warehouse.open(name)
    counts_by_day = _count_erased_rows_per_day(table, erased)
    days = set(counts_by_day) if table.manifest.time_column else None
    if counts_by_day:
        # Rewriting is enough, since the warehouse filters out erased accounts on write.
        table.replace_days(table.read(days), days, arranged=not table.unsettled_days)
        if _count_erased_rows_per_day(warehouse.open(name), erased):
            raise IncompleteErasureError(f"{name} still has rows of erased accounts")

    orphaned_folders = ()
    if counts_by_day or (done.sequence and not table.holds(done)):
        orphaned_folders = purge(table).folders_left
        if not orphaned_folders:
            table.record(done)
    result = ErasureResult(
        name,
        sum(counts_by_day.values()),
        None if days is None else len(days),
        orphaned_folders,
    )
    log.info("erased %d rows from %s", result.rows_erased, name)
    return result


def _count_erased_rows_per_day(table: Table, erased: Lookup) -> dict[date | None, int]:
    matched_df = erased.join(table.read().select("*", account_digest()), "left_semi")
    return count_rows_per_day(
        matched_df, table.manifest.time_column or F.lit(None).cast(DATE)
    )
