"""Commands that ingest data into the raw layer."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from practice_marts.cli.inputs import get_delivery_load, get_warehouse
from practice_marts.ingest import pulls, pushes
from practice_marts.ingest.feeds import append_feeds_to_raw
from practice_marts.ingest.recovery import find_missing_sessions
from practice_marts.ingest.text_import import import_text
from practice_marts.sources.warehouse import RAW


def load_delivery(spark: SparkSession, given: Namespace) -> None:
    """Append Parquet session files to the raw table, skipping folders already loaded."""
    raw_table = get_warehouse(spark, given).table(RAW)
    raw_table.append(spark.read.parquet(given.folder), [get_delivery_load(given)])


def load_pulls(spark: SparkSession, given: Namespace) -> None:
    """Load new nightly pulls from JSON Lines files, one folder per date."""
    pulls.load_pulls(get_warehouse(spark, given), pulls.find_pulls(spark, given.folder))


def load_pushes(spark: SparkSession, given: Namespace) -> None:
    """Load new push messages from Parquet files."""
    pushes.load_messages(get_warehouse(spark, given), spark.read.parquet(given.folder))


def load_text(spark: SparkSession, given: Namespace) -> None:
    """Cast and load Parquet session files whose columns are all strings."""
    untyped_df = spark.read.parquet(given.folder)
    import_text(get_warehouse(spark, given), untyped_df, given.folder, given.strict)


def gather(spark: SparkSession, given: Namespace) -> None:
    """Append pushes and imports loaded since the last run to the raw table."""
    append_feeds_to_raw(get_warehouse(spark, given))


def recover(spark: SparkSession, given: Namespace) -> None:
    """Recover sessions and edits missing from the raw table using the loaded pulls."""
    warehouse = get_warehouse(spark, given)
    raw_table = warehouse.table(RAW)
    raw_table.append(
        find_missing_sessions(warehouse.read(pulls.PULLED_SESSIONS), raw_table.read())
    )
