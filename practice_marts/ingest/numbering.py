"""Load sequence numbers that let consumers read a feed incrementally."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from practice_marts.schemas import LONG, extend_schema
from practice_marts.sources.table import Load, Table
from practice_marts.sources.warehouse import TableSpec

_LOAD_NUMBER_COLUMN = "load_number"


def feed_table_spec(name: str, schema: StructType, time_column: str) -> TableSpec:
    return TableSpec(
        name,
        extend_schema(schema, **{_LOAD_NUMBER_COLUMN: LONG}),
        time_column,
        internal=(_LOAD_NUMBER_COLUMN,),
    )


def append_with_load_number(
    feed: Table, df: DataFrame, loads: Collection[Load] = ()
) -> int:
    """Call ``Table.append`` with a load number that strictly increases, even after a restore.

    If two loads run concurrently, the second fails, so load numbers become visible in order.
    """
    if loads and all(map(feed.holds, loads)):
        return 0
    load_number = feed.version + 1
    numbered_df = df.withColumn(_LOAD_NUMBER_COLUMN, F.lit(load_number).cast(LONG))
    return feed.append(numbered_df, [*loads, Load(_LOAD_NUMBER_COLUMN, load_number)])


def get_last_load_number(feed: Table) -> int:
    return feed.last_load(_LOAD_NUMBER_COLUMN) or 0


def read_loads_after(feed: Table, load_number: int) -> DataFrame:
    """Read rows loaded after ``load_number`` that are still in the feed, skipping older files."""
    return (
        feed.read(feed.days_changed_since(load_number))
        .filter(F.col(_LOAD_NUMBER_COLUMN) > load_number)
        .drop(_LOAD_NUMBER_COLUMN)
    )
