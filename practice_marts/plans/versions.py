"""Tables that hold the current version of each session.

The tables are bucketed by id and newer versions are only appended. Ingesting a delivery therefore
shuffles and writes only that delivery, regardless of the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from practice_marts.operators.lookups import KeyFilter
from practice_marts.operators.ranking import greatest_per_key
from practice_marts.schemas import VERSION_ORDER
from practice_marts.sources.folds import Fold
from practice_marts.sources.table import Table
from practice_marts.sources.warehouse import TableSpec


def latest_versions(sessions: DataFrame) -> DataFrame:
    return greatest_per_key(sessions, "id", VERSION_ORDER)


def versioned_table_spec(name: str, schema: StructType) -> TableSpec:
    return TableSpec(
        name, schema, fold=Fold.by(latest_versions, "id"), bucket_column="id"
    )


def find_newer_versions(table: Table, incoming_df: DataFrame) -> DataFrame:
    """Return the latest version of each id in ``incoming_df``, if newer than any in ``table``.

    The ``displaced`` column holds the superseded version, or null for a new id.
    """
    version = F.struct(*VERSION_ORDER)
    new = F.col("new")
    old = F.col("displaced")
    incoming_df = incoming_df.filter(F.col("id").isNotNull())
    latest_df = table.manifest.buckets.deal(
        incoming_df.groupBy("id").agg(F.max(version).alias("new"))
    )
    # Bucketing avoids shuffling stored rows. The Bloom filter drops most before the join's sort.
    stored_df = KeyFilter.of(incoming_df, "id").passing(
        table.read_folders(table.manifest.folders)
    )
    current_df = stored_df.groupBy("id").agg(F.max(version).alias("displaced"))
    newer_df = latest_df.join(current_df, "id", "left").filter(
        old.isNull() | (new > old)
    )
    return newer_df.select("id", "new.*", old)
