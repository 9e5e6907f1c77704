"""A file-based warehouse of tables, organized into layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from practice_marts.intervals import Days
from practice_marts.operators.lookups import anti_join
from practice_marts.schemas import SESSIONS, TEXT, layout
from practice_marts.session import new_scratch_path, create_small_dataframe
from practice_marts.sources.buckets import BucketSpec
from practice_marts.sources.files import HadoopFileSystem
from practice_marts.sources.folds import Fold
from practice_marts.sources.manifest import Manifest
from practice_marts.sources.table import Table, TableNotFoundError


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    ``name`` has the form ``layer.table``. The table is partitioned by the date of ``time_column``,
    bucketed by ``bucket_column``, or neither. If set, ``fold`` merges appended rows with existing
    ones. ``internal`` columns are stored for the jobs that maintain the table and are excluded
    from ``Warehouse.read``.
    """

    name: str
    schema: StructType
    time_column: str | None = None
    internal: tuple[str, ...] = ()
    fold: Fold | None = None
    bucket_column: str | None = None

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's public columns."""
        return create_small_dataframe(spark, [], self.schema).drop(*self.internal)


RAW = TableSpec("raw.sessions", SESSIONS, "recitation_timestamp")
# The raw table in arrival order: appends avoid a shuffle, but date filters need a full scan.
UNPARTITIONED_RAW = TableSpec(RAW.name, SESSIONS)
# Accounts that must never be re-ingested, stored as hashes so that their IDs are not retained.
ERASED_ACCOUNTS = TableSpec("reports.erased_accounts", layout(account_digest=TEXT))


def account_digest() -> Column:
    return F.sha2("user_id", 256).alias("account_digest")


@dataclass(frozen=True)
class Warehouse:
    """Manages the tables under ``root``. Layers and tables are created on first write.

    Erased accounts are filtered out of every write to a table with a ``user_id`` column.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the directory of the table named ``layer.table``."""
        return f"{self.root.rstrip('/')}/{name.replace('.', '/')}"

    def has(self, name: str) -> bool:
        return Table.exists(self.spark, self.path(name))

    def table(self, spec: TableSpec) -> Table:
        """Open the latest version of a table, creating it from ``spec`` if it does not exist."""
        try:
            return self.open(spec.name)
        except TableNotFoundError:
            self._create(spec)
            return self.open(spec.name)

    def open(self, name: str) -> Table:
        """Open the latest version of an existing table."""
        return Table.open(self.spark, self.path(name), admit=self._admit)

    def read(self, spec: TableSpec, days: Days = None) -> DataFrame:
        """Read a table's public columns. Raise ``TableNotFoundError`` if it does not exist."""
        return self.open(spec.name).read(days).drop(*spec.internal)

    def table_names(self) -> list[str]:
        """List the names of all existing tables."""
        fs = HadoopFileSystem(self.spark)
        names = (
            f"{layer}.{table}"
            for layer in fs.names(self.root)
            for table in fs.names(self.path(layer))
        )
        return [name for name in names if Table.exists(self.spark, self.path(name))]

    def register_views(self) -> None:
        """Register the current version of each table as a temporary view named ``layer_table``."""
        for name in self.table_names():
            self.open(name).read().createOrReplaceTempView(name.replace(".", "_"))

    def _create(self, spec: TableSpec) -> None:
        buckets = spec.bucket_column and BucketSpec.for_new_table(
            self.spark, spec.bucket_column
        )
        manifest = Manifest(
            spec.schema, spec.time_column, self.file_format, spec.fold, buckets
        )
        Table.create(self.spark, self.path(spec.name), manifest)

    def _admit(self, df: DataFrame) -> DataFrame:
        if "user_id" not in df.columns or not self.has(ERASED_ACCOUNTS.name):
            return df
        hashed_df = df.select("*", account_digest())
        filtered_df = anti_join(hashed_df, self.read(ERASED_ACCOUNTS), "account_digest")
        return filtered_df.drop("account_digest")
