"""Spark catalog tables, for clusters with a transactional table format such as Iceberg.

The table format handles commits, snapshots and schema evolution; this module only specifies
what to write. The nightly run, backfills and all checks support this warehouse type. To register
tables in a catalog without such a format, see the ``listing`` module.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from practice_marts.functions.times import is_within_dates
from practice_marts.intervals import Days
from practice_marts.schemas import SchemaMismatchError, layout, require_schema
from practice_marts.session import create_small_dataframe
from practice_marts.sources.days import PARTITION_COLUMN, partition_by_day
from practice_marts.sources.statements import (
    format_column_definitions,
    quoted_name,
    quote_table_name,
)
from practice_marts.sources.table import TableNotFoundError
from practice_marts.sources.warehouse import TableSpec, Warehouse


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table identified by its fully qualified name."""

    spark: SparkSession
    name: str
    time_column: str | None = None
    read_options: Mapping[str, str] = field(default_factory=dict)

    def read(self, days: Days = None) -> DataFrame:
        """Read the given dates, pruning all other partitions."""
        df = self.spark.read.options(**self.read_options).table(self.name)
        return df.filter(_partition_filter(days)).drop(PARTITION_COLUMN)

    def as_of(self, timestamp: datetime) -> CatalogTable:
        """Return a handle that reads the snapshot that was current at ``timestamp`` (UTC)."""
        return replace(
            self, read_options={"timestampAsOf": f"{timestamp.isoformat()}Z"}
        )

    def at_snapshot(self, snapshot_id: int) -> CatalogTable:
        """Return a handle that reads the given snapshot."""
        return replace(self, read_options={"versionAsOf": str(snapshot_id)})

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        metrics = Observation()
        self._fitted(df).observe(metrics, F.count("*").alias("rows")).write.insertInto(
            self.name
        )
        return metrics.get["rows"]

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the whole table with ``df`` and return the number of rows written."""
        return self.replace_days(df, None)

    def replace_days(self, df: DataFrame, days: Days, *, arranged: bool = False) -> int:
        """Overwrite the partitions for ``days`` with ``df``; dates with no new rows are cleared."""
        overwrite_filter = _partition_filter(days)
        in_range = F.assert_true(
            overwrite_filter, "rows lie outside the days to replace"
        ).isNull()
        self._fitted(df, arranged).filter(in_range).writeTo(self.name).overwrite(
            overwrite_filter
        )
        return self.read(days).count()

    def add_columns(self, **columns: DataType) -> None:
        """Add columns to the schema. They are null for existing rows."""
        column_ddl = format_column_definitions(layout(**columns))
        self.spark.sql(
            f"ALTER TABLE {quote_table_name(self.name)} ADD COLUMNS ({column_ddl})"
        )

    def drop_columns(self, *names: str) -> None:
        """Drop columns from the schema. Not supported by Spark's built-in file formats."""
        if self.time_column in names:
            raise SchemaMismatchError(f"can't drop {self.time_column}")
        column_list = ", ".join(map(quoted_name, names))
        self.spark.sql(
            f"ALTER TABLE {quote_table_name(self.name)} DROP COLUMNS ({column_list})"
        )

    def _fitted(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Align ``df`` to the table's column order, where the partition column may not be last."""
        require_schema(df, self.read().schema)
        partitioned_df = partition_by_day(df, self.time_column, arranged)
        return partitioned_df.select(*self.spark.table(self.name).columns)


@dataclass(frozen=True)
class CatalogWarehouse:
    """A warehouse backed by ``catalog``, with one namespace per layer.

    New tables are created with ``table_format`` and the given table ``properties``.
    """

    spark: SparkSession
    catalog: str
    table_format: str = "iceberg"
    properties: Mapping[str, str] = field(default_factory=dict)

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.catalog}.{name}")

    def table(self, spec: TableSpec) -> CatalogTable:
        """Return the table for ``spec``, creating it and its namespace if needed."""
        table = self._handle(spec)
        if not self.has(spec.name):
            self._create(table.name, spec)
        return table

    def read(self, spec: TableSpec, days: Days = None) -> DataFrame:
        """Read the table for ``spec`` without its internal columns. Raises if it doesn't exist."""
        if not self.has(spec.name):
            raise TableNotFoundError(f"there is no table {self.catalog}.{spec.name}")
        return self._handle(spec).read(days).drop(*spec.internal)

    def _handle(self, spec: TableSpec) -> CatalogTable:
        return CatalogTable(self.spark, f"{self.catalog}.{spec.name}", spec.time_column)

    def _create(self, name: str, spec: TableSpec) -> None:
        namespace = name.rpartition(".")[0]
        self.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:layer)", {"layer": namespace}
        )
        empty_df = create_small_dataframe(self.spark, [], spec.schema)
        writer = (
            partition_by_day(empty_df, spec.time_column)
            .writeTo(name)
            .using(self.table_format)
        )
        for key, value in self.properties.items():
            writer = writer.tableProperty(key, value)
        if spec.time_column:
            writer = writer.partitionedBy(F.col(PARTITION_COLUMN))
        writer.create()


# Any warehouse in which models can be built and checked.
Target = Warehouse | CatalogWarehouse


def read_or_empty(target: Target, spec: TableSpec, days: Days = None) -> DataFrame:
    """Read a table from ``target``, or return an empty DataFrame if it doesn't exist."""
    return (
        target.read(spec, days) if target.has(spec.name) else spec.no_rows(target.spark)
    )


def _partition_filter(days: Days) -> Column:
    if days is None:
        return F.lit(True)
    if None in days:
        return (
            is_within_dates(PARTITION_COLUMN, set(days) - {None})
            | F.col(PARTITION_COLUMN).isNull()
        )
    return is_within_dates(PARTITION_COLUMN, days)
