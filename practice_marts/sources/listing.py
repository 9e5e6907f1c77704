"""A warehouse whose tables are registered in the Spark catalog under three-part names.

No table format library is required. Each table is exposed as a view of its current version, which
any catalog client can query. The view is backed by an external table with one partition per data
folder. A commit adds its partitions and then updates the view, so clients see commits atomically.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from practice_marts.session import new_scratch_path
from practice_marts.sources.compaction import merge_deltas
from practice_marts.sources.files import HadoopFileSystem
from practice_marts.sources.statements import (
    format_column_definitions,
    quoted_name,
    quote_table_name,
    quote_string_literal,
)
from practice_marts.sources.table import Table, TableNotFoundError
from practice_marts.sources.warehouse import Warehouse

_PATH = "practice_marts.path"
_VERSION = "practice_marts.version"


@dataclass(frozen=True)
class RegisteredWarehouse(Warehouse):
    """A warehouse that registers ``layer.table`` as ``catalog.layer.table`` plus ``suffix``.

    The views can't merge deltas on read, so deltas are merged into the base data on every commit.
    """

    catalog: str = "spark_catalog"
    suffix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> RegisteredWarehouse:
        """Create an empty warehouse with a unique table name suffix."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            suffix=f"_{uuid.uuid4().hex[:12]}",
        )

    def full_name(self, name: str) -> str:
        return name if name.count(".") == 2 else f"{self.catalog}.{name}{self.suffix}"

    def open(self, name: str) -> Table:
        """Open the latest version of an existing table by fully qualified name or ``layer.table``.

        Repairs the catalog entry if a job stopped after committing but before registering.
        """
        full_name = self.full_name(name)
        expected_path = HadoopFileSystem(self.spark).qualified(self.path(name))
        properties = _get_table_properties(self.spark, full_name)
        path = properties.get(_PATH, expected_path)
        if not Table.exists(self.spark, path):
            raise TableNotFoundError(f"there is no table {full_name}")
        if name != full_name and path != expected_path:
            raise ValueError(
                f"{full_name} is the table at {path}, not that of {self.root}"
            )
        table = Table.open(
            self.spark, path, self._admit, partial(_register_latest_version, full_name)
        )
        if properties.get(_VERSION) != str(table.version):
            _register_latest_version(full_name, table)
        return table


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a registered table's properties, or an empty dict if the name is unused.

    Raises for tables not registered by this package, so they are never replaced.
    """
    if not spark.catalog.tableExists(quote_table_name(name)):
        return {}
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {quote_table_name(name)}").collect()
    )
    if _PATH not in properties:
        raise ValueError(f"the name {name} is taken by a table of someone else's")
    return properties


def _register_latest_version(name: str, table: Table) -> None:
    """Register the latest table version under ``name``, repeating after concurrent commits."""
    if table.unsettled_days:
        merge_deltas(table)
        return
    _create_or_alter_view(name, table)
    latest = Table.open(
        table.spark, table.path, announce=partial(_register_latest_version, name)
    )
    if latest.version > table.version:
        _register_latest_version(name, latest)


def _create_or_alter_view(name: str, table: Table) -> None:
    spark, schema = table.spark, table.manifest.schema
    view = quote_table_name(name)
    backing_table = quote_table_name(f"{name}_files")
    if not all(map(table.owns, table.manifest.folders)):
        raise ValueError(
            f"{table.path} has attached folders; compact it before it is listed"
        )

    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_table_name(name.rpartition('.')[0])}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {backing_table} ({format_column_definitions(schema)}, data_folder STRING) "
        f"USING {table.manifest.file_format} PARTITIONED BY (data_folder) "
        f"LOCATION {quote_string_literal(table.path)}"
    )
    existing_columns = spark.table(backing_table).columns
    if new_fields := [field for field in schema if field.name not in existing_columns]:
        spark.sql(
            f"ALTER TABLE {backing_table} ADD COLUMNS ({format_column_definitions(new_fields)})"
        )

    locations = {
        quote_string_literal(
            hashlib.sha256(folder.encode()).hexdigest()[:32]
        ): table.locate(folder)
        for folder in table.manifest.folders
    }
    partition_specs = " ".join(
        f"PARTITION (data_folder = {partition_value}) LOCATION {quote_string_literal(location)}"
        for partition_value, location in locations.items()
    )
    if partition_specs:
        spark.sql(f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {partition_specs}")

    columns = ", ".join(map(quoted_name, schema.names))
    partition_values = ", ".join(locations) or "NULL"
    view_query = f"SELECT {columns} FROM {backing_table} WHERE data_folder IN ({partition_values})"
    properties = f"('{_PATH}' = {quote_string_literal(table.path)}, '{_VERSION}' = '{table.version}')"
    if spark.catalog.tableExists(view):
        spark.sql(f"ALTER VIEW {view} AS {view_query}")
        spark.sql(f"ALTER VIEW {view} SET TBLPROPERTIES {properties}")
    else:
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view} TBLPROPERTIES {properties} AS {view_query}"
        )
