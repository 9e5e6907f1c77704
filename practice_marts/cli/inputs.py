"""Helpers that resolve parsed CLI arguments to sources and tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from practice_marts.models.cleansed import extracts_to_sessions
from practice_marts.plans.build import Source, read_source
from practice_marts.sources.catalog import CatalogWarehouse, Target
from practice_marts.sources.listing import RegisteredWarehouse
from practice_marts.sources.table import Load, Table
from practice_marts.sources.warehouse import Warehouse


def get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Return the file-based warehouse specified by ``--warehouse``."""
    warehouse_cls = RegisteredWarehouse if args.listed else Warehouse
    return warehouse_cls(spark, args.warehouse, args.file_format)


def get_table(spark: SparkSession, args: Namespace) -> Table:
    """Open the latest version of the requested table."""
    return get_warehouse(spark, args).open(args.table)


def get_target(spark: SparkSession, args: Namespace) -> Target:
    """Return the file-based warehouse or catalog that the models are written to."""
    if args.catalog:
        return CatalogWarehouse(
            spark, args.catalog, args.table_format, dict(args.property)
        )
    return get_warehouse(spark, args)


def get_source(spark: SparkSession, args: Namespace) -> Source:
    """Return the raw session source: a catalog table, a warehouse table or Parquet files."""
    if args.catalog_table:
        source = spark.table(args.catalog_table)
    elif Table.exists(spark, args.source):
        source = Table.open(spark, args.source)
    else:
        source = spark.read.parquet(args.source)
    return extracts_to_sessions(read_source(source)) if args.pull_layout else source


def get_delivery_load(args: Namespace) -> Load:
    """Return the load record that marks the input folder as ingested, making reruns idempotent."""
    return Load(f"delivery {args.folder}")
