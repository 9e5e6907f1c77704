"""Replay historical data through a streaming job to bootstrap or test it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from practice_marts.functions.times import time_literal
from practice_marts.session import new_scratch_path
from practice_marts.sources.files import HadoopFileSystem
from practice_marts.sources.warehouse import Warehouse
from practice_marts.streaming.runner import StreamOptions, read_parquet_stream

StreamingJob = Callable[[DataFrame, Warehouse, StreamOptions], StreamingQuery]

# Column holding the index of the delivery in which each row is replayed.
DELIVERY_COLUMN = "delivery"


def assign_deliveries(
    df: DataFrame, arrival_column: str, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Add a zero-based ``delivery`` index that increments at each cutoff. Null times go last."""
    cutoff_exprs = (
        F.when(F.col(arrival_column) < time_literal(cutoff), index)
        for index, cutoff in enumerate(sorted(cutoffs))
    )
    return df.withColumn(
        DELIVERY_COLUMN, F.coalesce(*cutoff_exprs, F.lit(len(cutoffs)))
    )


def replay(job: StreamingJob, warehouse: Warehouse, df: DataFrame) -> None:
    """Replay ``df`` in ``delivery`` order, resuming ``job`` from its checkpoint each time."""
    spark = warehouse.spark
    schema = df.drop(DELIVERY_COLUMN).schema
    fs = HadoopFileSystem(spark)
    replay_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{replay_dir}/waiting"
    landing_dir = f"{replay_dir}/landing"
    options = StreamOptions(f"{replay_dir}/progress")

    df.write.parquet(staging_dir, partitionBy=DELIVERY_COLUMN)
    deliveries = (
        name for name in fs.names(staging_dir) if name.startswith(DELIVERY_COLUMN)
    )
    for name in sorted(
        deliveries, key=lambda name: int(name.removeprefix(f"{DELIVERY_COLUMN}="))
    ):
        fs.move_into(f"{staging_dir}/{name}", landing_dir)
        job(
            read_parquet_stream(spark, landing_dir, schema), warehouse, options
        ).awaitTermination()
