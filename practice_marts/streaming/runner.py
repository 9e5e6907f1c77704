"""Run streaming queries that apply each micro-batch to tables exactly once."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from practice_marts.sources.table import Load


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as '1 minute', the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files under ``path``, optionally limited to ``batch_bytes`` per trigger."""
    read_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.load(
        path, "parquet", schema, recursiveFileLookup=True, **read_options
    )


def start_foreach_batch(
    stream: DataFrame,
    options: StreamOptions,
    process_batch: Callable[[DataFrame, Load], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``stream``, calling ``process_batch`` with each micro-batch and its ``Load``.

    Spark retries interrupted batches. A retry gets the same ``Load``, which tables use as an
    idempotency key to skip batches they have already committed.
    """
    query_id: Future[str] = Future()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, Load(f"stream {query_id.result()}", batch_id))

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
        .foreachBatch(on_batch)
        .start()
    )
    query_id.set_result(query.id)
    return query
