"""Flat Arrow files that executors fetch once and memory-map.

All tasks on a node share one copy, only the pages in use occupy memory, and the cost of opening a
file is independent of its size.
"""

from __future__ import annotations

import posixpath

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from practice_marts.session import write_shared_file


def serialize_table(table: pa.Table) -> bytes:
    """Serialize ``table`` to the Arrow IPC file format as a single record batch."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def distribute_file(spark: SparkSession, label: str, content: bytes) -> str:
    """Distribute a file to all executors, including those that start later, and return its name."""
    path = write_shared_file(spark, label, ".arrow", content)
    spark.sparkContext.addFile(path)
    return posixpath.basename(path)


def map_file(name: str) -> pa.RecordBatch | None:
    """Memory-map a distributed file within a task and return its record batch, or None if empty."""
    reader = pa.ipc.open_file(pa.memory_map(SparkFiles.get(name)))
    return reader.get_batch(0) if reader.num_record_batches else None
