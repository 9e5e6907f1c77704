"""Spark session helpers and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import io
import sys
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from practice_marts.sources.files import HadoopFileSystem

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_PARALLEL_JOBS = 8

# Casts must fail on invalid values, and writes rely on AQE to split skewed date partitions.
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}

# Without its native library, Hadoop spawns a process per local file; vfork keeps that cheap.
_VFORK_JAVA_OPTION = (
    " -Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)

# Local mode only; on a cluster, tuning is left to the cluster configuration.
_SINGLE_MACHINE_DEFAULTS = {
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC" + _VFORK_JAVA_OPTION,
    "spark.sql.shuffle.partitions": "8",
    # Even small tables write one file per date, which is faster when spread across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Listing a few thousand partitions on local disk is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Micro-batches and loop iterations repeat the same plans, so reuse their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the project defaults; if ``master`` is omitted, spark-submit sets it."""
    conf = dict(_DEFAULTS)
    if master is not None:
        conf["spark.master"] = master
        if _is_single_machine(master):
            conf |= _SINGLE_MACHINE_DEFAULTS
    conf |= overrides or {}
    return SparkSession.builder.appName("practice-marts").config(map=conf).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so the result survives executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed.

    Does nothing if it was loaded from an archive, which spark-submit has already distributed.
    """
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in package_dir.rglob("*.py"):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        spark.sparkContext.addPyFile(
            write_shared_file(spark, "library", ".zip", buffer.getvalue())
        )


def write_shared_file(
    spark: SparkSession, prefix: str, suffix: str, content: bytes
) -> str:
    """Write ``content`` to a new file in the shared checkpoint directory and return its path."""
    fs = HadoopFileSystem(spark)
    path = fs.qualified(new_scratch_path(spark, prefix) + suffix)
    fs.write_new(path, content)
    return path


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and it needs no Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not _is_single_machine(sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="practice-marts-"))
    return sc.getCheckpointDir()


def _is_single_machine(master: str) -> bool:
    return master == "local" or master.startswith("local[")
