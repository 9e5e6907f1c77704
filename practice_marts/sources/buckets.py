"""Read and write bucketed files, so joins and aggregations on the bucket key avoid a shuffle.

Spark only supports bucketing through its catalog, so an external table is registered temporarily
while a write runs or a read is planned. Dropping the table leaves the files intact.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from practice_marts.sources.files import HadoopFileSystem
from practice_marts.sources.statements import (
    format_column_definitions,
    quoted_name,
    quote_string_literal,
)

BUCKETS_SETTING = "spark.practice_marts.buckets"


class BucketSpec(NamedTuple):
    """The bucket column and bucket count. The count is fixed for the lifetime of a table."""

    column: str
    number: int

    @classmethod
    def for_new_table(cls, spark: SparkSession, column: str) -> BucketSpec:
        shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        return cls(column, int(spark.conf.get(BUCKETS_SETTING, shuffle_partitions)))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the bucket column into one partition per bucket."""
        return df.repartition(self.number, self.column)

    def write(self, bucketed_df: DataFrame, folder: str, file_format: str) -> None:
        spark = bucketed_df.sparkSession
        writer = bucketed_df.write.bucketBy(self.number, self.column)
        with _temporary_table(spark) as name:
            writer.saveAsTable(
                name, file_format, path=HadoopFileSystem(spark).qualified(folder)
            )

    def read(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        file_format: str,
        schema: StructType,
    ) -> DataFrame:
        """Read ``folders`` with one task per bucket. They must share a parent directory."""
        basenames = ",".join(map(posixpath.basename, folders))
        path_glob = f"{HadoopFileSystem(spark).qualified(posixpath.dirname(folders[0]))}/{{{basenames}}}"
        with _temporary_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({format_column_definitions(schema)}) USING {file_format} "
                f"CLUSTERED BY ({quoted_name(self.column)}) INTO {self.number} BUCKETS "
                f"LOCATION {quote_string_literal(path_glob)}"
            )
            return spark.table(name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.practice_marts_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
