"""Set operations on DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def distinct_except(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``other_df``, using null-safe equality.

    SQL's EXCEPT joins first, which skews one task when a row has many duplicates. This uses a
    single shuffle and deduplicates map-side through partial aggregation.
    """
    return (
        df.withColumn("_is_new", F.lit(True))
        .unionByName(other_df.withColumn("_is_new", F.lit(False)))
        .groupBy(*df.columns)
        .agg(F.bool_and("_is_new").alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
