"""Skew-tolerant deduplication, top-N selection and row numbering per key.

Sort order is ascending with nulls first, and strings are compared by code point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from practice_marts.operators.skew import HotKeys
from practice_marts.session import materialize


def greatest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key when sorted by ``order_by``, breaking ties on other columns.

    Uses an aggregation so that each task shuffles only one candidate per key.
    """
    greatest = df.groupBy(key).agg(
        F.max(F.struct(*_order_with_tiebreakers(df, key, order_by))).alias("_row")
    )
    return greatest.select(key, "_row.*").select(*df.columns)


def exclude_greatest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows dropped by ``greatest_per_key``, including duplicates of the retained row.

    Hot keys are ranked in two stages: within each input partition, then across each partition's
    top row. This avoids overloading a single task, even with many exact duplicates.
    """
    descending = [F.desc(name) for name in _order_with_tiebreakers(df, key, order_by)]
    final_bucket = F.lit(-1)

    def is_top_row(*extra_keys: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(key, *extra_keys).orderBy(*descending)
            )
            == 1
        )

    def rank_single_stage(unskewed_df: DataFrame) -> DataFrame:
        return unskewed_df.withColumn("_chosen", is_top_row())

    def rank_two_stage(skewed_df: DataFrame) -> DataFrame:
        return (
            skewed_df.withColumn("_heat", F.spark_partition_id())
            .withColumn(
                "_heat",
                F.when(is_top_row("_heat"), final_bucket).otherwise(F.col("_heat")),
            )
            .withColumn(
                "_chosen", is_top_row("_heat") & (F.col("_heat") == final_bucket)
            )
            .drop("_heat")
        )

    ranked = HotKeys.of(df, key).per_key(df, rank_single_stage, rank_two_stage)
    return ranked.filter(~F.col("_chosen")).drop("_chosen")


def top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with their 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so even a hot key shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= count)


def number_distinct_rows(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Assign a 1-based ``position`` to the distinct rows of each non-null key.

    ``following`` is a struct holding the first ``order_by`` column of the key's next row, or
    null for the last row. Hot keys are range-partitioned and numbered in parallel.
    """
    return HotKeys.of(df, key).per_key(
        df,
        lambda unskewed_df: _number_within_keys(
            unskewed_df.distinct(), [key], order_by
        ),
        lambda skewed_df: _number_in_slices(skewed_df.distinct(), key, order_by),
    )


def _order_with_tiebreakers(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> list[str]:
    return [
        *order_by,
        *(name for name in df.columns if name != key and name not in order_by),
    ]


def _number_within_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "following": F.lead(F.struct(order_by[0])).over(window),
        }
    )


def _number_in_slices(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both readers the same partitions.
    partitioned = materialize(
        df.repartitionByRange(key, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
    partition_window = Window.partitionBy(key).orderBy("_slice")
    # Safe to broadcast: the row count is at most the number of hot keys plus shuffle partitions.
    partition_offsets = (
        partitioned.groupBy(key, "_slice")
        .agg(F.count("*").alias("_rows"), F.min(F.struct(order_by[0])).alias("_first"))
        .select(
            key,
            "_slice",
            (F.sum("_rows").over(partition_window) - F.col("_rows")).alias(
                "_rows_before"
            ),
            F.lead("_first").over(partition_window).alias("_next_first"),
        )
    )
    return (
        _number_within_keys(partitioned, [key, "_slice"], order_by)
        .join(F.broadcast(partition_offsets), [key, "_slice"])
        .withColumns(
            {
                "position": F.col("position") + F.col("_rows_before"),
                "following": F.coalesce("following", "_next_first"),
            }
        )
        .drop("_slice", "_rows_before", "_next_first")
    )
