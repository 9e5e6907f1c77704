"""Column profiling: null counts, distinct counts and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from practice_marts.operators.sets import union_all
from practice_marts.schemas import TEXT

_SKETCH_MERGE_GROUPS = 256


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column.

    Each column is grouped separately in its native type. With columnar files, this reads every
    value once and shuffles less data than unpivoting all columns.
    """
    return union_all(_profile_column(rows, field) for field in rows.schema)


def _profile_column(rows: DataFrame, field: StructField) -> DataFrame:
    value = F.col("value")
    frequency = F.col("frequency")

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, frequency)), F.lit(0))

    is_text = field.dataType == TEXT
    value_counts = rows.groupBy(F.col(field.name).alias("value")).agg(
        F.count("*").alias("frequency")
    )
    return value_counts.agg(
        F.lit(field.name).alias("column_name"),
        count_where(F.lit(True)).alias("row_count"),
        count_where(value.isNull()).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.coalesce(F.max(F.when(value.isNotNull(), frequency)), F.lit(0)).alias(
            "top_frequency"
        ),
        (count_where(value == "") if is_text else F.lit(None).cast("long")).alias(
            "empty_count"
        ),
        (F.max(F.length(value)) if is_text else F.lit(None).cast("int")).alias(
            "max_length"
        ),
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find values of string ``columns`` that occur in at least ``share`` of rows, in one pass.

    All such values are returned, and none with less than half that share. Only frequent-item
    sketches are shuffled; they are sized to keep the error below a quarter of ``share``.
    """
    # A sketch that tracks m values has a count error of at most 3.5 / m of its input rows.
    max_tracked = math.ceil(16 / share)
    # At most 2 / share values can reach half the share. Add one for null, which is also counted.
    top_k = math.ceil(2 / share) + 1
    unpivoted_df = rows.unpivot([], list(columns), "column_name", "key_value")
    # Merge in two stages so that no single task receives a sketch from every other task.
    partial_sketches = (
        unpivoted_df.withColumn(
            "merge_group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS
        )
        .groupBy("column_name", "merge_group")
        .agg(
            F.count("*").alias("all_rows"),
            F.expr(f"approx_top_k_accumulate(key_value, {max_tracked})").alias(
                "sketch"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("all_rows").alias("all_rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    return (
        merged_sketches.select(
            "*", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.75 * share * F.col("all_rows"))
        )
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("approx_rows"),
        )
    )
