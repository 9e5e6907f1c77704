"""Aggregate expressions that support partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null ``value_col`` with the highest ``count_col``, or the smallest on ties."""
    ranked = F.struct(
        (-F.col(count_col)).alias("rank"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), ranked))["value"]


def smoothed_mean(value: Column, prior_rows: float) -> Column:
    """Return the mean of ``value``, smoothed with ``prior_rows`` pseudo-observations of zero.

    Small groups shrink toward zero, while large groups approach their sample mean.
    """
    return F.coalesce(F.sum(value), F.lit(0.0)) / (F.count(value) + prior_rows)


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip ``value`` to the given bounds so outliers can't skew a mean. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
