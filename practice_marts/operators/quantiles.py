"""Deterministic quantiles that are independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def binned_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    step: float,
    **measures: Column,
) -> DataFrame:
    """Compute per-key quantiles of each measure after rounding it to a multiple of ``step``.

    Returns ``keys`` plus a ``NAME_quantiles`` array and ``NAME_values`` non-null count per measure.
    Only histograms are shuffled, so each measure must span a limited number of bins.
    """
    rounded = (
        (F.rint(value / step) * step).alias(name) for name, value in measures.items()
    )
    histograms = (
        rows.select(*keys, *rounded)
        .unpivot(list(keys), list(measures), "_measure", "_bin")
        .groupBy(*keys, "_measure", "_bin")
        .agg(F.count("_bin").alias("_rows"))
    )

    def build_aggregates(name: str) -> list[Column]:
        frequency = F.when(F.col("_measure") == name, F.col("_rows")).otherwise(0)
        return [
            F.percentile("_bin", list(probabilities), frequency).alias(
                f"{name}_quantiles"
            ),
            F.sum(frequency).alias(f"{name}_values"),
        ]

    return histograms.groupBy(*keys).agg(
        *(expr for name in measures for expr in build_aggregates(name))
    )
