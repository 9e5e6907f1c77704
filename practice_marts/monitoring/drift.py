"""Schema drift and distribution drift detection for application data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from practice_marts.functions.payloads import parse_json_map, json_type
from practice_marts.functions.times import period_start
from practice_marts.schemas import SESSIONS


def profile_field_drift(messages: DataFrame) -> DataFrame:
    """Profile top-level fields and JSON types in parseable payloads, with first/last seen times.

    Redelivered messages and duplicate field names within a payload are counted once.
    """
    fields = (
        messages.distinct()
        .select("received_at", parse_json_map(F.col("payload")).alias("fields"))
        .withColumn(
            "field_name", F.explode_outer(F.array_distinct(F.map_keys("fields")))
        )
        .filter(F.col("field_name").isNotNull())
    )
    value = F.try_element_at("fields", "field_name")
    return (
        fields.groupBy("field_name", json_type(value).alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(SESSIONS.names))
    )


def weekly_value_drift(raw: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Detect drift in counts, durations and start hours between consecutive ingestion weeks.

    This catches issues that row-level checks miss, such as a release sending seconds as minutes.
    ``moved_share`` is the total variation distance between the two weeks' histograms. A week is
    flagged as ``drifted`` if that exceeds the sampling noise by more than ``tolerance``.
    """
    bins = {
        "count": _magnitude_bin(F.col("count")),
        "duration_minutes": _magnitude_bin(F.col("duration_minutes")),
        "start_hour": F.hour("recitation_timestamp"),
    }
    week_keys = ("measure", "week_start")
    histograms = (
        raw.filter(F.col("created_at").isNotNull())
        .withColumns({"week_start": period_start("created_at", "week"), **bins})
        .unpivot("week_start", list(bins), "measure", "bin")
        .groupBy(*week_keys, "bin")
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "share", F.col("rows") / F.sum("rows").over(Window.partitionBy(*week_keys))
        )
    )
    # Emit each histogram twice: for its own week and as the baseline for the next.
    shift = F.col("shift")
    sampling_noise = F.sqrt(F.col("bins") / F.least("row_count", "previous_rows"))
    return (
        histograms.withColumn("shift", F.explode(F.lit([0, 7])))
        .withColumn("week_start", F.date_add("week_start", shift))
        .groupBy(*week_keys, "bin")
        .agg(
            F.sum(F.when(shift == 0, F.col("rows"))).alias("rows"),
            F.sum(F.when(shift > 0, F.col("rows"))).alias("previous_rows"),
            F.sum(F.when(shift == 0, F.col("share")).otherwise(-F.col("share"))).alias(
                "share"
            ),
        )
        .groupBy(*week_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("previous_rows").alias("previous_rows"),
            F.round(F.sum(F.abs("share")) / 2, 9).alias("moved_share"),
            F.count("*").alias("bins"),
        )
        .dropna()
        .withColumn("drifted", F.col("moved_share") > tolerance + sampling_noise)
        .drop("bins")
    )


def _magnitude_bin(value: Column) -> Column:
    """Bin values by power of two, with separate bins for zero, negative values and null."""
    return F.when(value > 0, F.length(F.bin(value))).otherwise(
        F.signum(value).cast("int")
    )
