"""Daily and hourly ingestion volume monitoring."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from practice_marts.functions.times import explode_date_range, truncate_to_hour
from practice_marts.models import CLEANSED

BASELINE_DAYS = 7
LATE_AFTER = timedelta(hours=24)


def volume_alerts(raw: DataFrame, factor: float = 2) -> DataFrame:
    """Compare each load date's row count with the median of the preceding seven days.

    A day is 'low' or 'high' if it deviates by a ratio above ``factor``. Empty days are included.
    """
    load_date = F.col("load_date")
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    # These unpartitioned windows process only one row per date.
    date_window = Window.orderBy("load_date")
    non_empty_days = (
        raw.filter(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("load_date"))
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "quiet_until",
            F.coalesce(F.date_sub(F.lead(load_date).over(date_window), 1), load_date),
        )
    )
    all_days = non_empty_days.withColumn(
        "date", explode_date_range(load_date, F.col("quiet_until"))
    ).select(
        F.col("date").alias("load_date"),
        F.when(F.col("date") == load_date, row_count).otherwise(0).alias("row_count"),
    )
    trailing_counts = F.sort_array(
        F.collect_list(row_count).over(date_window.rowsBetween(-BASELINE_DAYS, -1))
    )
    median = F.when(
        F.size(trailing_counts) == BASELINE_DAYS,
        F.get(trailing_counts, BASELINE_DAYS // 2),
    )
    alert = (
        F.when(baseline.isNull(), "unknown")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("normal")
    )
    return all_days.withColumn("baseline", median).withColumn("alert", alert)


def feed_by_hour(raw: DataFrame) -> DataFrame:
    """Compute volume and data quality metrics per load hour for batch or streaming input."""
    has_null_key = F.greatest(*(F.col(name).isNull() for name in CLEANSED.not_null))
    is_late = F.col("created_at") - F.col("recitation_timestamp") >= F.lit(LATE_AFTER)
    return raw.groupBy(truncate_to_hour("created_at").alias("load_hour")).agg(
        F.count("*").alias("row_count"),
        F.max("created_at").alias("latest_record_time"),
        F.count_if(has_null_key).alias("null_key_rows"),
        F.count_if(F.col("count") < 0).alias("negative_rows"),
        F.count_if(is_late).alias("late_rows"),
    )
