"""Data quality metrics for sessions: duplicate ids, nulls and negative values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from practice_marts.models.cleansed import event_date
from practice_marts.operators.skew import HotKeys


def repeated_ids(sessions: DataFrame) -> DataFrame:
    """Summarize each duplicated id. Multiple distinct rows indicate edits, not just exact copies."""

    def aggregate_by_id(df: DataFrame) -> DataFrame:
        versions = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        return (
            versions.select("id", "copies", event_date())
            .groupBy("id")
            .agg(
                F.sum("copies").alias("row_count"),
                F.count("*").alias("distinct_rows"),
                F.count_distinct("event_date").alias("distinct_dates"),
                F.min("event_date").alias("first_date"),
                F.max("event_date").alias("last_date"),
            )
        )

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        # Most ids are unique, and dropping them with one sort is cheaper than three aggregations.
        is_duplicate = F.count("*").over(Window.partitionBy("id")) > 1
        return aggregate_by_id(
            df.withColumn("repeats", is_duplicate).filter("repeats").drop("repeats")
        )

    id_stats = HotKeys.of(sessions, "id").per_key(
        sessions, gathered=aggregate_duplicates, crowded=aggregate_by_id
    )
    return id_stats.filter(F.col("row_count") > 1)


def faults_by_day(raw: DataFrame) -> DataFrame:
    """Count each type of fault per event date. Rows with a null date form their own group."""
    conditions = {
        "row_count": F.lit(True),
        "null_ids": F.col("id").isNull(),
        "null_user_ids": F.col("user_id").isNull(),
        "null_mantra_names": F.col("mantra_name").isNull(),
        "negative_counts": F.col("count") < 0,
        "negative_durations": F.col("duration_minutes") < 0,
    }
    counts_per_id = raw.groupBy(event_date(), "id").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return counts_per_id.groupBy("event_date").agg(
        *(F.sum(name).alias(name) for name in conditions),
        F.count_if(F.col("id").isNotNull() & (F.col("row_count") > 1)).alias(
            "duplicate_ids"
        ),
    )


def estimate_fault_rates(sessions: DataFrame, rate: float, seed: int) -> DataFrame:
    """Estimate each fault's share of rows, sampling every row with probability ``rate``."""
    conditions = {
        **{
            f"null_{name}": F.col(name).isNull()
            for name in ("user_id", "mantra_name", "count", "duration_minutes")
        },
        "negative_count": F.col("count") < 0,
    }
    totals = sessions.sample(float(rate), seed).agg(
        F.count("*").alias("sample_rows"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return totals.unpivot(
        "sample_rows", list(conditions), "check_name", "failed_rows"
    ).select(
        "check_name",
        "sample_rows",
        "failed_rows",
        F.try_divide("failed_rows", "sample_rows").alias("estimated_share"),
    )
