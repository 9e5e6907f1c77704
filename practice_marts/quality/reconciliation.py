"""Reconcile session data across sources and warehouse layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.models import CLEANSED, DAILY, SUMMARY, Model
from practice_marts.models.cleansed import event_date
from practice_marts.operators.ranking import greatest_per_key
from practice_marts.operators.sets import union_all
from practice_marts.schemas import VERSION_ORDER
from practice_marts.sources.catalog import Target
from practice_marts.sources.warehouse import TableSpec


def find_daily_mismatches(**sides: DataFrame) -> DataFrame:
    """Return the daily groups whose session count or total count differs between two named sides.

    Each side has the daily mart's grain, ``recitation_count`` and ``total_count``. The metrics are
    returned as ``NAME_sessions`` and ``NAME_count``, which are null where that side lacks the
    group. The sides are unioned and grouped, which matches null keys and needs a single shuffle.
    """
    (left_name, left_df), (right_name, right_df) = sides.items()

    def prefix_metrics(name: str, df: DataFrame) -> DataFrame:
        return df.select(
            *DAILY.grain,
            F.col("recitation_count").alias(f"{name}_sessions"),
            F.col("total_count").alias(f"{name}_count"),
        )

    def metric_matches(metric: str) -> Column:
        return F.col(f"{left_name}_{metric}").eqNullSafe(
            F.col(f"{right_name}_{metric}")
        )

    metrics = [f"{name}_{metric}" for metric in ("sessions", "count") for name in sides]
    return (
        prefix_metrics(left_name, left_df)
        .unionByName(prefix_metrics(right_name, right_df), allowMissingColumns=True)
        .groupBy(*DAILY.grain)
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .filter(~(metric_matches("sessions") & metric_matches("count")))
    )


def find_daily_drift(stored_daily: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the daily groups that differ from totals over the latest version of each session."""
    # Notes can be dropped: they only break ties between versions equal in every compared column.
    order_columns = [name for name in VERSION_ORDER if name != "notes"]
    expected_df = greatest_per_key(sessions.drop("notes"), "id", order_columns).select(
        "user_id",
        "mantra_name",
        event_date(),
        F.lit(1).alias("recitation_count"),
        F.col("count").alias("total_count"),
    )
    finding = (
        F.when(F.col("stored_sessions").isNull(), "missing")
        .when(F.col("expected_sessions").isNull(), "extra")
        .otherwise("different")
    )
    session_counts = ["stored_sessions", "expected_sessions"]
    return (
        find_daily_mismatches(stored=stored_daily, expected=expected_df)
        .select(
            *DAILY.grain,
            finding.alias("finding"),
            *session_counts,
            "stored_count",
            "expected_count",
        )
        .fillna(0, session_counts)
    )


def summarize_rebuild_changes(
    stored_daily: DataFrame, planned_daily: DataFrame
) -> DataFrame:
    """Summarize the effect of replacing the stored rows with the planned ones, per affected date.

    A group counts as changed if any published metric differs; ``processed_at`` is ignored.
    """
    ignored = {*DAILY.grain, *DAILY.table.internal, "processed_at"}
    metrics = F.struct(
        *(name for name in DAILY.table.schema.names if name not in ignored)
    )
    stored = F.col("stored")
    planned = F.col("planned")

    def pack_for_join(df: DataFrame, name: str) -> DataFrame:
        # Wrap the join keys in a struct to make the join null-safe.
        return df.select(F.struct(*DAILY.grain).alias("grain"), metrics.alias(name))

    def sum_deltas(metric: str) -> Column:
        return F.sum(F.zeroifnull(planned[metric]) - F.zeroifnull(stored[metric]))

    return (
        pack_for_join(stored_daily, "stored")
        .join(pack_for_join(planned_daily, "planned"), "grain", "full")
        .filter(~stored.eqNullSafe(planned))
        .groupBy("grain.event_date")
        .agg(
            F.count_if(stored.isNull()).alias("added_groups"),
            F.count_if(stored.isNotNull() & planned.isNotNull()).alias(
                "changed_groups"
            ),
            F.count_if(planned.isNull()).alias("removed_groups"),
            sum_deltas("recitation_count").alias("sessions_change"),
            sum_deltas("total_count").alias("count_change"),
        )
    )


def reconcile_extracts_with_log(extracts: DataFrame, raw: DataFrame) -> DataFrame:
    """Report whether each extracted session is in the raw log and which source is newer."""
    extract_df = extracts.select(
        "recitation_id", "updated_at", F.lit(True).alias("pulled")
    )
    log_df = raw.select("id", "updated_at", F.lit(False))
    is_extract = F.col("pulled")
    comparison_df = (
        extract_df.union(log_df)
        .filter(F.col("recitation_id").isNotNull())
        .groupBy("recitation_id")
        .agg(
            F.count_if(is_extract).alias("extract_rows"),
            F.count_if(~is_extract).alias("log_rows"),
            F.max(F.when(is_extract, F.col("updated_at"))).alias("extract_updated_at"),
            F.max(F.when(~is_extract, F.col("updated_at"))).alias("log_updated_at"),
        )
        .filter(F.col("extract_rows") > 0)
    )
    # Wrap the timestamps in structs so that null compares as the lowest value and equals null.
    extract_time = F.struct(F.col("extract_updated_at").alias("time"))
    log_time = F.struct(F.col("log_updated_at").alias("time"))
    finding = (
        F.when(F.col("log_rows") == 0, "missing_in_log")
        .when(extract_time > log_time, "log_behind")
        .when(extract_time < log_time, "log_ahead")
        .otherwise("in_step")
    )
    return comparison_df.select(
        "recitation_id", finding.alias("finding"), *comparison_df.columns[1:]
    )


def reconcile_layer_counts(
    raw: DataFrame, cleansed: DataFrame, daily: DataFrame
) -> DataFrame:
    """Report per event date whether the cleansed and daily counts match the usable raw rows."""
    is_usable = F.col("id").isNotNull() & F.col("recitation_timestamp").isNotNull()
    layer_counts = (
        raw.select(
            event_date(),
            F.lit(1).alias("raw_rows"),
            is_usable.cast("int").alias("usable_rows"),
        )
        .unionByName(
            cleansed.select(event_date(), F.lit(1).alias("cleansed_rows")),
            allowMissingColumns=True,
        )
        .unionByName(
            daily.select(
                "event_date", F.col("recitation_count").alias("daily_sessions")
            ),
            allowMissingColumns=True,
        )
    )
    usable_rows = F.col("usable_rows")
    return (
        layer_counts.groupBy("event_date")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in layer_counts.columns[1:]
            )
        )
        .withColumn(
            "balanced",
            (F.col("cleansed_rows") == usable_rows)
            & (F.col("daily_sessions") == usable_rows),
        )
    )


def count_rows_per_account(
    warehouse: Target, tables: Mapping[str, TableSpec]
) -> DataFrame:
    """Count the rows in ``tables`` per ``table_name`` and ``user_id``."""
    user_ids = union_all(
        warehouse.read(spec).select(F.lit(name).alias("table_name"), "user_id")
        for name, spec in tables.items()
    )
    return user_ids.groupBy("table_name", "user_id").agg(F.count("*").alias("rows"))


def repetitions(df: DataFrame) -> Column:
    """Return an expression that sums the repetitions in session or mart rows."""
    return F.sum("count" if "count" in df.columns else "total_count").alias(
        "total_count"
    )


def mantra_totals(df: DataFrame) -> DataFrame:
    """Return the row count and total repetitions per mantra for a table in any layer."""
    return df.groupBy("mantra_name").agg(
        F.count("*").alias("row_count"), repetitions(df)
    )


def table_totals(warehouse: Target) -> DataFrame:
    """Return the totals for each model's table. After a correct run, only ``row_count`` differs."""
    day = F.to_date("recitation_timestamp")

    def aggregate_totals(model: Model, **columns: Column) -> DataFrame:
        return (
            warehouse.read(model.table)
            .withColumns(columns)
            .agg(
                F.lit(model.name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.coalesce(F.sum("sessions"), F.lit(0)).alias("sessions"),
                F.sum("total_count").alias("total_count"),
                F.sum("total_duration_minutes").alias("total_duration_minutes"),
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
            )
        )

    cleansed = aggregate_totals(
        CLEANSED,
        sessions=F.lit(1),
        total_count=F.col("count"),
        total_duration_minutes=F.col("duration_minutes"),
        first_date=day,
        last_date=day,
    )
    daily = aggregate_totals(
        DAILY,
        sessions=F.col("recitation_count"),
        first_date=F.col("event_date"),
        last_date=F.col("event_date"),
    )
    summary = aggregate_totals(
        SUMMARY,
        sessions=F.col("total_recitations"),
        first_date=F.col("first_activity_date"),
        last_date=F.col("last_activity_date"),
    )
    return union_all([cleansed, daily, summary])
