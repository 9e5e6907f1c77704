"""Write-audit-publish: readers only see date partitions that pass the audit."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_marts.functions.times import safe_to_date
from practice_marts.models import DAILY
from practice_marts.session import create_small_dataframe
from practice_marts.sources.days import parse_partition_date
from practice_marts.sources.warehouse import Warehouse

QUARANTINED_DAYS = replace(DAILY.table, name="quarantine.daily")


def publish_passing_days(warehouse: Warehouse, daily_df: DataFrame) -> DataFrame:
    """Stage and audit ``daily_df``, publish dates with no failing rows and quarantine the rest.

    A quarantined date keeps its previously published data. Returns the audit result for each
    staged date, with the number of rows now visible to readers.
    """
    daily_table = warehouse.table(DAILY.table)
    staged = daily_table.staging.write(daily_df)
    day = safe_to_date("event_date").alias("event_date")
    violates_not_null = F.greatest(*(F.col(name).isNull() for name in DAILY.not_null))
    audit_df = (
        daily_table.read_folders(staged.folders)
        .groupBy(day)
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_if(violates_not_null).alias("failing_rows"),
        )
        .withColumn("published", F.col("failing_rows") == 0)
    )
    results = [row.asDict() for row in audit_df.collect()]
    passing_counts = {
        row["event_date"]: row["staged_rows"] for row in results if row["published"]
    }

    failed_folders = [
        folder
        for folder in staged.folders
        if parse_partition_date(folder) not in passing_counts
    ]
    warehouse.table(QUARANTINED_DAYS).replace_days(
        daily_table.read_folders(failed_folders), staged.days, arranged=True
    )
    daily_table.publish(
        replace(staged, rows=sum(passing_counts.values())), set(passing_counts)
    )

    visible_counts_df = (
        daily_table.read(staged.days)
        .groupBy(day)
        .agg(F.count("*").alias("visible_rows"))
    )
    return (
        create_small_dataframe(warehouse.spark, results, audit_df.schema)
        .join(visible_counts_df, "event_date", "left")
        .fillna(0, ["visible_rows"])
    )
