"""Date coverage, time span merging and gap detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from practice_marts.functions.times import safe_to_date, time_bucket
from practice_marts.operators.sets import union_all
from practice_marts.session import materialize

_MINUTE = timedelta(minutes=1)
_DAY = timedelta(days=1)


def count_rows_per_day(df: DataFrame, time_col: Column | str) -> dict[date | None, int]:
    """Count rows by the date of ``time_col``. The result size is bounded by the number of dates."""
    return dict(df.groupBy(safe_to_date(time_col)).count().collect())


def collect_distinct_days(df: DataFrame, time_col: str) -> set[date | None]:
    """Return the distinct dates in ``time_col``."""
    return set(count_rows_per_day(df, time_col))


def merge_spans(
    spans_df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    gap: timedelta,
    slot: timedelta,
) -> DataFrame:
    """Merge the spans of each key that are at most ``gap`` apart, and sum all other columns.

    ``slot`` is the time bucket size, and must be small enough that spans starting in the same
    bucket always merge. Those spans are combined by partial aggregation, so the subsequent sort
    sees at most one row per key and bucket, however skewed the key is.
    """
    measures = [
        name for name in spans_df.columns if name not in (key, start_col, end_col)
    ]

    def merge_by_group(df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in measures)
        merged_df = df.groupBy(key, "_group").agg(
            F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *totals
        )
        return merged_df.drop("_group")

    bucketed_df = merge_by_group(
        spans_df.withColumn("_group", time_bucket(F.col(start_col), slot))
    )
    window = Window.partitionBy(key).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = bucketed_df.withColumn(
        "_opens", F.col(start_col) > prev_max_end + F.lit(gap)
    )
    return merge_by_group(
        flagged_df.withColumn("_group", F.count_if("_opens").over(window))
    )


def label_consecutive_dates(
    df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Label each run of consecutive dates in a ``stretch`` column. Dates must be unique per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return df.withColumn("stretch", F.date_sub(date_col, row_number))


def find_gaps(
    df: DataFrame, time_col: str, min_gap: timedelta = timedelta.resolution
) -> DataFrame:
    """Return consecutive distinct values of ``time_col`` as ``gap_start`` and ``gap_end``.

    Gaps shorter than ``min_gap`` may be omitted: buckets of that size are reduced to their min
    and max timestamps before the shuffle. Gaps are then found within minutes, between the minutes
    of a day, and between days, so no task sorts more than one group at one of these levels.
    """

    def add_bucket(spans_df: DataFrame, bucket_size: timedelta) -> DataFrame:
        return spans_df.withColumn("_slot", time_bucket(F.col("earliest"), bucket_size))

    def merge_by_bucket(spans_df: DataFrame) -> DataFrame:
        return spans_df.groupBy("_slot").agg(
            F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
        )

    def get_gaps(spans_df: DataFrame, *partition_cols: str) -> DataFrame:
        prev_end = F.lag("latest").over(
            Window.partitionBy(*partition_cols).orderBy("earliest")
        )
        return spans_df.select(
            prev_end.alias("gap_start"), F.col("earliest").alias("gap_end")
        )

    times_df = df.select(
        F.col(time_col).alias("earliest"), F.col(time_col).alias("latest")
    ).dropna()
    minute_df = add_bucket(merge_by_bucket(add_bucket(times_df, min_gap)), _MINUTE)
    day_df = add_bucket(merge_by_bucket(minute_df), _DAY)
    gap_dfs = [
        get_gaps(minute_df, "_slot"),
        get_gaps(day_df, "_slot"),
        get_gaps(merge_by_bucket(day_df)),
    ]
    return union_all(gap_dfs).filter(F.col("gap_start").isNotNull())


def find_longest_gaps(df: DataFrame, time_col: str, count: int) -> DataFrame:
    """Return the exact ``count`` longest gaps in ``time_col``, breaking ties by earliest start.

    A coarse pass shuffles one row per minute and finds the gaps between minutes. If a sub-minute
    gap could still qualify, a second pass runs with a bucket size derived from the coarse result.
    """
    duration = F.col("gap_end") - F.col("gap_start")

    def get_top_gaps(min_gap: timedelta) -> DataFrame:
        return (
            find_gaps(df, time_col, min_gap)
            .orderBy(duration.desc(), "gap_start")
            .limit(count)
        )

    coarse_df = materialize(get_top_gaps(_MINUTE), "gaps")
    num_gaps, shortest_gap = coarse_df.agg(F.count("*"), F.min(duration)).first()
    if num_gaps < count:
        return get_top_gaps(timedelta.resolution)
    return (
        get_top_gaps(shortest_gap) if num_gaps and shortest_gap < _MINUTE else coarse_df
    )
