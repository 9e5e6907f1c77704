"""Approximate distinct users for any period, from HyperLogLog sketches per mantra and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_marts.functions.times import explode_periods, is_within_dates
from practice_marts.intervals import Days
from practice_marts.models.cleansed import event_date
from practice_marts.schemas import BINARY, DATE, LONG, TEXT, layout
from practice_marts.sources.warehouse import TableSpec, Warehouse

USER_SKETCHES = TableSpec(
    "marts.user_sketches",
    layout(mantra_name=TEXT, event_date=DATE, sessions=LONG, users=BINARY),
    "event_date",
)

# 2**13 HyperLogLog buckets: at most 8 KiB per sketch, with a standard error of 1.2%.
_LG_CONFIG_K = 13


def build_user_sketches(
    warehouse: Warehouse, sessions_df: DataFrame, days: Days = None
) -> int:
    """Build user sketches from cleansed sessions and overwrite those stored for ``days``."""
    # Hash the user id first, because the sketch would otherwise skip empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _LG_CONFIG_K)
    sketches_df = (
        sessions_df.filter(is_within_dates("recitation_timestamp", days))
        .dropna(subset=["user_id", "mantra_name"])
        .groupBy("mantra_name", event_date())
        .agg(F.count("*").alias("sessions"), user_sketch.alias("users"))
    )
    return warehouse.table(USER_SKETCHES).replace_days(sketches_df, days)


def estimate_users(sketches_df: DataFrame, periods: tuple[str, ...]) -> DataFrame:
    """Return exact session counts and approximate distinct users per mantra and period.

    Supported periods are 'day', 'week', 'month' and 'all'.
    """
    return (
        sketches_df.select("*", explode_periods("event_date", periods))
        .groupBy("period", "period_start", "mantra_name")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )
