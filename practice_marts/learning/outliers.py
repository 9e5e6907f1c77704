"""Outlier detection for sessions, using per-mantra and per-user baselines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.functions.aggregates import clip
from practice_marts.learning.durations import MAX_DURATION_MINUTES
from practice_marts.operators.lookups import Lookup, join_lookups
from practice_marts.operators.quantiles import binned_quantiles

# More than one repetition a second for a whole day.
MAX_REPETITIONS = 100_000

_PARTS_OF_DAY = 8
# Sample size at which a mantra's or user's own statistics get the same weight as the prior.
_PRIOR_SESSIONS = 5
_RARE_HOUR_SHARE = 0.02
# Floor the spread so that small deviations are not flagged for low-variance mantras.
_MIN_SPREAD = {"count": 0.6, "pace": 0.3}
# Use a higher floor for unseen mantras, where the user's baseline is less informative.
_MIN_UNKNOWN_SPREAD = 0.9
# Maximum ratio of a session's duration to the user's typical one when pace can't be scored.
_MAX_LENGTH_RATIO = 25


@dataclass(frozen=True)
class OutlierBaselines:
    """Overall, per-mantra and per-user centre and spread, plus each user's time-of-day profile.

    Count and pace (minutes per repetition) are log-transformed. Medians, quartiles and clipped
    means keep the baselines robust to outliers.

    With few sessions, a mantra's baseline shrinks towards the user's, which in turn shrinks towards
    the overall baseline. A null mantra name is treated as having no sessions.
    """

    overall: Mapping[str, float | None]
    mantras: Lookup
    users: Lookup

    @classmethod
    def fit(cls, sessions: DataFrame) -> OutlierBaselines:
        """Fit the baselines on all cleansed ``sessions``."""
        measures = {name: _measure(name) for name in _MIN_SPREAD}

        def compute_baselines(*keys: str) -> DataFrame:
            quartiles = binned_quantiles(
                sessions, keys, [0.25, 0.5, 0.75], 0.02, **measures
            )
            return quartiles.select(
                *keys,
                *(column for name in measures for column in _baseline_aggregates(name)),
            )

        overall = compute_baselines().first().asDict()
        mantras = Lookup.store(compute_baselines("mantra_name"), "mantra_name")
        hour_shares = (
            (F.count_if(F.col("part_of_day") == part) + 1)
            / (F.count("*") + _PARTS_OF_DAY)
            for part in range(_PARTS_OF_DAY)
        )
        users = (
            join_lookups(sessions.withColumn("part_of_day", _part_of_day()), mantras)
            .groupBy("user_id")
            .agg(
                *map(_offset, measures),
                F.array(*hour_shares).alias("hour_shares"),
                F.exp(F.avg(F.log("duration_minutes"))).alias("user_minutes"),
            )
        )
        user_baselines = compute_baselines("user_id").withColumnsRenamed(
            {name: f"user_{name}" for name in overall}
        )
        return cls(
            overall,
            mantras,
            Lookup.store(users.join(user_baselines, "user_id"), "user_id"),
        )

    def judge(self, sessions: DataFrame, threshold: float = 5.0) -> DataFrame:
        """Add expected values, outlier scores and a ``flagged`` column to each session.

        Scores are robust z-scores, and are flagged when their absolute value exceeds ``threshold``.
        Users do legitimately practise at odd hours, so a rare hour never flags a session by itself,
        but it lowers the threshold by 25%.
        """

        def get_user_baseline(name: str, statistic: str) -> Column:
            overall = F.lit(self.overall[f"{name}_{statistic}"]).cast("double")
            return _shrink_to_prior(
                F.col(f"user_{name}_{statistic}"), f"user_{name}_trust", overall
            )

        def get_expected_value(name: str) -> Column:
            mantra_centre = F.col(f"{name}_centre") + F.zeroifnull(f"{name}_offset")
            return _shrink_to_prior(
                mantra_centre, f"{name}_trust", get_user_baseline(name, "centre")
            )

        def compute_z_score(name: str) -> Column:
            user_spread = F.greatest(
                get_user_baseline(name, "spread"), F.lit(_MIN_UNKNOWN_SPREAD)
            )
            spread = _shrink_to_prior(
                F.col(f"{name}_spread"), f"{name}_trust", user_spread
            )
            return ((_measure(name) - get_expected_value(name)) / spread).alias(
                f"{name}_score"
            )

        expected_minutes = F.exp(_measure("count") + get_expected_value("pace"))
        scored = join_lookups(sessions, self.mantras, self.users).select(
            *sessions.columns,
            F.exp(get_expected_value("count")).alias("usual_count"),
            F.coalesce(expected_minutes, "user_minutes").alias("usual_minutes"),
            compute_z_score("count"),
            compute_z_score("pace"),
            F.get("hour_shares", _part_of_day()).alias("hour_share"),
        )
        return scored.withColumn("reasons", _outlier_reasons(threshold)).withColumn(
            "flagged", F.col("reasons") != ""
        )


def unusual_sessions(sessions: DataFrame) -> DataFrame:
    """Fit baselines on ``sessions`` and return the sessions flagged as outliers."""
    return (
        OutlierBaselines.fit(sessions).judge(sessions).filter("flagged").drop("flagged")
    )


def distortion_by_mantra(sessions: DataFrame) -> DataFrame:
    """Compute each mantra's mart metrics, plus ``screened`` variants that exclude outliers."""

    def null_if_flagged(name: str) -> Column:
        return F.when(~F.col("flagged"), F.col(name))

    return (
        OutlierBaselines.fit(sessions)
        .judge(sessions)
        .groupBy("mantra_name")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("flagged").alias("flagged_sessions"),
            F.sum("count").alias("total_count"),
            F.sum(null_if_flagged("count")).alias("screened_total_count"),
            F.avg("duration_minutes").alias("avg_duration_minutes"),
            F.avg(null_if_flagged("duration_minutes")).alias(
                "screened_avg_duration_minutes"
            ),
        )
    )


def _outlier_reasons(threshold: float) -> Column:
    count = F.col("count")
    minutes = F.col("duration_minutes")
    is_rare_hour = F.col("hour_share") < _RARE_HOUR_SHARE
    limit = F.when(is_rare_hour, 0.75 * threshold).otherwise(threshold)
    is_count_outlier = F.abs("count_score") > limit
    # Durations are whole minutes, so pace is unreliable for very short sessions.
    is_pace_outlier = (F.abs("pace_score") > limit) & (
        F.abs(minutes - F.col("usual_minutes")) > 2
    )
    is_too_long = minutes > _MAX_LENGTH_RATIO * F.col("usual_minutes")
    checks = {
        "impossible_count": ~count.between(1, MAX_REPETITIONS),
        "impossible_duration": ~minutes.between(0, MAX_DURATION_MINUTES),
        "unusual_count": is_count_outlier,
        "unusual_pace": is_pace_outlier,
        "unusual_duration": F.col("pace_score").isNull() & is_too_long,
        "unusual_hour": is_rare_hour & (is_count_outlier | is_pace_outlier),
    }
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in checks.items())
    )


def _measure(name: str) -> Column:
    """Return the log of a session's 'count' or 'pace', or null where it is undefined."""
    log_count = F.log("count")
    minutes = F.when(F.col("duration_minutes") == 0, 0.5).otherwise(
        F.col("duration_minutes")
    )
    return log_count if name == "count" else F.log(minutes) - log_count


def _baseline_aggregates(name: str) -> Iterator[Column]:
    """Yield a group's centre, spread and a shrinkage weight based on its sample size."""
    quartiles = F.col(f"{name}_quantiles")
    sample_size = F.col(f"{name}_values")
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    spread = F.greatest((quartiles[2] - quartiles[0]) / 1.349, F.lit(_MIN_SPREAD[name]))
    yield quartiles[1].alias(f"{name}_centre")
    yield spread.alias(f"{name}_spread")
    yield (sample_size / (sample_size + _PRIOR_SESSIONS)).alias(f"{name}_trust")


def _offset(name: str) -> Column:
    """Compute a user's weighted mean deviation from the mantra centres, shrunk towards zero."""
    max_deviation = 2 * F.col(f"{name}_spread")
    weight = F.col(f"{name}_trust")
    deviation = clip(
        _measure(name) - F.col(f"{name}_centre"), -max_deviation, max_deviation
    )
    total_weight = F.sum(F.when(deviation.isNotNull(), weight))
    return (F.sum(weight * deviation) / (total_weight + _PRIOR_SESSIONS)).alias(
        f"{name}_offset"
    )


def _shrink_to_prior(estimate: Column, weight_col: str, prior: Column) -> Column:
    """Shrink ``estimate`` towards ``prior``; use ``prior`` if the estimate or its weight is null."""
    return prior + F.zeroifnull(F.col(weight_col) * (estimate - prior))


def _part_of_day() -> Column:
    return (F.hour("recitation_timestamp") * _PARTS_OF_DAY / 24).cast("int")
