"""Session duration model for imputing missing or implausible durations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.functions.aggregates import clip, smoothed_mean
from practice_marts.learning.scores import Scores
from practice_marts.operators.lookups import Lookup, join_lookups
from practice_marts.operators.quantiles import binned_quantiles

MIN_DURATION_MINUTES = 1
MAX_DURATION_MINUTES = 24 * 60

_DEFAULT_MINUTES = 10.0


def has_plausible_duration() -> Column:
    """Check whether a session's duration is non-null and between one minute and one day."""
    return (
        F.col("duration_minutes")
        .between(MIN_DURATION_MINUTES, MAX_DURATION_MINUTES)
        .eqNullSafe(True)
    )


@dataclass(frozen=True)
class DurationModel:
    """Multiplicative duration model: minutes = count * mantra pace * user factor.

    Pace and user factor are stored on a log scale. Unseen users get a factor of 1. The pace of an
    unseen mantra can't be estimated, so its sessions fall back to the global median duration.
    """

    median_minutes: float
    mantras: Lookup
    users: Lookup

    @classmethod
    def fit(cls, sessions: DataFrame) -> DurationModel:
        """Fit the model on sessions with a positive count and a plausible duration."""
        train_df = sessions.filter(has_plausible_duration() & (F.col("count") > 0))
        log_pace = F.log(F.col("duration_minutes") / F.col("count"))
        duration_counts = train_df.groupBy("duration_minutes").agg(
            F.count("*").alias("sessions")
        )
        (median,) = duration_counts.agg(
            F.percentile("duration_minutes", 0.5, F.col("sessions"))
        ).first()
        median_paces = binned_quantiles(
            train_df, ["mantra_name"], [0.5], step=0.01, pace=log_pace
        )
        mantras = Lookup.store(
            median_paces.select(
                "mantra_name", F.get("pace_quantiles", 0).alias("mantra_pace")
            ),
            "mantra_name",
        )
        factor = smoothed_mean(
            clip(log_pace - F.col("mantra_pace"), -1.0, 1.0), prior_rows=2
        )
        users = Lookup.store(
            mantras.join(train_df).groupBy("user_id").agg(factor.alias("user_factor")),
            "user_id",
        )
        return cls(float(median or _DEFAULT_MINUTES), mantras, users)

    def predict(self, sessions: DataFrame) -> DataFrame:
        """Add non-null ``predicted_minutes``, in whole minutes clipped to the plausible range."""
        pace = F.exp(F.col("mantra_pace") + F.coalesce("user_factor", F.lit(0.0)))
        minutes = F.rint(F.coalesce(F.col("count") * pace, F.lit(self.median_minutes)))
        predicted = clip(minutes, MIN_DURATION_MINUTES, MAX_DURATION_MINUTES).alias(
            "predicted_minutes"
        )
        return join_lookups(sessions, self.mantras, self.users).select(
            *sessions.columns, predicted
        )

    def score(self, predictions: DataFrame) -> Scores:
        """Return the mean absolute error in minutes for the model and a median baseline.

        Only sessions with a plausible actual duration are scored.
        """
        actual = F.col("duration_minutes")
        return (
            predictions.filter(has_plausible_duration())
            .agg(
                F.count("*").alias("sessions"),
                F.avg(F.abs(actual - F.col("predicted_minutes"))).alias(
                    "absolute_error"
                ),
                F.avg(F.abs(actual - self.median_minutes)).alias(
                    "baseline_absolute_error"
                ),
            )
            .first()
            .asDict()
        )


def estimate_missing_durations(sessions: DataFrame) -> DataFrame:
    """Return sessions with a positive count but no plausible duration, with predictions added."""
    missing_df = sessions.filter(~has_plausible_duration() & (F.col("count") > 0))
    return DurationModel.fit(sessions).predict(missing_df)
