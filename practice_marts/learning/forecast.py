"""Daily session count forecasts per mantra."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.functions.times import date_literal
from practice_marts.intervals import DateInterval
from practice_marts.learning.scores import Scores
from practice_marts.models.cleansed import event_date
from practice_marts.schemas import DOUBLE, INT, layout
from practice_marts.session import materialize, create_small_dataframe

RECENT_DAYS = 28

_HALF_LIFE_DAYS = 10
# Prior scales, in log space, for the daily growth rate, the day-of-week effects and the daily
# residual.
_GROWTH_PRIOR_SCALE = 0.01
_WEEKDAY_PRIOR_SCALE = 0.2
_ERROR_SCALE = 0.1
# Fraction of the previous day's growth retained on each forecast day.
_TREND_DAMPING = 0.9
_FIT_ITERATIONS = 30


@dataclass(frozen=True)
class _Trend:
    """Log-linear model of daily totals with a level, a daily growth rate and day-of-week effects.

    Days are offsets from the start of the horizon. ``weights`` maps each to its sample weight.
    """

    coefficients: np.ndarray
    weights: Mapping[int, float]

    @classmethod
    def fit(cls, daily_totals: Mapping[int, int]) -> _Trend:
        """Fit an iteratively reweighted ridge regression on the full history, of any length.

        Older days and days with large residuals are downweighted, so the fit is robust to a single
        outage or spike but still tracks a sustained increase.
        """
        offsets = np.array(sorted(daily_totals), int)
        log_totals = np.log([daily_totals[offset] for offset in offsets])
        design = np.column_stack(
            [np.ones(len(offsets)), offsets, np.eye(7)[offsets % 7]]
        )
        penalty = np.diag(
            [1e-6, _GROWTH_PRIOR_SCALE**-2, *[_WEEKDAY_PRIOR_SCALE**-2] * 7]
        )
        weights = recency_weights = 0.5 ** (-(offsets + 1) / _HALF_LIFE_DAYS)
        error_scale = 1.0
        for _ in range(_FIT_ITERATIONS):
            weighted = design.T * weights
            coefs = np.linalg.solve(
                weighted @ design + error_scale**2 * penalty, weighted @ log_totals
            )
            abs_residuals = np.abs(log_totals - design @ coefs)
            error_scale = (weights @ abs_residuals + _ERROR_SCALE) / (weights.sum() + 1)
            weights = recency_weights / (1 + (abs_residuals / (3 * error_scale)) ** 2)
        return cls(coefs, dict(zip(offsets.tolist(), weights.tolist(), strict=True)))

    def expected_totals(self, num_days: int) -> list[float]:
        level, growth, *weekday_effects = self.coefficients
        days_ahead = np.arange(num_days)
        damped_growth = growth * (1 - _TREND_DAMPING**days_ahead) / (1 - _TREND_DAMPING)
        return np.exp(
            level + damped_growth + np.take(weekday_effects, days_ahead % 7)
        ).tolist()


def forecast_sessions(sessions: DataFrame, horizon: DateInterval) -> DataFrame:
    """Forecast daily sessions over ``horizon`` for each recently active mantra.

    The trend and weekly seasonality are fitted on total activity, then allocated to mantras by
    their recency-weighted share. Training uses all dates before the horizon and none after it
    starts. ``actual_sessions`` and ``last_week_sessions`` are included for evaluation.
    """
    offset, count = F.col("offset"), F.col("sessions")
    daily_counts = materialize(
        sessions.withColumn(
            "offset", F.date_diff(event_date(), date_literal(horizon.start))
        )
        .filter(F.col("mantra_name").isNotNull() & (offset < len(horizon)))
        .groupBy("mantra_name", offset)
        .agg(F.count("*").alias("sessions")),
        "daily-sessions",
    )
    daily_totals = dict(
        daily_counts.filter(offset < 0).groupBy(offset).sum("sessions").collect()
    )
    trend = _Trend.fit(daily_totals)
    expected_totals = F.lit(trend.expected_totals(len(horizon)))
    weighted_total = sum(
        daily_totals[day] * weight for day, weight in trend.weights.items()
    )
    weights = create_small_dataframe(
        sessions.sparkSession,
        ({"offset": day, "weight": weight} for day, weight in trend.weights.items()),
        layout(offset=INT, weight=DOUBLE),
    )

    def sum_by_offset(offsets: range) -> Column:
        return F.array(
            *(F.sum(F.when(offset == day, count).otherwise(0)) for day in offsets)
        )

    mantra_stats = (
        daily_counts.join(weights, "offset", "left")
        .groupBy("mantra_name")
        .agg(
            F.sum(count * F.col("weight")).alias("weighted"),
            F.bool_or(offset.between(-RECENT_DAYS, -1)).alias("is_recent"),
            sum_by_offset(range(-7, 0)).alias("last_week"),
            sum_by_offset(range(len(horizon))).alias("actual"),
        )
        .filter("is_recent")
    )
    days_ahead = F.col("days_ahead")
    mean = F.try_divide("weighted", F.lit(weighted_total)) * F.get(
        expected_totals, days_ahead
    )
    return mantra_stats.select(
        "*", F.posexplode("actual").alias("days_ahead", "sessions")
    ).select(
        "mantra_name",
        F.date_add(date_literal(horizon.start), days_ahead).alias("event_date"),
        count.alias("actual_sessions"),
        # Approximate the Poisson median: lower absolute error than the mean for rare mantras.
        F.floor(mean + 0.3).cast("double").alias("forecast_sessions"),
        F.get("last_week", days_ahead % 7).alias("last_week_sessions"),
    )


def sessions_to_come(sessions: DataFrame, horizon: DateInterval) -> DataFrame:
    """Run ``forecast_sessions`` for a future ``horizon`` and drop the evaluation columns."""
    return forecast_sessions(sessions, horizon).drop(
        "actual_sessions", "last_week_sessions"
    )


def score_forecast(forecast: DataFrame) -> Scores:
    """Return the total absolute error for the forecast and a seasonal naive baseline.

    The baseline repeats the last week before the horizon.
    """
    actual = F.col("actual_sessions")
    scores = forecast.agg(
        F.sum(actual).alias("sessions"),
        F.sum(F.abs(actual - F.col("forecast_sessions"))).alias("absolute_error"),
        F.sum(F.abs(actual - F.col("last_week_sessions"))).alias(
            "baseline_absolute_error"
        ),
    )
    return scores.first().asDict()
