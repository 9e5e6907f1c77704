"""Predefined ML queries on the session log. Predictions are evaluated on its last two weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_marts.dataset import HOLD_OUT, get_cleansed_sessions
from practice_marts.functions.times import date_literal, is_within_dates
from practice_marts.learning.durations import DurationModel, has_plausible_duration
from practice_marts.learning.forecast import forecast_sessions, score_forecast
from practice_marts.learning.lapse import predict_lapses, score_lapses
from practice_marts.learning.outliers import OutlierBaselines, distortion_by_mantra
from practice_marts.learning.scores import report_scores
from practice_marts.learning.segments import segment_by_habit
from practice_marts.learning.suggestions import Recommender
from practice_marts.session import materialize
from practice_marts.sources.warehouse import Warehouse


def predict_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which recently active users will not practise in the held-out weeks."""
    predictions = predict_lapses(get_cleansed_sessions(spark, data_dir), HOLD_OUT.start)
    report_scores(Warehouse.scratch(spark), "lapse", score_lapses(predictions))
    return predictions


def impute_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or implausible durations, and predict durations for the held-out weeks."""
    sessions = _load_session_facts(spark, data_dir).filter(F.col("count") > 0)
    is_training = has_plausible_duration() & _is_before_hold_out()
    model = DurationModel.fit(sessions.filter(is_training))
    scoring_data = sessions.filter(~is_training).withColumn(
        "held_out", has_plausible_duration()
    )
    predictions = materialize(model.predict(scoring_data), "durations")
    report_scores(Warehouse.scratch(spark), "duration", model.score(predictions))
    return predictions


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by practice habits."""
    return segment_by_habit(get_cleansed_sessions(spark, data_dir), segments=5)


def recommend_mantras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five untried mantras to each user who practised before the held-out weeks."""
    sessions = get_cleansed_sessions(spark, data_dir)
    recommender = Recommender.fit(sessions.filter(_is_before_hold_out()))
    suggestions = materialize(recommender.suggest(5), "suggestions")
    held_out = sessions.filter(is_within_dates("recitation_timestamp", HOLD_OUT))
    report_scores(
        Warehouse.scratch(spark), "suggestion", recommender.score(suggestions, held_out)
    )
    return suggestions


def forecast_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sessions per mantra for the held-out weeks."""
    forecast = forecast_sessions(get_cleansed_sessions(spark, data_dir), HOLD_OUT)
    report_scores(Warehouse.scratch(spark), "forecast", score_forecast(forecast))
    return forecast.drop("last_week_sessions")


def flag_unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every session against its mantra and user baselines, and flag outliers."""
    sessions = _load_session_facts(spark, data_dir)
    return OutlierBaselines.fit(sessions).judge(sessions)


def outlier_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of outliers on each mantra's total count and mean duration."""
    return distortion_by_mantra(get_cleansed_sessions(spark, data_dir))


def _load_session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_cleansed_sessions(spark, data_dir).drop(
        "notes", "created_at", "updated_at"
    )


def _is_before_hold_out() -> Column:
    return F.to_date("recitation_timestamp") < date_literal(HOLD_OUT.start)
