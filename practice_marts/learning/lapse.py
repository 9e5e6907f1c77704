"""Churn prediction: which recently active users will not practise in the next two weeks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.analytics.progress import LAPSED_AFTER_DAYS
from practice_marts.functions.times import date_literal
from practice_marts.learning.scores import Scores
from practice_marts.models.cleansed import event_date
from practice_marts.session import cached, materialize

RECENT_DAYS = 28

_ACTIVITY_WINDOWS = (3, 7, 14, RECENT_DAYS)
# Daily exponential decay of a visit's weight. Also limits the impact of dates from bad clocks.
_DAILY_DECAY = 0.98


def predict_lapses(
    sessions: DataFrame, cutoff: date, training_weeks: int = 4
) -> DataFrame:
    """Predict the lapse probability of each user active in the four weeks before ``cutoff``.

    Trains a logistic regression on the last ``training_weeks`` weekly cutoffs whose labels were
    known by ``cutoff``. This caps the training set at ``training_weeks`` rows per user, each
    summarising the user's full history. Falls back to the smoothed base lapse rate only if the
    training set is missing a class. ``lapsed`` is the outcome observed from ``cutoff`` onwards and
    is not used in the prediction.
    """
    last_training_cutoff = cutoff - timedelta(days=LAPSED_AFTER_DAYS)
    training_cutoffs = [
        last_training_cutoff - timedelta(weeks=week) for week in range(training_weeks)
    ]
    examples = materialize(
        _build_examples(sessions, [cutoff, *training_cutoffs]), "lapse-cases"
    )
    is_scoring_row = F.col("cutoff") == date_literal(cutoff)
    probability = _fit(examples.filter(~is_scoring_row))
    return examples.filter(is_scoring_row).select(
        "user_id", "lapsed", probability.alias("lapse_probability")
    )


def lapse_risks(sessions: DataFrame, cutoff: date) -> DataFrame:
    """Run ``predict_lapses`` for a ``cutoff`` whose outcome is not yet known, dropping the label."""
    return predict_lapses(sessions, cutoff).drop("lapsed")


def score_lapses(predictions: DataFrame) -> Scores:
    """Compute ROC AUC, and the mean squared error of the model and of a base-rate baseline."""
    labelled = predictions.withColumn("label", F.col("lapsed").cast("double"))
    metrics = labelled.agg(
        F.count("*").alias("users"),
        F.avg("label").alias("lapse_rate"),
        F.avg((F.col("lapse_probability") - F.col("label")) ** 2).alias(
            "squared_error"
        ),
        F.var_pop("label").alias("baseline_squared_error"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability")
    auc = evaluator.evaluate(labelled) if metrics.baseline_squared_error else None
    return metrics.asDict() | {"area_under_roc": auc}


def _build_examples(sessions: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build one row of activity aggregates and a label per cutoff and recently active user."""
    days_ago = F.date_diff("cutoff", "event_date")
    visit_age = F.when(days_ago > 0, days_ago)
    return (
        sessions.select("user_id", event_date())
        .dropna()
        .distinct()
        .withColumn("cutoff", F.explode(F.array(*map(date_literal, cutoffs))))
        .groupBy("user_id", "cutoff")
        .agg(
            F.min(visit_age).alias("last_seen"),
            F.max(visit_age).alias("first_seen"),
            F.count(visit_age).alias("visits"),
            F.sum(F.pow(_DAILY_DECAY, visit_age)).alias("faded_visits"),
            *(
                F.count_if(visit_age <= days).alias(f"visits_{days}d")
                for days in _ACTIVITY_WINDOWS
            ),
            (F.count_if(days_ago.between(1 - LAPSED_AFTER_DAYS, 0)) == 0).alias(
                "lapsed"
            ),
        )
        .filter(F.col("last_seen") <= RECENT_DAYS)
    )


def _features() -> dict[str, Column]:
    inactive_days = F.col("last_seen") - 1
    first_weight = F.pow(_DAILY_DECAY, F.col("first_seen") + 3)
    last_weight = F.pow(_DAILY_DECAY, "last_seen")
    visit_rate = (
        F.col("faded_visits") * (1 - _DAILY_DECAY) / (last_weight - first_weight)
    )
    return {
        "silence": F.log1p(inactive_days),
        "long_silence": inactive_days / RECENT_DAYS,
        "habit": F.log(visit_rate),
        # The same period of inactivity is a stronger signal for a user who used to visit daily.
        "visits_missed": F.log1p(inactive_days * visit_rate),
        "tenure": F.log(1 - first_weight),
        "experience": F.log("visits"),
        **{
            f"activity_{days}d": F.log1p(f"visits_{days}d")
            for days in _ACTIVITY_WINDOWS
        },
    }


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression."""
    lapses, total = examples.agg(F.count_if("lapsed"), F.count("*")).first()
    if lapses in (0, total):
        return F.lit((lapses + 1) / (total + 2))
    features = _features()
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples.withColumns(features))
    regression = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3)
    with cached(
        assembled.select("features", F.col("lapsed").cast("double").alias("label"))
    ) as training_data:
        model = regression.fit(training_data)
    terms = zip(model.coefficients.toArray().tolist(), features.values(), strict=True)
    log_odds = sum(
        (weight * feature for weight, feature in terms), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
