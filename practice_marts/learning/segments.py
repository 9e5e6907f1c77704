"""User segmentation by practice habits."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.session import cached, materialize

_CONSTANT_FEATURE_TOLERANCE = 1e-9


def habits(sessions: DataFrame) -> DataFrame:
    """Aggregate each user's session count, active days, distinct mantras and morning share."""
    return (
        sessions.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct(F.to_date("recitation_timestamp")).alias("days_active"),
            F.count_distinct("mantra_name").alias("mantras"),
            F.avg((F.hour("recitation_timestamp") < 12).cast("int")).alias(
                "morning_share"
            ),
        )
    )


def segment_by_habit(
    sessions: DataFrame, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's habits and zero-based ``segment``, from k-means on standardised habits."""
    users = materialize(habits(sessions), "habits")
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    user_vectors = users.withColumn(
        "features", array_to_vector(F.array(*_standardise_features(users)))
    )
    # The default solver fails if there are fewer distinct points than segments.
    k_means = KMeans(
        k=segments,
        seed=seed,
        maxIter=100,
        tol=1e-2,
        solver="row",
        predictionCol="segment",
    )
    with cached(user_vectors.select("features")) as features:
        model = k_means.fit(features)
    return model.transform(user_vectors).drop("features")


def _standardise_features(users: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    features = [
        F.log("sessions"),
        F.log("days_active"),
        F.log1p("mantras"),
        F.col("morning_share"),
    ]
    stats = users.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (
            (feature - mean) / stddev
            if stddev > _CONSTANT_FEATURE_TOLERANCE
            else F.lit(0.0)
        )
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
