"""Recommendations of mantras that a user has not tried and is likely to adopt."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.functions.aggregates import most_frequent
from practice_marts.learning.scores import Scores
from practice_marts.operators.lookups import Lookup, join_lookups
from practice_marts.operators.ranking import number_distinct_rows, top_n_per_key
from practice_marts.session import materialize

# Mantra names with fewer users may be private and are never recommended.
MIN_USERS = 5

_USER_MANTRA_KEY = ["user_id", "mantra_name"]


@dataclass(frozen=True)
class Recommender:
    """Recommends mantras by popularity among users with the same favourite, then overall.

    Each user-mantra pair counts once, in the ranking for that user's favourite. The cost therefore
    scales with the size of the history rather than with the number of mantra pairs per user.

    ``names`` holds the mantras eligible for recommendation. ``users`` holds each user's favourite
    eligible mantra and how many eligible mantras they have ``tried``.
    """

    practised: DataFrame
    names: Lookup
    users: Lookup
    charts: Lookup

    @classmethod
    def fit(cls, history: DataFrame) -> Recommender:
        """Fit the recommender on cleansed sessions."""
        practised = materialize(
            history.dropna(subset=_USER_MANTRA_KEY)
            .groupBy(*_USER_MANTRA_KEY)
            .agg(F.count("*").alias("sessions")),
            "practised",
        )
        user_counts = practised.groupBy("mantra_name").agg(F.count("*").alias("users"))
        mantras = Lookup.store(
            user_counts.filter(F.col("users") >= MIN_USERS), "mantra_name"
        )
        user_profiles = (
            join_lookups(practised, mantras)
            .withColumn(
                "name", F.when(F.col("users").isNotNull(), F.col("mantra_name"))
            )
            .groupBy("user_id")
            .agg(
                most_frequent("name", "sessions").alias("favourite"),
                F.count("name").alias("tried"),
            )
        )
        users = Lookup.store(user_profiles, "user_id")
        rankings = _build_rankings(
            join_lookups(practised, mantras, users, how="inner"), mantras.rows
        )
        return cls(
            practised, mantras, users, Lookup.store(rankings, "chart", "position")
        )

    def suggest(self, count: int) -> DataFrame:
        """Return up to ``count`` top-ranked untried mantras for each user in the training data."""
        # The top tried + count positions leave enough candidates once tried mantras are excluded.
        positions = F.sequence(F.lit(1), F.col("tried") + count)
        lookup_keys = self.users.rows.select(
            "user_id",
            "tried",
            F.explode(F.array(_favourite_ranking_key(), _overall_ranking_key())).alias(
                "chart"
            ),
        ).withColumn("position", F.explode(positions))
        candidates = (
            self.charts.join(lookup_keys)
            .groupBy(*_USER_MANTRA_KEY)
            .agg(
                F.min(F.when(~F.col("chart.is_overall"), F.col("position"))).alias(
                    "own_position"
                ),
                F.min("position").alias("position"),
            )
            .join(self.practised, _USER_MANTRA_KEY, "left_anti")
        )
        sort_order = [F.asc_nulls_last("own_position"), "position"]
        top_candidates = top_n_per_key(candidates, "user_id", sort_order, count)
        return top_candidates.select("user_id", "place", "mantra_name")

    def score(self, suggestions: DataFrame, held_out: DataFrame) -> Scores:
        """Compute the hit rate among known users who try a new eligible mantra in ``held_out``."""
        eligible = (
            self.names.join(held_out.select(*_USER_MANTRA_KEY).dropna())
            .select(*_USER_MANTRA_KEY)
            .distinct()
        )
        return (
            eligible.join(self.practised, _USER_MANTRA_KEY, "left_anti")
            .join(suggestions, _USER_MANTRA_KEY, "left")
            .groupBy("user_id")
            .agg((F.count("place") > 0).alias("hit"))
            .join(self.users.rows, "user_id", "left_semi")
            .agg(
                F.count("*").alias("users"),
                F.avg(F.col("hit").cast("int")).alias("hit_rate"),
            )
            .first()
            .asDict()
        )


def suggest_mantras(sessions: DataFrame, count: int) -> DataFrame:
    """Fit on all ``sessions`` and recommend ``count`` untried mantras to each user."""
    return Recommender.fit(sessions).suggest(count)


def _build_rankings(interactions: DataFrame, mantras: DataFrame) -> DataFrame:
    """Assign each mantra a ``position`` by descending user count, per favourite and overall."""
    by_favourite = interactions.groupBy(
        _favourite_ranking_key().alias("chart"), "mantra_name", "users"
    ).agg(F.count("*").alias("votes"))
    overall = mantras.withColumns(
        {"chart": _overall_ranking_key(), "votes": F.col("users")}
    )
    entries = by_favourite.unionByName(overall).select(
        "chart",
        F.array(-F.col("votes"), -F.col("users")).alias("standing"),
        "mantra_name",
    )
    ranked = number_distinct_rows(
        materialize(entries, "charts"), "chart", ["standing", "mantra_name"]
    )
    return ranked.select("chart", "position", "mantra_name")


def _favourite_ranking_key() -> Column:
    return F.struct(F.lit(False).alias("is_overall"), F.col("favourite"))


def _overall_ranking_key() -> Column:
    return F.struct(F.lit(True).alias("is_overall"), F.lit("").alias("favourite"))
