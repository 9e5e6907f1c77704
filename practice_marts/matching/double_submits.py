"""Detect duplicate ids that refer to the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_marts.operators.components import components_by_shared_key
from practice_marts.operators.lookups import Lookup
from practice_marts.operators.skew import with_group_totals
from practice_marts.session import materialize

_DUPLICATE_KEYS = ("user_id", "mantra_name", "recitation_timestamp")


def session_clusters(sessions: DataFrame) -> DataFrame:
    """Cluster ids that have rows with the same user, mantra and start time.

    A double submit gives a session a second id, and edits to either id can link further ids
    transitively. Returns each linked id with its cluster's smallest id and the cluster size.
    """
    members = (
        sessions.filter(F.col("id") != "")
        .select(F.col("id").alias("node"), *_DUPLICATE_KEYS)
        .dropna()
    )
    candidates = materialize(_drop_singletons(members).distinct(), "candidates")
    components = materialize(
        components_by_shared_key(candidates, *_DUPLICATE_KEYS), "clusters"
    )
    return with_group_totals(
        components, "component", cluster_id=F.min("node"), cluster_size=F.count("*")
    ).select(F.col("node").alias("id"), "cluster_id", "cluster_size")


def _drop_singletons(members: DataFrame) -> DataFrame:
    """Drop rows whose key hash is unique. Most are, and counting hashes is the cheapest check."""
    hashed = members.withColumn("_hash", F.xxhash64(*_DUPLICATE_KEYS))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash")
    )
    return Lookup.store(duplicate_hashes, "_hash").join(hashed).drop("_hash")
