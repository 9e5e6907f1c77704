"""Match spelling variants of a mantra name, which would otherwise split its rows in the marts."""

from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from practice_marts.functions.aggregates import most_frequent
from practice_marts.functions.text import compose, lower_case, normalize_whitespace
from practice_marts.operators.components import components_by_shared_key
from practice_marts.operators.lookups import Lookup, join_lookups
from practice_marts.operators.skew import with_group_totals
from practice_marts.schemas import BINARY
from practice_marts.session import materialize

# Shorter names are too often one letter away from a different word.
MIN_LINKED_NAME_LENGTH = 5


def preferred_spellings(raw: DataFrame) -> DataFrame:
    """Map each name to its most frequent variant in case, whitespace or Unicode composition."""
    normalized_name = normalize_whitespace(lower_case(compose("mantra_name")))
    names = materialize(
        _count_names(raw).withColumn("normal_name", normalized_name), "names"
    )
    return with_group_totals(
        names,
        "normal_name",
        preferred_name=most_frequent("mantra_name", "row_count"),
        group_rows=F.sum("row_count"),
    ).select("mantra_name", "normal_name", "preferred_name", "row_count", "group_rows")


def with_preferred_names(sessions: DataFrame, spellings: DataFrame) -> DataFrame:
    """Replace each session's mantra name with its ``preferred_name`` from ``spellings``, if any."""
    replacements = spellings.select("mantra_name", "preferred_name").where(
        F.col("preferred_name") != F.col("mantra_name")
    )
    return (
        join_lookups(sessions, Lookup.store(replacements, "mantra_name"))
        .withColumn("mantra_name", F.coalesce("preferred_name", "mantra_name"))
        .select(*sessions.columns)
    )


def typo_clusters(raw: DataFrame) -> DataFrame:
    """Cluster lowercased names that are transitively linked by an edit distance of one.

    Each cluster is named after its most frequent spelling. No pairwise comparison is needed: two
    names are one edit apart exactly when they share the prefix and suffix around some position,
    so grouping by that context is enough.
    """
    # Materialize so that the generated ids are the same for every downstream read.
    spellings = materialize(
        _count_names(raw)
        .groupBy(lower_case(F.trim("mantra_name")).alias("spelling"))
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("node", F.monotonically_increasing_id()),
        "spellings",
    ).where(F.col("spelling") != "")
    members = materialize(
        spellings.where(F.length("spelling") >= MIN_LINKED_NAME_LENGTH).select(
            "node", F.explode_outer(_context_digests("spelling")).alias("surroundings")
        ),
        "surroundings",
    )
    components = components_by_shared_key(members, "surroundings")
    clustered = materialize(
        spellings.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        ),
        "clusters",
    )
    return with_group_totals(
        clustered,
        "component",
        cluster_name=most_frequent("spelling", "row_count"),
        cluster_size=F.count("*"),
    ).select("spelling", "row_count", "cluster_name", "cluster_size")


def _count_names(raw: DataFrame) -> DataFrame:
    named_rows = raw.where(F.col("mantra_name").isNotNull())
    return named_rows.groupBy("mantra_name").agg(F.count("*").alias("row_count"))


@F.pandas_udf(ArrayType(BINARY))
def _context_digests(spellings: pd.Series) -> pd.Series:
    """Hash the prefix and suffix around each character and each insertion point.

    Incremental hashing keeps the work linear in the name's length; extracting substrings with
    Spark's built-in functions would make it quadratic.
    """

    def hash_prefixes(text: str) -> list[bytes]:
        hasher = blake2b(digest_size=12)
        digests = [hasher.digest()]
        for character in text:
            hasher.update(character.encode())
            digests.append(hasher.digest())
        return digests

    def hash_contexts(spelling: str) -> list[bytes]:
        prefixes = hash_prefixes(spelling)
        suffixes = hash_prefixes(spelling[::-1])[::-1]
        return [
            prefix + suffix
            for skip in (0, 1)
            for prefix, suffix in zip(prefixes, suffixes[skip:])
        ]

    return spellings.map(hash_contexts)
