"""Tests for joins that broadcast a side only if its measured size is within the threshold."""

import pytest
from pyspark.sql import functions as F

from practice_marts.operators.lookups import (
    BROADCAST_SETTING,
    KeyFilter,
    Lookup,
    anti_join,
)
from tests.support import collect_row_counts, settings, values


def test_lookup_size_includes_nested_values(spark):
    def create_lookup(length):
        nested_col = F.array(F.struct(F.repeat(F.lit("x"), length).alias("text")))
        return Lookup.store(spark.range(10).withColumn("wide", nested_col), "id")

    with settings(spark, {BROADCAST_SETTING: "5000"}):
        assert create_lookup(100).is_small
        assert not create_lookup(1000).is_small


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, how):
    df = spark.range(200).selectExpr("id", "nullif(if(id < 120, id % 3, id), 1) AS key")
    lookup_df = spark.range(0, 200, 4).selectExpr("id AS key", "-id AS label")
    assert collect_row_counts(
        Lookup.store(lookup_df, "key").join(df, how)
    ) == collect_row_counts(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("limit, most_passing", [(2**26, 101), (3200, 250), (0, 5000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, limit, most_passing):
    df = spark.range(5000).selectExpr("nullif(id, 0) AS id")
    with settings(spark, {BROADCAST_SETTING: str(limit)}):
        bloom = KeyFilter.of(df.filter("id IS NULL OR id <= 100"), "id")
        matched_ids = values(bloom.passing(df), "id")
        rejected_ids = values(bloom.failing(df), "id")
        assert bloom.words.count() <= max(1, limit // 32)
    assert (
        matched_ids[:101] == [None, *range(1, 101)] and len(matched_ids) <= most_passing
    )
    assert sorted(matched_ids[1:] + rejected_ids) == list(range(1, 5000))


@pytest.mark.usefixtures("either_plan")
def test_anti_join_excludes_only_matching_keys(spark):
    df = spark.range(8).selectExpr("nullif(id, 0) AS id")
    assert values(anti_join(df, spark.range(2, 7), "id"), "id") == [None, 1, 7]
