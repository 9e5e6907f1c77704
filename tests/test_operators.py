"""Tests for generic operators against brute-force results, with and without skew handling."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from practice_marts.operators.components import connected_components
from practice_marts.operators.quantiles import binned_quantiles
from practice_marts.operators.ranking import (
    exclude_greatest_per_key,
    greatest_per_key,
    number_distinct_rows,
)
from practice_marts.operators.sets import distinct_except
from practice_marts.operators.skew import HotKeys, salted_join
from practice_marts.operators.spans import find_gaps, find_longest_gaps, merge_spans
from practice_marts.schemas import INT, TIME, layout
from tests.support import at, frame, collect_row_counts

ENTRY_SCHEMA = layout(key=INT, major=INT, minor=INT)


def create_df_from_tuples(spark, tuples, schema):
    return frame(
        spark, (dict(zip(schema.names, row, strict=True)) for row in tuples), schema
    )


def generate_skewed_entries():
    """Generate rows skewed toward key 0, with a third of all rows duplicating its greatest row."""
    rng = Random(1)
    keys = [0] * 140 + [rng.randrange(1, 40) for _ in range(60)]
    entries = [
        (key, rng.choice([None, None, 1, 2, 3]), rng.randrange(30)) for key in keys
    ]
    return entries + [(0, 9, 9)] * 100


def group_sorted_entries_by_key(entries):
    groups = defaultdict(list)
    for entry in sorted(entries, key=lambda entry: (entry[1] or 0, entry[2])):
        groups[entry[0]].append(entry)
    return groups.values()


@pytest.mark.usefixtures("either_plan")
def test_selects_and_excludes_greatest_row_per_key(spark):
    entries = generate_skewed_entries()
    df = create_df_from_tuples(spark, entries, ENTRY_SCHEMA)
    greatest = Counter(group[-1] for group in group_sorted_entries_by_key(entries))
    assert collect_row_counts(greatest_per_key(df, "key", ["major"])) == greatest
    assert (
        collect_row_counts(exclude_greatest_per_key(df, "key", ["major"]))
        == Counter(entries) - greatest
    )


@pytest.mark.usefixtures("either_plan")
def test_row_numbers_are_consecutive_across_slices(spark):
    entries = generate_skewed_entries()
    expected = Counter(
        (*entry, row_number, next_entry and next_entry[1:2])
        for group in group_sorted_entries_by_key(set(entries))
        for row_number, (entry, next_entry) in enumerate(pairwise([*group, None]), 1)
    )
    df = create_df_from_tuples(spark, entries, ENTRY_SCHEMA)
    assert (
        collect_row_counts(number_distinct_rows(df, "key", ["major", "minor"]))
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, how):
    df = create_df_from_tuples(
        spark, generate_skewed_entries() + [(None, 1, 1)] * 50, ENTRY_SCHEMA
    )
    lookup_df = spark.range(0, 40, 2).select(F.col("id").cast("int").alias("key"), "id")
    expected_df = df.join(lookup_df, "key", how)
    assert collect_row_counts(
        salted_join(df, lookup_df, "key", how=how)
    ) == collect_row_counts(expected_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_key):
    df = spark.range(640, numPartitions=32).withColumn(
        "key", F.lit(hot_key).cast("int")
    )
    joined_df = salted_join(df, df.groupBy("key").count(), "key", how="left")
    assert (
        max(
            collect_row_counts(
                joined_df.select(F.spark_partition_id(), "count")
            ).values()
        )
        < 640 / 3
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_hot_key_from_single_input_partition(spark):
    df = spark.range(400, numPartitions=1).selectExpr("id", "id div 400 AS key")
    joined_df = salted_join(df, spark.range(2).toDF("key"), "key")
    assert (
        max(collect_row_counts(joined_df.select(F.spark_partition_id())).values()) < 150
    )


def test_small_tables_have_no_hot_keys(spark):
    assert (
        HotKeys.of(
            create_df_from_tuples(spark, generate_skewed_entries(), ENTRY_SCHEMA), "key"
        ).found
        is None
    )


@pytest.mark.usefixtures("either_plan")
def test_connected_components_finds_chain_star_ring_and_pair(spark):
    chain = range(80)
    star = range(100, 160)
    ring = range(200, 207)
    pair = range(300, 302)
    edges = [
        *pairwise(chain),
        *((leaf, star[-1]) for leaf in star),
        *pairwise([*ring, ring[0]]),
        *[tuple(pair), tuple(reversed(pair))],
        (400, 400),
    ]
    members = defaultdict(set)
    components_df = connected_components(
        create_df_from_tuples(spark, edges, layout(node=INT, neighbour=INT))
    )
    for node, component in components_df.collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(chain),
        set(star),
        set(ring),
        set(pair),
    ]


def test_merge_spans_matches_sort_and_sweep(spark):
    rng, gap = Random(2), timedelta(minutes=30)
    starts = [at("2024-03-09 20:00") + rng.randrange(900) * gap / 3 for _ in range(120)]
    spans = sorted((start, start + rng.choice([0, 0, 1, 9]) * gap) for start in starts)
    expected = []
    for start, end in spans:
        if expected and start <= expected[-1][1] + gap:
            prev_start, prev_end, merged = expected.pop()
            expected.append((prev_start, max(prev_end, end), merged + 1))
        else:
            expected.append((start, end, 1))

    df = create_df_from_tuples(spark, spans, layout(start=TIME, end=TIME))
    keyed_df = df.withColumns({"key": F.lit(0), "spans": F.lit(1)})
    merged = merge_spans(keyed_df, "key", "start", "end", gap=gap, slot=gap)
    assert collect_row_counts(merged.drop("key")) == Counter(expected)


def test_finds_gaps_within_and_across_minutes_and_days(spark):
    rng = Random(3)
    times = [at("1969-12-30 23:59:58")]
    for _ in range(150):
        times.append(
            times[-1] + timedelta(seconds=rng.choice([0, 1e-6, 0.7, 45, 4000, 90000]))
        )
    df = frame(spark, [{"time": time} for time in [*times, None]], layout(time=TIME))
    assert collect_row_counts(find_gaps(df, "time")) == Counter(
        pairwise(sorted(set(times)))
    )


@pytest.mark.parametrize("seconds", [[0, 0.1, 0.3], [0, 5, 5, 20, 50], [1, 70, 5000]])
def test_longest_gaps_are_exact_at_any_timestamp_density(spark, seconds):
    rng, times = Random(4), [at("2024-01-01 23:59")]
    for _ in range(200):
        times.append(times[-1] + timedelta(seconds=rng.choice(seconds)))
    sorted_gaps = sorted(
        pairwise(sorted(set(times))), key=lambda gap: (gap[0] - gap[1], gap[0])
    )
    df = frame(spark, [{"time": time} for time in times], layout(time=TIME))
    assert collect_row_counts(find_longest_gaps(df, "time", 10)) == Counter(
        sorted_gaps[:10]
    )


def test_binned_quantiles_are_exact_for_integers(spark):
    entries = generate_skewed_entries()
    df = create_df_from_tuples(spark, entries, ENTRY_SCHEMA)
    actual = binned_quantiles(
        df, ["key"], [0.25, 0.5], step=1, minor=F.col("minor")
    ).collect()
    assert {row.key: row.minor_quantiles for row in actual} == {
        group[0][0]: list(np.quantile([entry[2] for entry in group], [0.25, 0.5]))
        for group in group_sorted_entries_by_key(entries)
    }


def test_distinct_except_deduplicates_and_is_null_safe(spark):
    entries = generate_skewed_entries()
    left_df, right_df = (
        create_df_from_tuples(spark, rows, ENTRY_SCHEMA)
        for rows in (entries, entries[:50])
    )
    assert collect_row_counts(distinct_except(left_df, right_df)) == Counter(
        set(entries) - set(entries[:50])
    )
