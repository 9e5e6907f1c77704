"""Tests for source mixing: target allocation, the flow solver and document sampling."""

import random
from collections import Counter
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from practice_marts.llm.mixing import Mix, cyclic_weights
from practice_marts.llm.quotas import solve_word_flows, allocate_budget
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_sorted,
    table,
    add_conflicting_columns,
)

DOCUMENT_LENGTH_SCHEMA = "doc_id long, sources array<string>, length long"


def collect_allocations(mix, docs) -> list[dict]:
    return collect_sorted(mix.allot(docs, F.col("sources"), F.col("length")))


def count_words_by_source(rows) -> Counter:
    word_counts = Counter()
    for row in rows:
        word_counts.update(
            {
                alloc["source"]: alloc["copies"] * row["length"]
                for alloc in row["allotments"]
            }
        )
    return word_counts


def test_allocate_budget_redistributes_excess_from_capped_sources():
    weights = {"a": 3, "b": 2, "c": 1, "d": 1}
    limits = {"a": 10, "b": 40, "c": 99, "d": 99, "e": 9}
    assert allocate_budget(100, weights, limits) == {
        "a": 10,
        "b": 40,
        "c": 25,
        "d": 25,
        "e": 0,
    }
    assert allocate_budget(1000, weights, limits) == limits | {"e": 0}


@pytest.mark.parametrize("seed", range(25))
def test_solver_matches_brute_force_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    sizes = {pattern: rng.choice([1, 2]) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(arc_flows):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), flow in zip(arcs, arc_flows):
            outflow[pattern] += flow
            inflow[source] += flow
        is_feasible = inflow <= Counter(quotas) and all(
            outflow[key] <= 2 * sizes[key] for key in sizes
        )
        cost = sum((i + 1) / sizes[key] for key in sizes for i in range(outflow[key]))
        return is_feasible, outflow.total(), -cost

    flows = solve_word_flows(sizes, quotas, max_epochs=2)
    best_score = max(map(score_flow, product(range(5), repeat=len(arcs))))
    assert (
        score_flow([flows[pattern][source] for pattern, source in arcs]) == best_score
    )


def test_shared_documents_are_allocated_to_minimize_repetition():
    sizes = {("big", "small"): 1600, ("big",): 3200, ("small",): 1600}
    flows = solve_word_flows(sizes, {"big": 3200, "small": 3200}, max_epochs=2)
    assert flows["big", "small"] == {"big": 0, "small": 1600}


@pytest.mark.usefixtures("either_plan")
def test_overlapping_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    patterns = [["web"]] * 6 + [
        ["news"],
        ["web", "news"],
        ["code", "web", "code"],
        None,
    ]
    rows = [
        (doc_id, rng.choice(patterns), rng.randint(1, 100)) for doc_id in range(30_000)
    ]
    docs = table(spark, DOCUMENT_LENGTH_SCHEMA, rows)
    weights = {"web": 0.5, "news": 0.3, "code": 0.15, None: 0.05}
    allocations = collect_allocations(Mix(weights), docs)

    total_words = sum(row[2] for row in rows)
    for source, word_count in count_words_by_source(allocations).items():
        assert abs(word_count - weights[source] * total_words) <= 200
    assert {row["copies"] for row in allocations} == {0, 1, 2}
    assert collect_allocations(Mix(weights), docs.repartition(5)) == allocations
    assert collect_allocations(Mix(weights, seed=1), docs) != allocations


def test_documents_repeat_only_after_their_pattern_is_exhausted(spark):
    docs = table(
        spark, DOCUMENT_LENGTH_SCHEMA, [(doc_id, ["web"], 10) for doc_id in range(100)]
    )
    mix = Mix({"web": 1}, max_epochs=3)
    for epochs, expected in (
        (0.4, {0: 60, 1: 40}),
        (2.25, {2: 75, 3: 25}),
        (9, {3: 100}),
    ):
        allocations = collect_allocations(replace(mix, epochs=epochs), docs)
        assert Counter(row["copies"] for row in allocations) == expected


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "B", "😀", "\uffff", ""]
    docs = table(
        spark,
        DOCUMENT_LENGTH_SCHEMA,
        [(doc_id, [name], 12) for doc_id, name in enumerate(sources)],
    )
    allocations = collect_allocations(Mix(cyclic_weights(3, 1, 2)), docs)
    targets = [row["allotments"][0]["target"] for row in allocations]
    assert targets == pytest.approx([12, 12, 6, 6, 18, 18])


def test_handles_edge_case_rows_empty_input_and_conflicting_columns(spark):
    rows = [
        (1, ["a"], 5),
        (1, ["a"], 5),
        (2, ["a"], None),
        (3, ["b"], 0),
        (None, [], 3 * 10**9),
    ]
    docs = add_conflicting_columns(
        table(spark, DOCUMENT_LENGTH_SCHEMA, rows), "copies", "copy"
    )
    mix = Mix(cyclic_weights(1), epochs=2)
    assert [row["copies"] for row in collect_allocations(mix, docs)] == [2, 2, 0, 0, 2]

    mixed_df = mix.apply(docs, F.col("sources"), F.col("length"))
    assert_conflicting_columns_preserved(mixed_df)
    assert Counter(mixed_df.select("doc_id", "copy", "mixed_as").collect()) == {
        (1, 0, "a"): 2,
        (1, 1, "a"): 2,
        (None, 0, None): 1,
        (None, 1, None): 1,
    }
    assert collect_allocations(mix, table(spark, DOCUMENT_LENGTH_SCHEMA, [])) == []


def test_exceeding_max_patterns_raises(spark):
    docs = table(spark, DOCUMENT_LENGTH_SCHEMA, [(1, ["a"], 1), (2, ["b"], 1)])
    with pytest.raises(ValueError, match="more than 1 patterns"):
        collect_allocations(Mix({}, max_patterns=1), docs)
