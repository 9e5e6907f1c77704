"""Tests for the Jaccard similarity join against an all-pairs comparison in Python."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from practice_marts.llm import tiles
from practice_marts.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_words,
    lower,
    table,
    add_conflicting_columns,
    split_words,
)


def shingles(text, width=5) -> frozenset:
    words = split_words(lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(shingle_sets, threshold_percent=75) -> dict:
    return {
        (left_id, right_id): len(left & right) / len(left | right)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    }


def label_connected_components(count, edges) -> list[int]:
    labels = list(range(count))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def apply_random_edits(rng, words, num_edits) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = rng.choices(
            ["x", "y", "z"], k=rng.randint(1, 2)
        )
    return words


def generate_near_duplicate_texts(seed) -> list[str | None]:
    """Generate clusters around the threshold, a chain, shared passages, duplicates and edge cases."""
    rng = random.Random(seed)
    token_lists = []
    for size, num_copies in [(3, 4), (12, 8), (40, 30), (90, 120), (400, 10)]:
        original = generate_words(rng, size)
        token_lists += [
            apply_random_edits(rng, original, rng.randint(0, 1 + size // 25))
            for _ in range(num_copies)
        ]
        token_lists += [
            original[: size * percent // 100] for percent in range(60, 100, 5)
        ]
    chain_words = generate_words(rng, 400)
    passages = [generate_words(rng, 30) for _ in range(4)]
    token_lists += [chain_words[start : start + 74] for start in range(0, 300, 10)]
    for _ in range(40):
        token_lists.append(
            sum(rng.sample(passages, 3), generate_words(rng, rng.randint(0, 9)))
        )
    texts = (
        [" ".join(words) for words in token_lists]
        + EDGE_CASE_TEXTS * 2
        + ["A b\tC", "a B  c", "é", "É"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("seed", "width", "percent", "side_nodes"),
    [(1, 5, 75, 512), (2, 5, 75, 7), (3, 2, 60, 20)],
)
def test_components_pairs_and_link_counts_match_brute_force(
    spark, request, monkeypatch, seed, width, percent, side_nodes
):
    if side_nodes < 10:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr("practice_marts.llm.shingles._HOLDERS_PER_REPORT", 4)
    texts = generate_near_duplicate_texts(seed)
    shingle_sets = [shingles(text, width) for text in texts]
    expected_pairs = find_similar_pairs(shingle_sets, percent)
    join = JaccardJoin.of(
        documents(spark, texts).repartition(3), width, percent, side_nodes
    )

    rows = collect_sorted(join.components())
    assert [row["n_shingles"] for row in rows] == list(map(len, shingle_sets))
    assert [row["component_id"] for row in rows] == label_connected_components(
        len(texts), expected_pairs
    )

    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert [row["class_id"] for row in collect_sorted(join.membership())] == class_ids
    pairs_df = join.pairs()
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, jaccard)
        for pair, jaccard in expected_pairs.items()
        if set(pair) <= set(class_ids)
    )
    degrees = np.bincount(np.ravel(list(expected_pairs)), minlength=len(texts))
    assert [
        row["n_links"] for row in collect_sorted(join.link_counts(pairs_df))
    ] == degrees.tolist()


def test_bitmap_hamming_distance_is_lower_bound_on_symmetric_difference():
    rng = np.random.default_rng(0)
    for size in (1, 10, 100, 1000):
        hashes = rng.integers(-(2**63), 2**63, 2 * size)
        left, right = (rng.choice(hashes, size, replace=False) for _ in range(2))
        bitmaps = [
            np.frombuffer(tiles.bitmap(sample, size), np.uint8)
            for sample in (left, right)
        ]
        assert np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum() <= len(
            np.setxor1d(left, right)
        )


def test_connects_large_near_duplicate_cluster_without_enumerating_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(4)
    original = generate_words(rng, 200)
    texts = [" ".join([*original, *generate_words(rng, 2)]) for _ in range(1500)]
    original_verify, edge_counts = tiles.verify, []

    def verify_spy(*args, **kwargs):
        edges_df = original_verify(*args, **kwargs)
        edge_counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(tiles, "verify", verify_spy)
    components_df = JaccardJoin.of(documents(spark, texts), side_nodes=100).components()
    assert components_df.agg(F.count("*"), F.max("component_id")).first() == (1500, 0)
    assert sum(edge_counts) < 2 * len(texts)


def test_deduplication_keeps_one_row_per_component_and_rows_with_nulls(spark):
    long_doc_words = generate_words(random.Random(5), 300_000)
    rows = [
        (1, "a b c d e f g"),
        (-7, "a b c d e f g h"),  # Shares 3 of 4 shingles: exactly at the threshold
        (2, "k l m n o p"),
        (3, "k l m n o p q"),
        (3, "k l m n o p q"),
        (4, "an earlier text"),
        (4, "the greater text"),
        (5, None),
        (6, None),
        (None, "k l m n o p"),
        (8, " ".join(long_doc_words)),
        (9, " ".join(["differs", "at", "first", *long_doc_words[20_000:]])),
        (10, " ".join(long_doc_words[:200_000] + long_doc_words[:100_000:-1])),
    ]
    docs = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated_df)
    actual = [(row["doc_id"], row["text"]) for row in collect_sorted(deduplicated_df)]
    assert actual == [rows[index] for index in (1, 2, 3, 6, 7, 8, 10, 12, 9)]


def test_empty_input_returns_empty_results(spark):
    join = JaccardJoin.of(documents(spark, []))
    assert join.components().isEmpty() and join.pairs().isEmpty()
