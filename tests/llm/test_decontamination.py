"""Tests for benchmark decontamination against a brute-force n-gram search."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from practice_marts.llm.decontamination import Benchmark, find_leaks, remove_leaks
from practice_marts.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_words,
    lower,
    table,
    add_conflicting_columns,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"
PASSAGE = "one two three four five six seven eight nine ten eleven"


def bare_words(text) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def compute_expected_contamination(
    texts, items, min_words=10, min_coverage=1.0
) -> list[tuple]:
    """Return the word count, matched word positions and matched item IDs for each text."""
    ngram_index = {}
    for item_id, words in ((item_id, bare_words(text)) for item_id, text in items):
        length = min(min_words, math.ceil(min_coverage * len(words)))
        for start in range(len(words) - length + 1) if words else ():
            ngram_index.setdefault(words[start : start + length], set()).add(
                str(item_id)
            )
    lengths, results = set(map(len, ngram_index)), []
    for words in map(bare_words, texts):
        hit_positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        results.append((len(words), hit_positions, sorted(item_ids)))
    return results


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", min_size=1), max_size=4), st.text("abc"))
def test_automaton_tracks_longest_match(items, text):
    encoded_items = [(item, list(item.encode())) for item in items]
    automaton = SuffixAutomaton.of(encoded_items, lambda size: size)
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if text[start:end] in " ".join(items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        match_length for _, match_length in automaton.matches(text.encode())
    ] == expected


@pytest.mark.parametrize(
    ("limits", "automaton_bytes"),
    [((10, 1.0), 2**20), ((10, 1.0), 500), ((7, 0.6), 2**20)],
)
def test_matches_brute_force_with_single_or_multiple_automata(
    spark, limits, automaton_bytes
):
    rng = random.Random(1)

    def generate_text(n_words):
        separators = " ", ", ", "_", "\n"
        return "".join(
            rng.choice("aAbé") + rng.choice(separators) for _ in range(n_words)
        )

    items = [(rng.randrange(25), generate_text(rng.randint(5, 24))) for _ in range(40)]
    items += [(100, None), (101, "?!"), items[0]]
    texts = [
        generate_text(rng.randint(0, 60))
        + rng.choice(items[:40])[1][6:]
        + generate_text(9)
        for _ in range(150)
    ]
    texts += [generate_text(20) for _ in range(50)] + EDGE_CASE_TEXTS
    benchmark = Benchmark(
        table(spark, BENCHMARK_ITEM_SCHEMA, items), *limits, automaton_bytes
    )

    rows = collect_sorted(find_leaks(documents(spark, texts), benchmark))
    expected = compute_expected_contamination(texts, items, *limits)
    for row, (n_words, hit_positions, item_ids) in zip(rows, expected, strict=True):
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {
            position for span in row["hit_spans"] for position in range(*span.values())
        } == hit_positions
        remaining_words = [
            word
            for position, word in enumerate(bare_words(row["text"]))
            if position not in hit_positions
        ]
        assert bare_words(row["cut_text"] if hit_positions else row["text"]) == tuple(
            remaining_words
        )


def test_multiple_automata_find_items_of_any_length_in_single_corpus_scan(
    spark, tmp_path
):
    rng = random.Random(2)
    words = generate_words(rng, 400)
    items = [
        (item_id, " ".join(rng.choices(words[:300], k=1 + item_id % 30)))
        for item_id in range(90)
    ]

    def generate_text():
        passage = rng.choice(items)[1].split()[rng.randint(0, 3) : rng.randint(1, 40)]
        prefix, suffix = (rng.choices(words, k=rng.randint(0, 12)) for _ in range(2))
        return " ".join(prefix + passage + suffix)

    # A passage split across two consecutive documents must not match either one.
    item_words = items[9][1].split()
    texts = [
        " ".join(item_words[:5]),
        " ".join(item_words[5:]),
        *(generate_text() for _ in range(400)),
    ]
    documents(spark, texts).coalesce(1).write.parquet(str(tmp_path / "corpus"))
    docs = spark.read.parquet(str(tmp_path / "corpus"))

    leaks_df = find_leaks(
        docs,
        Benchmark(table(spark, BENCHMARK_ITEM_SCHEMA, items), automaton_bytes=1000),
    )
    assert leaks_df.inputFiles() == docs.inputFiles()
    actual = [
        (row["n_words"], row["n_hit"], row["item_ids"])
        for row in collect_sorted(leaks_df)
    ]
    assert actual == [
        (n_words, len(hit_positions), item_ids)
        for n_words, hit_positions, item_ids in compute_expected_contamination(
            texts, items
        )
    ]


@pytest.mark.parametrize("automaton_bytes", [2**20, 15])
def test_removes_leaked_passages_and_drops_heavily_contaminated_documents(
    spark, automaton_bytes
):
    filler = "clean words " * 20
    texts = [
        f"Before it. {PASSAGE.title()}! After {filler}end",
        f"{PASSAGE} and little else",
        f"{filler}short {PASSAGE} item",
        "one two three four five six seven eight nine, but not more ",
        None,
        "",
    ]
    items_df = table(
        spark, BENCHMARK_ITEM_SCHEMA, [(1, PASSAGE), (None, "Short item?")]
    )
    benchmark = Benchmark(items_df, automaton_bytes=automaton_bytes)
    docs = add_conflicting_columns(documents(spark, texts), "n_hit", "cut_text")
    cleaned_df = remove_leaks(docs, benchmark)
    assert cleaned_df.columns == docs.columns
    assert_conflicting_columns_preserved(cleaned_df)
    cleaned_row, *unchanged_rows = collect_sorted(cleaned_df)
    assert cleaned_row["text"] == f"Before it.\nAfter {filler}end" and cleaned_row[
        "n_chars"
    ] == len(cleaned_row["text"])
    assert unchanged_rows == collect_sorted(docs)[3:]


def test_handles_long_texts_duplicate_rows_empty_input_and_conflicting_columns(spark):
    benchmark = Benchmark(
        table(
            spark,
            BENCHMARK_ITEM_SCHEMA,
            [(10, PASSAGE), (9, PASSAGE), (None, "ten eleven")],
        )
    )
    docs = add_conflicting_columns(
        documents(spark, ["one two " * 500_000 + PASSAGE]), "n_hit"
    )
    leaks_df = find_leaks(docs.union(docs), benchmark)
    assert_conflicting_columns_preserved(leaks_df)
    metrics = leaks_df.select("n_words", "n_hit", "longest_match", "item_ids").collect()
    assert metrics == [(1_000_011, 11, 11, ["", "10", "9"])] * 2
    assert remove_leaks(documents(spark, []), benchmark).isEmpty()
    assert (
        find_leaks(docs, Benchmark(table(spark, BENCHMARK_ITEM_SCHEMA, [])))
        .first()
        .n_hit
        == 0
    )
