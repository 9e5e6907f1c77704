"""Tests for exchange clustering and scoring with the class-based language model."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from practice_marts.llm.class_model import score_texts, train_class_model
from practice_marts.llm.exchange import CONTEXT_DTYPE, Clustering, count_contexts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    lower,
    add_conflicting_columns,
    split_words,
)

END = ""
PARTS_OF_SPEECH = [
    ["the", "a", "some", "every"],
    ["red", "old", "tall", "shy", "wet"],
    ["cat", "dog", "hen", "fox", "owl", "elk"],
    ["runs", "sits", "eats", "naps", "hums"],
]


def sentences(seed, count) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(map(rng.choice, PARTS_OF_SPEECH * rng.randint(1, 4)))
        for _ in range(count)
    ]


def tokenize(text) -> list[str]:
    return [*split_words(lower(text)), END]


TRAINING_TEXTS = [
    *sentences(1, 400),
    *EDGE_CASE_TEXTS,
    "The rare rarer " + "long" * 30,
    "rare rare rare",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_class_model(documents(spark, TRAINING_TEXTS).repartition(3), classes=6)


def get_token_id(model, word) -> int:
    return model.lexicon.value.look_up(pa.array([word]))[0][0] if word else 0


def get_word_class(model, word) -> int:
    return model.clustering.classes[get_token_id(model, word)]


def test_left_and_right_context_counts_match_reference(spark, model):
    texts = [*TRAINING_TEXTS, "the cat " * 70_000]
    bigram_counts = Counter(
        pair for text in texts for pair in pairwise([END, *tokenize(text)])
    )
    expected = Counter()
    for bigram, n in bigram_counts.items():
        left_id, right_id = (get_token_id(model, word) for word in bigram)
        expected[left_id, 2 * right_id] += n
        expected[right_id, 2 * left_id + 1] += n

    docs = (
        documents(spark, [text or "" for text in texts]).select("text").repartition(3)
    )
    actual = {
        (row.unit, context): n
        for row in count_contexts(docs, model.lexicon, expected.total() // 2).collect()
        for context, n in np.frombuffer(row.contexts, CONTEXT_DTYPE).tolist()
    }
    assert actual == expected


def test_no_class_mixes_parts_of_speech(model):
    classes = [
        {get_word_class(model, word) for word in words} for words in PARTS_OF_SPEECH
    ]
    assert sum(map(len, classes)) == len(set().union(*classes))


def test_best_class_matches_brute_force():
    rng = np.random.default_rng(2)
    sequence = np.r_[0, rng.choice(12, 500, p=rng.dirichlet(np.ones(12) * 5)), 0]
    classes = np.r_[0, rng.integers(1, 4, 11)]

    def build_clustering(classes):
        bigram_counts = np.zeros((4, 4))
        np.add.at(bigram_counts, (classes[sequence[:-1]], classes[sequence[1:]]), 1)
        return Clustering(classes, bigram_counts)

    for token_id in range(1, 12):
        contexts = Counter(
            2 * right_id
            for left_id, right_id in pairwise(sequence)
            if left_id == token_id
        )
        contexts += Counter(
            2 * left_id + 1
            for left_id, right_id in pairwise(sequence)
            if right_id == token_id
        )
        candidates = [
            build_clustering(np.where(np.arange(12) == token_id, class_id, classes))
            for class_id in (1, 2, 3)
        ]
        expected = 1 + np.argmax([candidate.log_likelihood for candidate in candidates])
        assert (
            build_clustering(classes).best_class(
                token_id, np.array([*contexts.items()], CONTEXT_DTYPE)
            )
            == expected
        )


def test_scores_match_reference(spark, model):
    texts = [*sentences(3, 5), *EDGE_CASE_TEXTS, *TRAINING_TEXTS[-2:], "never seen CAT"]
    word_counts = Counter(word for text in TRAINING_TEXTS for word in tokenize(text))
    classes = {
        word: get_word_class(model, word)
        for text in TRAINING_TEXTS + texts
        for word in tokenize(text)
    }
    class_sequences = [
        [classes[word] for word in (END, *tokenize(text))] for text in TRAINING_TEXTS
    ]
    transition_counts = Counter(
        pair for sequence in class_sequences for pair in pairwise(sequence)
    )
    class_counts = Counter(
        class_id for sequence in class_sequences for class_id in sequence[1:]
    )
    # Each class reserves a count for out-of-vocabulary words, except the class containing only END.
    vocab_sizes = Counter(classes[word] for word in word_counts if word != END)

    def bigram_probability(prev_word, word):
        prev_class = classes[prev_word]
        word_class = classes[word]
        smoothing_weight = 1 + sum(pair[0] == prev_class for pair in transition_counts)
        class_prior = (class_counts[word_class] + 1) / (word_counts.total() + 7)
        transition_prob = (
            transition_counts[prev_class, word_class] + smoothing_weight * class_prior
        ) / (class_counts[prev_class] + smoothing_weight)
        return (
            transition_prob
            * (word_counts[word] + 1)
            / (class_counts[word_class] + vocab_sizes[word_class] + 1)
        )

    for text, row in zip(
        texts, collect_sorted(score_texts(documents(spark, texts), model)), strict=True
    ):
        tokens = tokenize(text)
        unigram_probs = [
            (word_counts[word] + 1) / (word_counts.total() + len(word_counts) + 1)
            for word in tokens
        ]
        score = sum(
            math.log10(bigram_probability(*pair)) for pair in pairwise([END, *tokens])
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(word in word_counts for word in tokens),
        )
        assert row["base_score"] == pytest.approx(sum(map(math.log10, unigram_probs)))
        assert row["score"] == pytest.approx(score)
        assert row["perplexity"] == pytest.approx(10 ** (-score / len(tokens)))


def test_held_out_texts_score_above_unigram_baseline_and_reversed_texts(spark, model):
    texts = sentences(4, 20)
    reversed_texts = [" ".join(reversed(text.split())) for text in texts]
    rows = collect_sorted(score_texts(documents(spark, texts + reversed_texts), model))
    for original_row, reversed_row in zip(rows[:20], rows[20:]):
        assert (
            original_row["score"] > original_row["base_score"] > reversed_row["score"]
        )


@pytest.mark.usefixtures("as_if_large")
def test_joined_and_broadcast_counts_give_same_scores(spark):
    docs = documents(spark, TRAINING_TEXTS)
    scores = [
        [row["score"] for row in collect_sorted(score_texts(docs, trained_model))]
        for trained_model in (
            train_class_model(
                docs, classes=4, sweeps=1, own_units=4, listed_words=max_broadcast_words
            )
            for max_broadcast_words in (4, 1000)
        )
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-12)


def test_handles_long_texts_duplicate_rows_and_conflicting_columns(spark, model):
    docs = add_conflicting_columns(
        documents(spark, ["the red cat runs " * 200_000 + "unseen"]), "score"
    )
    scored_df = score_texts(docs.union(docs), model)
    assert_conflicting_columns_preserved(scored_df)
    first, second = collect_sorted(scored_df)
    assert first == second
    assert (first["n_tokens"], first["n_known"]) == (800_002, 800_001)


def test_handles_empty_input(spark, model):
    assert score_texts(documents(spark, []), model).isEmpty()
    empty_model = train_class_model(documents(spark, []), classes=9, sweeps=1)
    (row,) = collect_sorted(score_texts(documents(spark, ["two words"]), empty_model))
    assert (row["n_known"], row["base_score"], row["score"]) == (
        0,
        0,
        pytest.approx(-3),
    )
