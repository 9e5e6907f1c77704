"""Text scoring with a class-based bigram language model.

A word's probability is P(class | previous word's class) * P(word | class). Both factors are
smoothed, so every text has a finite perplexity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_marts.llm.blocks import (
    TokenizedBlock,
    lengths_to_offsets,
    offsets_to_run_ids,
    map_blocks,
)
from practice_marts.llm.columns import (
    temp_column_name,
    sanitize_text,
    unnest,
    with_column_computed_once,
)
from practice_marts.llm.exchange import Clustering, cluster, count_contexts
from practice_marts.llm.lexicon import BOUNDARY, Lexicon, count_words, unit_sequence
from practice_marts.operators.skew import salted_join
from practice_marts.session import materialize

_TEXT_STATS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_listed", pa.int64()),
        ("log_counts", pa.float64()),
        ("log_classes", pa.float64()),
        ("unlisted", pa.list_(pa.string())),
    ]
)


@dataclass(frozen=True)
class ClassModel:
    """A trained model. Only the ``word_counts`` table grows with the corpus; the rest is bounded."""

    word_counts: DataFrame
    lexicon: Broadcast[Lexicon]
    clustering: Clustering
    words_per_class: np.ndarray

    @property
    def n_texts(self) -> int:
        return int(self.clustering.pairs[self.clustering.classes[BOUNDARY]].sum())

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including one end-of-text token per text."""
        return int(self.clustering.pairs.sum())

    @property
    def n_types(self) -> int:
        return int(self.words_per_class.sum()) + (self.n_texts > 0)

    def log_steps(self) -> np.ndarray:
        """Return log10(word probability / (word count + 1)), indexed by previous and current class.

        Transitions are interpolated with class unigram probabilities (Witten-Bell). Words within a
        class use add-one smoothing, with one extra entry for all out-of-vocabulary words.
        """
        bigram_counts = self.clustering.pairs
        class_counts = bigram_counts.sum(axis=1)
        n_successors = np.count_nonzero(bigram_counts, axis=1, keepdims=True) + 1
        unigram_probs = (class_counts + 1) / (class_counts + 1).sum()
        transitions = (bigram_counts + n_successors * unigram_probs) / (
            class_counts[:, None] + n_successors
        )
        return np.log10(transitions / (class_counts + self.words_per_class + 1))


def train_class_model(
    docs: DataFrame,
    classes: int = 64,
    sweeps: int = 3,
    own_units: int = 2**15,
    min_count: int = 5,
    listed_words: int = 2**18,
) -> ClassModel:
    """Train the model on all unigrams and bigrams in ``text``.

    Text is split on ASCII whitespace, with ASCII letters lowercased. Up to ``own_units`` words that
    occur at least ``min_count`` times are clustered individually, and the rest by suffix. Up to
    ``listed_words`` counts are broadcast and the rest are joined, which does not affect scores.

    A null or empty text is a single end-of-text token, and duplicate rows are all counted. Empty
    input produces a model with uniform class probabilities.
    """
    texts = docs.select(sanitize_text().alias("text"))
    word_counts = count_words(texts)
    lexicon = docs.sparkSession.sparkContext.broadcast(
        Lexicon.of(word_counts, max(listed_words, own_units), own_units, min_count)
    )

    def look_up_units(words: pa.Array) -> pa.Array:
        return pa.array(lexicon.value.look_up(words)[0])

    by_unit = word_counts.select(
        map_blocks(look_up_units, pa.int64(), "word").alias("unit"), "n"
    )
    unit_stats = by_unit.groupBy("unit").agg(F.sum("n"), F.count("*")).toArrow()
    units, token_counts, type_counts = (
        column.to_numpy() for column in unit_stats.columns
    )

    unit_counts = np.bincount(units, token_counts, lexicon.value.n_units)
    contexts = count_contexts(texts, lexicon, int(token_counts.sum()))
    clustering = cluster(contexts, unit_counts, classes, sweeps)
    words_per_class = np.bincount(clustering.classes[units], type_counts, classes + 1)
    return ClassModel(word_counts, lexicon, clustering, words_per_class)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each row's full ``text`` and replace that column with the scores.

    ``n_tokens`` counts the words plus one end-of-text token, and ``n_known`` those seen in training.
    ``score`` is the model's log10 probability of the text, and ``perplexity`` is per token.
    ``base_score`` is the log10 probability under an add-one smoothed unigram baseline.

    A null or empty text is a single end-of-text token. Duplicate rows are kept and score the same,
    and empty input gives empty output. Input columns with these five names are overwritten; others
    pass through.
    """
    row_id_col = temp_column_name()
    stats_col = temp_column_name()
    unlisted_col = temp_column_name()
    text_stats = _tallies(docs, model, stats_col).withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    text_stats = materialize(text_stats, "tallies")

    unlisted_words = text_stats.select(
        row_id_col, F.explode(f"{stats_col}.unlisted").alias("word")
    )
    # Sum as decimals so that the result does not depend on row order.
    log_count = F.log10(F.col("n") + 1).cast("decimal(18, 14)")
    unlisted_totals = (
        salted_join(unlisted_words, model.word_counts, "word")
        .groupBy(row_id_col)
        .agg(
            F.struct(F.count("*").alias("n"), F.sum(log_count).alias("logs")).alias(
                unlisted_col
            )
        )
    )

    stats = F.col(stats_col)
    unlisted_stats = F.col(unlisted_col)
    n_tokens = stats["n_words"] + 1
    n_known = (
        stats["n_listed"] + F.zeroifnull(unlisted_stats["n"]) + int(model.n_texts > 0)
    )
    log_end_count = math.log10(model.n_texts + 1)
    log_counts = (
        stats["log_counts"]
        + F.zeroifnull(unlisted_stats["logs"].cast("double"))
        + log_end_count
    )
    score = log_counts + stats["log_classes"]
    base_score = log_counts - n_tokens * math.log10(model.n_tokens + model.n_types + 1)
    scores = F.struct(
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )
    joined = text_stats.withColumn(stats_col, stats.dropFields("unlisted")).join(
        unlisted_totals, row_id_col, "left"
    )
    return unnest(
        joined.withColumn(stats_col, scores).drop(row_id_col, unlisted_col), stats_col
    )


def _tallies(docs: DataFrame, model: ClassModel, output_col: str) -> DataFrame:
    """Replace ``text`` with statistics from the broadcast lexicon and the words missing from it."""
    lexicon = model.lexicon
    classes = model.clustering.classes
    log_steps = model.log_steps()

    def compute_text_stats(texts: pa.Array) -> pa.Array:
        words = TokenizedBlock.of(texts)
        units, counts = lexicon.value.look_up(words.vocabulary)
        class_sequence = classes[unit_sequence(words, units)]
        transition_scores = log_steps[class_sequence[:-1], class_sequence[1:]]
        is_unlisted = (counts == 0)[words.codes]
        unlisted_offsets = lengths_to_offsets(is_unlisted)[words.offsets]
        fields = [
            words.lengths,
            words.lengths - np.diff(unlisted_offsets),
            np.bincount(
                offsets_to_run_ids(words.offsets),
                np.log10(counts + 1)[words.codes],
                len(texts),
            ),
            np.add.reduceat(
                transition_scores, lengths_to_offsets(words.lengths + 1)[:-1]
            ),
            pa.ListArray.from_arrays(
                unlisted_offsets, words.vocabulary.take(words.codes[is_unlisted])
            ),
        ]
        return pa.StructArray.from_arrays(fields, _TEXT_STATS_TYPE.names)

    return with_column_computed_once(
        docs, output_col, map_blocks(compute_text_stats, _TEXT_STATS_TYPE, "text")
    ).drop("text")
