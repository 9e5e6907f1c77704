"""Corpus word counts, and the size-limited vocabulary sent to every task.

Clustering operates on units. Each frequent word has its own unit. Rare and unseen words have too
few contexts to be clustered individually, so they are bucketed into units by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_marts.llm.blocks import (
    TokenizedBlock,
    block_slices,
    prepare_tasks,
    get_bytes_and_offsets,
)
from practice_marts.session import materialize

# Unit id that marks the end of a text and also precedes its first word.
BOUNDARY = 0

_COUNTING_BLOCK_BYTES = 2**22
_SUFFIX_BUCKETS = 1021
_FIRST_WORD_UNIT = 1 + _SUFFIX_BUCKETS
_MAX_LISTED_WORD_LENGTH = 64


def count_words(texts: DataFrame) -> DataFrame:
    """Materialize each distinct ``word`` in the ``text`` column with its count ``n``."""

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"], _COUNTING_BLOCK_BYTES):
                words = TokenizedBlock.of(batch["text"][block])
                yield pa.record_batch({"word": words.vocabulary, "n": words.counts})

    prepare_tasks(texts.sparkSession)
    partial_counts = texts.mapInArrow(count_partition_words, "word string, n long")
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )


@dataclass(frozen=True)
class Lexicon:
    """The top ``words`` by descending count. The first ``own_units`` each have their own unit."""

    words: pa.Array
    counts: np.ndarray
    own_units: int

    @classmethod
    def of(
        cls,
        word_counts: DataFrame,
        max_vocab_size: int,
        max_word_units: int,
        min_count: int,
    ) -> Lexicon:
        """Build a lexicon of up to ``max_vocab_size`` words of at most 64 bytes each.

        Words with equal counts are either all included or all excluded.
        """
        eligible_words = word_counts.filter(
            F.octet_length("word") <= _MAX_LISTED_WORD_LENGTH
        )
        histogram = (
            eligible_words.groupBy("n")
            .count()
            .orderBy(F.desc("n"))
            .limit(max_vocab_size)
            .toArrow()
        )
        frequencies = histogram["n"].to_numpy()
        cumulative_words = np.cumsum(histogram["count"].to_numpy())
        int64_max = np.iinfo(np.int64).max

        def get_count_threshold(max_words: int) -> int:
            return int(
                frequencies[cumulative_words <= max_words].min(initial=int64_max)
            )

        vocabulary = eligible_words.filter(
            F.col("n") >= get_count_threshold(max_vocab_size)
        ).toArrow()
        vocabulary = vocabulary.sort_by([("n", "descending"), ("word", "ascending")])
        counts = vocabulary["n"].to_numpy()
        n_word_units = np.count_nonzero(
            counts >= max(min_count, get_count_threshold(max_word_units))
        )
        return cls(vocabulary["word"].combine_chunks(), counts, int(n_word_units))

    @property
    def n_units(self) -> int:
        return _FIRST_WORD_UNIT + self.own_units

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. Out-of-vocabulary words have a count of 0."""
        oov_rank = len(self.words)
        ranks = pc.index_in(words, self.words).fill_null(oov_rank).to_numpy()
        data, offsets = get_bytes_and_offsets(words)
        last_bytes = data[offsets[1:] - 1].astype(np.int64)
        penultimate_bytes = data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(
            np.int64
        )
        suffix_units = 1 + (256 * penultimate_bytes + last_bytes) % _SUFFIX_BUCKETS
        units = np.where(ranks < self.own_units, _FIRST_WORD_UNIT + ranks, suffix_units)
        return units, np.append(self.counts, 0)[ranks]


def unit_sequence(block: TokenizedBlock, units: np.ndarray) -> np.ndarray:
    """Map a block's words to units, inserting ``BOUNDARY`` before, between and after its texts."""
    return np.insert(units[block.codes], block.offsets, BOUNDARY)
