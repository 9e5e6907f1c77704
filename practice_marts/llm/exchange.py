"""Exchange clustering: reassign words to maximize the likelihood of a class bigram model.

The objective is from Brown et al., "Class-Based n-gram Models of Natural Language", 1992. As in
Uszkoreit and Brants, "Distributed Word Clustering for Large Scale Class-Based Language Modeling",
2008, tasks evaluate moves for a subset of the words while all other assignments are held fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_marts.llm.blocks import (
    TokenizedBlock,
    block_slices,
    offsets_to_run_ids,
    pack,
    get_bytes_and_offsets,
    find_run_offsets,
    strings,
)
from practice_marts.llm.lexicon import BOUNDARY, Lexicon, unit_sequence
from practice_marts.session import materialize

# A context is encoded as 2 * the neighbouring unit's id, plus 1 for a left neighbour.
CONTEXT_DTYPE = np.dtype([("context", np.int32), ("n", np.int64)])
# Units are split into rounds by id modulo this value, since simultaneous moves can cancel out.
_ROUNDS_PER_SWEEP = 4
_MIN_SHARDS = 512
_WORDS_PER_SHARD = 2**22
_MAX_UNMERGED_CELLS = 2**20


@dataclass(frozen=True)
class Clustering:
    """The class assignment of each unit and the matrix of class bigram counts."""

    classes: np.ndarray
    pairs: np.ndarray

    @property
    def log_likelihood(self) -> float:
        """The corpus log-likelihood, up to a constant independent of the class assignments."""
        return float(
            _x_log_x(self.pairs).sum() - 2 * _x_log_x(self.pairs.sum(axis=1)).sum()
        )

    def best_class(self, unit: int, contexts: np.ndarray) -> int:
        """Return the class for ``unit`` that maximizes the likelihood with other units fixed."""
        n_classes = len(self.pairs)
        current_class = self.classes[unit]
        neighbours, sides = np.divmod(contexts["context"], 2)
        is_self_loop = neighbours == unit
        cells = 2 * self.classes[neighbours] + sides
        right_counts, left_counts = (
            np.bincount(cells, contexts["n"] * ~is_self_loop, 2 * n_classes)
            .reshape(-1, 2)
            .T
        )
        n_self_loops = contexts["n"][is_self_loop].sum() / 2

        remaining_counts = self.pairs.copy()
        remaining_counts[current_class] -= right_counts
        remaining_counts[:, current_class] -= left_counts
        remaining_counts[current_class, current_class] -= n_self_loops
        same_class_counts = remaining_counts.diagonal()
        gains = (
            _x_log_x_delta(
                remaining_counts[:, right_counts > 0], right_counts[right_counts > 0]
            ).sum(axis=1)
            + _x_log_x_delta(
                remaining_counts[left_counts > 0].T, left_counts[left_counts > 0]
            ).sum(axis=1)
            + _x_log_x_delta(
                same_class_counts, right_counts + left_counts + n_self_loops
            )
            - _x_log_x_delta(same_class_counts, right_counts)
            - _x_log_x_delta(same_class_counts, left_counts)
            - 2
            * _x_log_x_delta(
                remaining_counts.sum(axis=1) + left_counts,
                right_counts.sum() + n_self_loops,
            )
        )
        gains[self.classes[BOUNDARY]] = -np.inf
        return int(
            gains.argmax() if gains.max() > gains[current_class] else current_class
        )


def count_contexts(
    texts: DataFrame, lexicon: Broadcast[Lexicon], n_words: int
) -> DataFrame:
    """Materialize one row per ``unit``, with its context counts packed into a ``contexts`` blob.

    Counts are pre-aggregated per block before the shuffle, and the number of shards scales with the
    corpus size ``n_words``. Row size is bounded by the number of units, regardless of frequency.
    """
    n_units = lexicon.value.n_units
    n_shards = min(n_units, max(_MIN_SHARDS, n_words // _WORDS_PER_SHARD))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"]):
                yield _count_block_contexts(
                    batch["text"][block], lexicon.value, n_shards
                )

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            partial_counts += map(_decode_counts, strings(batch["counts"]))
            if sum(part.shape[1] for part in partial_counts[1:]) > _MAX_UNMERGED_CELLS:
                partial_counts = [_merge_counts(partial_counts)]
        cells, counts = _merge_counts(partial_counts)
        units, contexts = np.divmod(cells, 2 * n_units)
        unit_offsets = find_run_offsets(units)
        records = np.rec.fromarrays([contexts, counts], CONTEXT_DTYPE)
        yield pa.record_batch(
            {"unit": units[unit_offsets[:-1]], "contexts": pack(records, unit_offsets)}
        )

    partial_counts_df = texts.mapInArrow(count_partition, "shard long, counts binary")
    merged_df = partial_counts_df.groupBy("shard").applyInArrow(
        merge_shard, "unit long, contexts binary"
    )
    return materialize(merged_df, "word-contexts")


def cluster(
    contexts: DataFrame, unit_counts: np.ndarray, n_classes: int, n_sweeps: int
) -> Clustering:
    """Cluster the units into ``n_classes`` classes, plus class 0 reserved for the boundary.

    Initially the most frequent units each get their own class and the rest share the last one. Each
    sweep considers every unit once. A round's moves are accepted only if the likelihood increases.
    """
    initial_classes = np.full(len(unit_counts), n_classes)
    top_units = 1 + np.argsort(-unit_counts[1:], kind="stable")[: n_classes - 1]
    initial_classes[top_units] = 1 + np.arange(len(top_units))
    initial_classes[BOUNDARY] = 0

    best = _measure(contexts, initial_classes, n_classes + 1)
    movable_df = contexts.filter(f"unit != {BOUNDARY}")
    for round_index in range(n_sweeps * _ROUNDS_PER_SWEEP):
        proposed_classes = _propose_classes(
            movable_df.filter(
                F.col("unit") % _ROUNDS_PER_SWEEP == round_index % _ROUNDS_PER_SWEEP
            ),
            best,
        )
        if (proposed_classes != best.classes).any():
            candidate = _measure(contexts, proposed_classes, n_classes + 1)
            best = candidate if candidate.log_likelihood > best.log_likelihood else best
    return best


def _count_block_contexts(
    texts: pa.Array, lexicon: Lexicon, n_shards: int
) -> pa.RecordBatch:
    """Count a block's (unit, context) cells and return the encoded ``counts``, sharded by unit."""
    words = TokenizedBlock.of(texts)
    n_contexts = 2 * lexicon.n_units
    sequence = unit_sequence(words, lexicon.look_up(words.vocabulary)[0])
    base_keys = (sequence % n_shards * lexicon.n_units + sequence) * n_contexts
    keys = np.append(
        base_keys[:-1] + 2 * sequence[1:], base_keys[1:] + 2 * sequence[:-1] + 1
    )
    keys.sort()
    run_offsets = find_run_offsets(keys)
    shard_ids, cells = np.divmod(keys[run_offsets[:-1]], lexicon.n_units * n_contexts)
    shard_offsets = find_run_offsets(shard_ids)
    counts = np.diff(run_offsets)
    blobs = [
        _encode_counts(cells[start:end], counts[start:end])
        for start, end in pairwise(shard_offsets)
    ]
    return pa.record_batch({"shard": shard_ids[shard_offsets[:-1]], "counts": blobs})


def _encode_counts(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the sorted ``cells``, append ``counts`` and apply byte-stream-split encoding.

    The values are small, so most byte streams are runs of zeros that compress well in a shuffle.
    """
    values = np.concatenate([cells[:1], cells[1:] - cells[:-1], counts], dtype=np.int64)
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _decode_counts(blob: bytes) -> np.ndarray:
    """Decode a blob from ``_encode_counts`` into a two-row array of (cells, counts)."""
    values = (
        np.frombuffer(blob, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .reshape(2, -1)
    )
    values[0] = values[0].cumsum()
    return values


def _measure(contexts: DataFrame, classes: np.ndarray, n_classes: int) -> Clustering:
    """Count the class bigrams for the given assignments and return the resulting clustering.

    Each unit is processed by one task and contributes to at most ``n_classes`` cells, which bounds
    the data collected to the driver.
    """

    def count_class_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_classes * n_classes)
        for batch in batches:
            for block in block_slices(batch["contexts"]):
                data, offsets = get_bytes_and_offsets(batch["contexts"][block])
                records = data.view(CONTEXT_DTYPE)
                units = batch["unit"][block].to_numpy()[
                    offsets_to_run_ids(offsets // CONTEXT_DTYPE.itemsize)
                ]
                cells = classes[units] * n_classes + classes[records["context"] >> 1]
                totals += np.bincount(
                    cells, records["n"] * (~records["context"] & 1), len(totals)
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"counts": [_encode_counts(cells, totals[cells].astype(np.int64))]}
        )

    bigram_counts = np.zeros((n_classes, n_classes))
    for row in contexts.mapInArrow(count_class_bigrams, "counts binary").collect():
        cells, counts = _decode_counts(row.counts)
        bigram_counts.flat[cells] += counts
    return Clustering(classes, bigram_counts)


def _propose_classes(contexts: DataFrame, clustering: Clustering) -> np.ndarray:
    def find_best_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best_classes = [
                clustering.best_class(
                    unit.as_py(), np.frombuffer(blob.as_buffer(), CONTEXT_DTYPE)
                )
                for unit, blob in zip(batch["unit"], batch["contexts"])
            ]
            yield pa.record_batch(
                {"unit": batch["unit"], "chosen": pa.array(best_classes, pa.int64())}
            )

    moves = contexts.mapInArrow(find_best_classes, "unit long, chosen long").toArrow()
    classes = clustering.classes.copy()
    classes[moves["unit"].to_numpy()] = moves["chosen"].to_numpy()
    return classes


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    """Merge (cells, counts) arrays into one sorted by cell, summing counts for duplicate cells."""
    cells, counts = np.concatenate(partial_counts, axis=1)
    order = np.argsort(cells, kind="stable")
    starts = find_run_offsets(cells[order])[:-1]
    return np.stack([cells[order[starts]], np.add.reduceat(counts[order], starts)])


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
