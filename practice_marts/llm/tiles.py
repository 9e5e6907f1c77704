"""Compare the sets within each tile using a bitmap prefilter followed by exact verification.

Each shingle flips one bit of its set's bitmap, so the Hamming distance between two bitmaps is at
most the size of the sets' symmetric difference. This gives an upper bound on their overlap (Sandes,
Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations",
2017).

Each row in a tile has a ``node``, a ``label`` shared by nodes known to be connected, and a
``side``. ``LEFT`` rows are compared with ``RIGHT`` rows, and ``BOTH`` rows with each other.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from practice_marts.llm.blocks import strings

LEFT, BOTH, RIGHT = 0, 1, 2

_BITS_PER_SHINGLE = 4
_ROWS_PER_BATCH = 10_000

_MEMBERS_SCHEMA = pa.schema(
    [
        ("tile", pa.string()),
        ("side", pa.int32()),
        ("node", pa.int64()),
        ("label", pa.int64()),
    ]
)
_EDGES_SCHEMA = pa.schema(
    [
        ("node", pa.int64()),
        ("neighbour", pa.int64()),
        ("label", pa.int64()),
        ("neighbour_label", pa.int64()),
        ("jaccard", pa.float64()),
    ]
)


def bitmap(shingles: np.ndarray, size: int) -> bytes:
    """Return the bitmap signature of ``shingles``, with a power-of-two width scaled to ``size``."""
    num_bits = max(64, 1 << (_BITS_PER_SHINGLE * size - 1).bit_length())
    return np.packbits(
        np.bincount((shingles >> 16) % num_bits, minlength=num_bits) & 1
    ).tobytes()


def prefilter_by_bitmap(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the ``members`` with a candidate bitmap match, so only their sets need to be shuffled."""

    def filter_tile(tile: list) -> Iterator[tuple]:
        has_candidate = np.zeros(len(tile), bool)
        for row, candidates in _iter_candidates(tile, _get_labels(tile), percent):
            has_candidate[row] = has_candidate[candidates] = True
        for member in (tile[row] for row in np.flatnonzero(has_candidate)):
            yield member.tile, member.side, member.node, member.label

    signatures = sets.select("node", "size", "n_shared", "bitmap")
    return _apply_per_tile(
        members.join(signatures, "node"), filter_tile, _MEMBERS_SCHEMA
    )


def verify(
    members: DataFrame, sets: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    """Return edges between differently labelled tile members that meet the Jaccard threshold.

    If ``spanning`` is set, pairs already connected by the tile's edges are skipped, so each tile
    yields fewer edges than it has members.
    """

    def find_edges(tile: list) -> Iterator[tuple]:
        labels = _get_labels(tile)
        for row, candidates in _iter_candidates(tile, labels, percent):
            for candidate in candidates.tolist():
                if labels[row] == labels[candidate]:
                    continue
                left, right = tile[row], tile[candidate]
                overlap = _intersection_size(left.shingles, right.shingles)
                union = left.size + right.size - overlap
                if 100 * overlap >= percent * union:
                    yield left.node, right.node, left.label, right.label, overlap / union
                    if spanning:
                        labels[labels == labels[candidate]] = labels[row]

    full_sets = sets.select("node", "size", "n_shared", "bitmap", "shingles")
    return _apply_per_tile(members.join(full_sets, "node"), find_edges, _EDGES_SCHEMA)


def _get_labels(tile: list) -> np.ndarray:
    return np.array([member.label for member in tile])


def _iter_candidates(
    tile: list, labels: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with its candidate matches among later rows, largest margin first."""
    sides, sizes, n_shared = np.array(
        [(row.side, row.size, row.n_shared) for row in tile]
    ).T
    words = min(len(member.bitmap) for member in tile) // 8
    bitmaps = np.array([_fold_bitmap(member.bitmap, words) for member in tile])
    first_candidate = np.count_nonzero(sides == LEFT)
    for row in np.flatnonzero(sides != RIGHT).tolist():
        rest = slice(max(first_candidate, row + 1), None)
        distance = np.bitwise_count(bitmaps[rest] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        distance = np.maximum(distance, np.abs(n_shared[rest] - n_shared[row]))
        max_overlap = (n_shared[rest] + n_shared[row] - distance) // 2
        margin = 100 * max_overlap - percent * (sizes[rest] + sizes[row] - max_overlap)
        candidates = np.flatnonzero((margin >= 0) & (labels[rest] != labels[row]))
        if len(candidates):
            yield row, rest.start + candidates[
                np.argsort(-margin[candidates], kind="stable")
            ]


def _fold_bitmap(signature: bytes, words: int) -> np.ndarray:
    """XOR-fold a bitmap down to ``words`` 64-bit words."""
    return np.bitwise_xor.reduce(np.frombuffer(signature, np.uint64).reshape(-1, words))


def _intersection_size(left: bytes, right: bytes) -> int:
    """Return the size of the intersection of two sorted arrays."""
    needles = np.frombuffer(left, np.int64)
    haystack = np.frombuffer(right, np.int64)
    return int(
        np.count_nonzero(haystack[np.searchsorted(haystack[:-1], needles)] == needles)
    )


def _apply_per_tile(
    members: DataFrame, func: Callable[[list], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each tile. Most are tiny, so avoid a grouped map's per-group overhead."""
    columns = members.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        member_cls = namedtuple("Member", columns)
        rows = (
            row
            for batch in batches
            for row in map(member_cls, *map(strings, batch.columns))
        )
        tiles = (list(tile) for _, tile in groupby(rows, lambda row: row.tile))
        results = (result for tile in tiles for result in func(tile))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema)

    sorted_members = members.repartition("tile").sortWithinPartitions(
        "tile", "side", "node"
    )
    return sorted_members.mapInArrow(process_partition, from_arrow_schema(schema))
