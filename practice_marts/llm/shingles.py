"""Build word shingle sets and reduce them to the inputs of a similarity join.

Each shingle is represented by a 64-bit hash. Shingles unique to one document cannot contribute to
any intersection, so only their count is kept. Most documents have too few shared shingles to be
similar to any other and are pruned at this stage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from practice_marts.llm.blocks import (
    TokenizedBlock,
    block_slices,
    lengths_to_offsets,
    offsets_to_run_ids,
    pack,
    map_blocks,
    find_run_offsets,
    strings,
    unpack,
)
from practice_marts.llm.columns import sanitize_text, with_struct_fields
from practice_marts.session import materialize

# Arguments: node id, set size, sorted shared shingles, and their approximate document frequencies.
DescribeFunction = Callable[[int, int, np.ndarray, np.ndarray], Iterable[tuple]]

_SHARED_SHINGLE_DTYPE = np.dtype(
    [("shingle", np.int64), ("owner", np.int64), ("holders", np.float32)]
)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SHINGLES_PER_BUCKET = 2**21
# Every Nth shingle in a block is sampled, and one sampled several times is treated as a hot key.
# This affects partitioning and the order in which shingles are probed, but never the result.
_HOLDERS_PER_REPORT = 256
_MIN_REPORTS = 3
_MAX_HOT_SHINGLES = 2**18

_PROFILE_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("crowded", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted shingle sets for a block of texts. Set ``i`` is ``shingles[offsets[i]:offsets[i + 1]]``."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Shingle each text. A text shorter than ``width`` words becomes a single shingle."""
        tokens = TokenizedBlock.of(texts)
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, strings(tokens.vocabulary.cast(pa.binary()))
        )
        token_hashes = np.fromiter(vocab_hashes, np.uint64, len(tokens.vocabulary))[
            tokens.codes
        ]
        lengths = np.repeat(tokens.lengths, tokens.lengths)
        remaining = np.repeat(tokens.offsets[1:], tokens.lengths) - np.arange(
            len(token_hashes)
        )

        hashes = token_hashes.copy()
        for step in range(1, width):
            hashes ^= hashes >> np.uint64(29)
            hashes *= _HASH_MULTIPLIER
            hashes[:-step] += token_hashes[step:] * (remaining[:-step] > step)
        is_start = remaining >= np.minimum(lengths, width)
        shingles = hashes[is_start].view(np.int64)
        offsets = lengths_to_offsets(is_start)[tokens.offsets]

        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return cls(shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets])

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set, used to detect duplicates."""
        spans = pairwise(self.offsets.tolist())
        return [
            xxhash.xxh3_128_digest(self.shingles[start:end]) for start, end in spans
        ]


def profile_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Materialize each document's ``n_shingles`` and set ``digest``, plus sampled shingles."""

    def profile_block(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, width)
        sample_start = sets.shingles.sum() % _HOLDERS_PER_REPORT
        samples = np.sort(sets.shingles)[sample_start::_HOLDERS_PER_REPORT]
        # Attach the samples for the whole block to its first document.
        samples_by_doc = pa.ListArray.from_arrays(
            [0] + [len(samples)] * len(texts), samples
        )
        fields = [np.diff(sets.offsets), sets.digests(), samples_by_doc]
        return pa.StructArray.from_arrays(fields, _PROFILE_TYPE.names)

    profiles = with_struct_fields(
        docs.select("doc_id", "text"), map_blocks(profile_block, _PROFILE_TYPE, "text")
    )
    return materialize(profiles.drop("text"), "shingle-profiles")


def describe_shared_shingles(
    docs: DataFrame,
    profiles: DataFrame,
    nodes: DataFrame,
    width: int,
    describe: DescribeFunction,
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``describe`` to the shingles each node shares with other documents and return its rows.

    ``nodes`` has one row per distinct set: its smallest document id as ``node``, and its ``size``.
    Shingles are shuffled into buckets of bounded size for counting, then the shared ones are
    shuffled by node into the same number of buckets. A bounded number of hot shingles are salted
    across all buckets, and their frequencies are estimated from the samples.
    """
    spark = docs.sparkSession
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        shuffle_partitions, math.ceil(total_shingles / _SHINGLES_PER_BUCKET)
    )
    hot_freqs = spark.sparkContext.broadcast(_DocumentFrequencies.as_reported(profiles))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"]):
                sets = ShingleSets.of(batch["text"][block], width)
                yield _build_postings(
                    batch["doc_id"][block].to_numpy(),
                    sets,
                    hot_freqs.value,
                    num_buckets,
                )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [
            batch[block]
            for batch in batches
            for block in block_slices(batch["shingles"])
        ]
        if blocks:
            bucket_freqs = _DocumentFrequencies.among(
                pa.chunked_array(block["shingles"] for block in blocks)
            )
            records = np.concatenate(
                [_shared(block, bucket_freqs, hot_freqs.value) for block in blocks]
            )
            yield _pack_by_bucket(
                _node_bucket(records["owner"], num_buckets), shared=records
            )

    def describe_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = {}
        chunks = [np.zeros(0, _SHARED_SHINGLE_DTYPE)]
        rows = []
        for batch in batches:
            sizes.update(
                zip(*(strings(batch[name].drop_null()) for name in ("node", "size")))
            )
            chunks.append(unpack(batch["shared"].drop_null(), _SHARED_SHINGLE_DTYPE))
        records = np.concatenate(chunks)
        order = np.argsort(records["owner"], kind="stable")
        for start, end in pairwise(find_run_offsets(records["owner"][order])):
            group = records[order[start:end]]
            if (node := int(group["owner"][0])) in sizes:
                shingle_order = np.argsort(group["shingle"])
                rows += describe(
                    node,
                    sizes[node],
                    group["shingle"][shingle_order],
                    group["holders"][shingle_order],
                )
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema)

    bucketed_nodes = nodes.select(
        _node_bucket(F.col("node"), num_buckets).cast("int").alias("bucket"),
        "node",
        "size",
    )
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .mapInArrow(emit_postings, "bucket int, shingles binary, owners binary")
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(count_shingles, "bucket int, shared binary")
        .unionByName(bucketed_nodes, allowMissingColumns=True)
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(describe_nodes, from_arrow_schema(schema))
    )


@dataclass(frozen=True)
class _DocumentFrequencies:
    """A sorted subset of the shared shingles, with the document frequency of each."""

    shingles: np.ndarray
    counts: np.ndarray

    @classmethod
    def as_reported(cls, profiles: DataFrame) -> _DocumentFrequencies:
        sample_counts = (
            profiles.select(F.explode("crowded").alias("shingle"))
            .groupBy("shingle")
            .count()
        )
        hot_shingles = sample_counts.where(F.col("count") >= _MIN_REPORTS)
        top_shingles = hot_shingles.orderBy(F.desc("count"), "shingle").limit(
            _MAX_HOT_SHINGLES
        )
        table = top_shingles.toArrow().sort_by("shingle")
        return cls(
            table["shingle"].to_numpy(), table["count"].to_numpy() * _HOLDERS_PER_REPORT
        )

    @classmethod
    def among(cls, blobs: pa.ChunkedArray) -> _DocumentFrequencies:
        shingles = unpack(blobs, np.int64)
        shingles.sort()
        duplicates = shingles[1:][shingles[1:] == shingles[:-1]]
        offsets = find_run_offsets(duplicates)
        return cls(duplicates[offsets[:-1]], np.diff(offsets) + 1)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Look up the document frequency of each shingle, returning 0 for unlisted ones."""
        if not len(self.shingles):
            return np.zeros(len(shingles), np.int64)
        indices = np.searchsorted(self.shingles[:-1], shingles)
        return self.counts[indices] * (self.shingles[indices] == shingles)


def _shared(
    postings: pa.RecordBatch,
    bucket_freqs: _DocumentFrequencies,
    hot_freqs: _DocumentFrequencies,
) -> np.ndarray:
    shingles, doc_ids = (
        unpack(postings[name], np.int64) for name in ("shingles", "owners")
    )
    estimated_freqs = hot_freqs.of(shingles)
    freqs = np.where(estimated_freqs, estimated_freqs, bucket_freqs.of(shingles))
    return np.rec.fromarrays(
        [array[freqs > 0] for array in (shingles, doc_ids, freqs)],
        _SHARED_SHINGLE_DTYPE,
    )


def _build_postings(
    doc_ids: np.ndarray,
    sets: ShingleSets,
    hot_freqs: _DocumentFrequencies,
    num_buckets: int,
) -> pa.RecordBatch:
    """Group a block's (shingle, document id) postings by bucket, skipping duplicate sets."""
    digests = sets.digests()
    min_id_rows = {digests[row]: row for row in np.argsort(doc_ids)[::-1].tolist()}
    is_canonical = np.zeros(len(doc_ids), bool)
    is_canonical[list(min_id_rows.values())] = True

    rows = offsets_to_run_ids(sets.offsets)
    posting_mask = is_canonical[rows]
    shingles = sets.shingles[posting_mask]
    posting_doc_ids = doc_ids[rows[posting_mask]]
    bucket_ids = shingles % num_buckets
    hot_indices = np.flatnonzero(hot_freqs.of(shingles))
    bucket_ids[hot_indices] = _node_bucket(posting_doc_ids[hot_indices], num_buckets)
    return _pack_by_bucket(bucket_ids, shingles=shingles, owners=posting_doc_ids)


def _pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per distinct bucket id, with each of ``columns`` packed into a blob."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(bucket_ids[order])
    blobs = {name: pack(array[order], offsets) for name, array in columns.items()}
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32), **blobs}
    )


def _node_bucket(nodes: Column | np.ndarray, num_buckets: int) -> Column | np.ndarray:
    """Hash nodes to buckets identically in Spark and NumPy. A Lehmer step scrambles patterned ids."""
    prime = 2**31 - 1
    return (nodes % prime + prime) * 950_706_376 % prime % num_buckets
