"""Vectorised processing of text blocks on executors, using arrays instead of Python objects.

A block holds a few megabytes of whole texts, or a single text if that is longer. Task memory
therefore depends on the longest text rather than on partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from practice_marts.llm.columns import sanitize_text
from practice_marts.session import ship_library

BLOCK_BYTES = 2**21

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this library to executors and cap Arrow batches at a few blocks, unless configured.

    Spark keeps several off-heap copies of each batch, and the default batch size is 64 MB.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * BLOCK_BYTES)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices that split ``texts`` into consecutive blocks of about ``block_bytes``.

    Releases unused Arrow memory after the last block, as an idle worker would otherwise retain it.
    """
    _, offsets = get_bytes_and_offsets(texts)
    for start, end in pairwise(find_run_offsets(offsets[:-1] // block_bytes).tolist()):
        yield slice(start, end)
    pa.default_memory_pool().release_unused()


def map_blocks(
    func: Callable[..., pa.Array],
    result_type: pa.DataType,
    text: Column | str,
    *extra_columns: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to sanitised, null-free blocks of ``text`` through an Arrow UDF."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[block] for column in columns)).cast(result_type)
            for block in block_slices(columns[0], block_bytes)
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    prepare_tasks(SparkSession.active())
    return F.arrow_udf(apply, from_arrow_type(result_type))(
        sanitize_text(text), *extra_columns
    )


@dataclass(frozen=True)
class TokenizedBlock:
    """The dictionary-encoded words of a block, with ASCII letters lowercased.

    Text ``i`` consists of ``codes[offsets[i]:offsets[i + 1]]``, which index ``vocabulary``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = b"") -> TokenizedBlock:
        """Tokenize ``texts`` on ASCII whitespace and the ASCII characters in ``separators``."""
        data, offsets = get_bytes_and_offsets(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        normalised = pa.LargeStringArray.from_buffers(
            len(texts),
            pa.py_buffer(offsets),
            pa.py_buffer(data.tobytes().translate(translation_table)),
        )
        tokens = pc.ascii_split_whitespace(normalised)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        word_offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(
            encoded.dictionary.cast(pa.string()),
            encoded.indices.to_numpy(),
            word_offsets,
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The frequency of each word in the vocabulary."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values in ``keys``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each run of ``values`` to one blob, which is far cheaper to shuffle than rows."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Deserialise ``blobs`` into a single flat array of ``dtype``."""
    chunks = blobs.chunks if isinstance(blobs, pa.ChunkedArray) else [blobs]
    return np.concatenate([get_bytes_and_offsets(chunk)[0] for chunk in chunks]).view(
        dtype
    )
