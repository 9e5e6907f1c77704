"""Detect and remove benchmark contamination in training texts.

Texts are streamed through suffix automata of the benchmark items, which are built in parallel and
memory-mapped on the executors. Regardless of benchmark size, the corpus is scanned once and is
never shuffled or persisted. Matching is case-insensitive for ASCII letters, and both ASCII
punctuation and whitespace delimit words.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.llm.blocks import TokenizedBlock, map_blocks, prepare_tasks
from practice_marts.llm.columns import (
    temp_column_name,
    sanitize_text,
    with_column_computed_once,
    with_struct_fields,
    with_text,
)
from practice_marts.llm.mapped import distribute_file, serialize_table, map_file
from practice_marts.llm.suffix_automaton import SuffixAutomaton
from practice_marts.session import materialize

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_WORD = re.compile(f"[^{re.escape(_SEPARATORS.decode())}]+")

# Minimum number of slots in an automaton's bigram hash table per word in its items.
_SLOTS_PER_PAIR = 8
_HASH_MULTIPLIER = 0x9E3779B1

_LEAK_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("longest_match", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        (
            "hit_spans",
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        ),
        ("cut_text", pa.string()),
        ("leaks_again", pa.bool_()),
    ]
)
_EMPTY_LEAK_RESULT = dict(zip(_LEAK_RESULT_TYPE.names[1:], [0, 0, [], [], None, False]))


@dataclass(frozen=True)
class Benchmark:
    """Benchmark ``items`` (with ``item_id`` and ``text`` columns) and their match thresholds.

    A passage matches if it has at least ``min_words`` words or covers at least ``min_coverage`` of
    the item's words. Items without words never match. Items that share an id are reported as one,
    and a null id is reported as an empty string.

    Items are partitioned by total size into about ``automaton_bytes`` of input per automaton. This
    bounds the memory of each build task and does not affect the results.
    """

    items: DataFrame
    min_words: int = 10
    min_coverage: float = 1.0
    automaton_bytes: int = 2**20

    def automata(self) -> list[str]:
        """Build the automata, distribute them to the executors and return their file names."""
        spark = self.items.sparkSession
        item_id = sanitize_text(F.col("item_id").cast("string"))
        items_df = self.items.select(
            item_id.alias("name"), sanitize_text().alias("text")
        )
        total_bytes = items_df.agg(
            F.sum(F.octet_length("name") + F.octet_length("text") + 1)
        ).first()[0]
        n_partitions = max(1, math.ceil((total_bytes or 0) / self.automaton_bytes))
        partition_id = F.pmod(F.xxhash64("name", "text"), F.lit(n_partitions)).cast(
            "int"
        )
        build = partial(
            _build_automaton, partial(_window_size, self.min_words, self.min_coverage)
        )

        prepare_tasks(spark)
        automata_df = (
            items_df.distinct()
            .repartitionById(n_partitions, partition_id)
            .mapInArrow(build, "content binary")
        )
        rows = materialize(automata_df, "automata").toLocalIterator()
        return [distribute_file(spark, "automaton", bytes(row.content)) for row in rows]


def find_leaks(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Add columns describing the overlap between each full ``text`` and the benchmark.

    ``n_words`` is the word count, ``n_hit`` the number of words in matching passages, and
    ``longest_match`` the length of the longest match in words. ``hit_spans`` holds the matches as
    zero-based, end-exclusive word offsets, and ``item_ids`` the matched ids, sorted as strings.
    ``cut_text`` is the text with each span replaced by a newline, or null if nothing matched.
    ``leaks_again`` is true if the words around a removed span form a new match.

    Null or empty texts have zero words. Duplicate rows are preserved, empty input gives empty
    output, and an empty benchmark matches nothing. The seven output columns overwrite input columns
    of the same name; other columns pass through.
    """
    return with_struct_fields(docs, _leak_result_column(benchmark))


def remove_leaks(
    docs: DataFrame, benchmark: Benchmark, max_hit_share: float = 0.5
) -> DataFrame:
    """Remove the spans found by ``find_leaks`` from ``text``, updating ``n_chars`` if present.

    A row is dropped if more than ``max_hit_share`` of its words match, or if the words around a
    removed span form a new match. Rows without a match, including those with null text, are
    unchanged. Other columns pass through regardless of their names.
    """
    temp_name = temp_column_name()
    leak_result = F.col(temp_name)
    should_keep = (
        leak_result["n_hit"] <= max_hit_share * leak_result["n_words"]
    ) & ~leak_result["leaks_again"]
    filtered_df = with_column_computed_once(
        docs, temp_name, _leak_result_column(benchmark)
    ).filter(should_keep)
    return with_text(filtered_df, leak_result["cut_text"]).drop(temp_name)


def _window_size(min_words: int, min_coverage: float, item_words: int) -> int:
    return max(1, min(min_words, math.ceil(min_coverage * item_words)))


def _build_automaton(
    window: Callable[[int], int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build and serialize a partition's automaton and its ``_find_candidate_runs`` lookups."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    words = TokenizedBlock.of(
        pa.array((row["text"] for row in rows), pa.string()), _SEPARATORS
    )
    if not len(words.codes):
        return
    rows_with_codes = zip(rows, np.split(words.codes, words.offsets[1:-1]))
    items = [
        (row["name"], codes.tolist()) for row, codes in rows_with_codes if len(codes)
    ]

    bigram_table = np.zeros(
        1 << (_SLOTS_PER_PAIR * len(words.codes)).bit_length(), np.uint8
    )
    bigram_table[_hash_bigrams(words.codes, len(bigram_table))] = True
    # The last entry is reserved for out-of-vocabulary words.
    min_window_sizes = np.full(
        len(words.vocabulary) + 1, np.iinfo(np.int32).max, np.int32
    )
    for _, codes in items:
        min_window_sizes[codes] = np.minimum(
            min_window_sizes[codes], window(len(codes))
        )

    arrays = {
        "vocabulary": words.vocabulary,
        "pairs": pa.array(bigram_table),
        "shortest_windows": pa.array(min_window_sizes),
        **SuffixAutomaton.of(items, window).arrays,
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    yield pa.record_batch({"content": [serialize_table(pa.table(row))]})


def _hash_bigrams(codes: np.ndarray, n_slots: int) -> np.ndarray:
    return (codes[:-1].astype(np.int64) * _HASH_MULTIPLIER + codes[1:]) & (n_slots - 1)


class _Hit(NamedTuple):
    """The matches found by one automaton in one candidate run of words."""

    spans: list[tuple[int, int]]
    longest_match: int
    item_ids: list[str]


def _scan_block(files: list[str], words: TokenizedBlock) -> dict[int, list[_Hit]]:
    """Return all hits in a block, keyed by row index. Automata are memory-mapped one at a time."""
    hits_by_row = defaultdict(list)
    for file in map(map_file, files if len(words.codes) else ()):
        arrays = {name: file[name].values for name in file.schema.names}
        automaton = SuffixAutomaton(arrays)
        code_lookup = (
            pc.index_in(words.vocabulary, arrays["vocabulary"]).fill_null(-1).to_numpy()
        )
        codes = code_lookup[words.codes]
        starts, ends = _find_candidate_runs(arrays, codes, words.offsets)
        row_indices = np.searchsorted(words.offsets, starts, "right") - 1
        runs = np.c_[row_indices, starts, ends, starts - words.offsets[row_indices]]
        for row_index, start, end, word_offset in runs.tolist():
            if occurrences := list(
                automaton.occurrences(codes[start:end].tolist(), word_offset)
            ):
                *span_bounds, match_lengths, windows = zip(*occurrences)
                spans = _merge_spans(zip(*span_bounds))
                hits_by_row[row_index].append(
                    _Hit(spans, max(match_lengths), automaton.items_with(windows))
                )
    return hits_by_row


def _find_candidate_runs(
    arrays: dict[str, pa.Array], codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the word runs that could contain a match.

    A match cannot span a bigram that occurs in no item, so the automaton restarts at such bigrams.
    A run between these boundaries is skipped if it is shorter than every window using its words.
    """
    bigram_table = arrays["pairs"].to_numpy().view(bool)
    in_vocabulary = codes >= 0
    is_boundary = np.ones(len(codes) + 1, bool)
    is_boundary[1:-1] = ~(
        in_vocabulary[:-1]
        & in_vocabulary[1:]
        & bigram_table[_hash_bigrams(codes, len(bigram_table))]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    min_lengths = np.minimum.reduceat(
        arrays["shortest_windows"].to_numpy()[codes], boundaries[:-1]
    )
    candidates = np.flatnonzero(np.diff(boundaries) >= min_lengths)
    return boundaries[candidates], boundaries[candidates + 1]


def _leak_result_column(benchmark: Benchmark) -> Column:
    return map_blocks(
        partial(_find_block_leaks, benchmark.automata()), _LEAK_RESULT_TYPE, "text"
    )


def _find_block_leaks(files: list[str], texts: pa.Array) -> pa.Array:
    words = TokenizedBlock.of(texts, _SEPARATORS)
    results = [
        {"n_words": n_words, **_EMPTY_LEAK_RESULT} for n_words in words.lengths.tolist()
    ]
    matched_results = []
    for row_index, hits in _scan_block(files, words).items():
        results[row_index] |= _summarize_hits(hits, texts[row_index].as_py())
        matched_results.append(results[row_index])

    cleaned_texts = pa.array(
        (result["cut_text"] for result in matched_results), pa.string()
    )
    for row_index in _scan_block(files, TokenizedBlock.of(cleaned_texts, _SEPARATORS)):
        matched_results[row_index]["leaks_again"] = True
    return pa.array(results, _LEAK_RESULT_TYPE)


def _summarize_hits(hits: list[_Hit], text: str) -> dict:
    spans = _merge_spans(span for hit in hits for span in hit.spans)
    return {
        "n_hit": sum(end - start for start, end in spans),
        "longest_match": max(hit.longest_match for hit in hits),
        "item_ids": sorted({item_id for hit in hits for item_id in hit.item_ids}),
        "hit_spans": [{"start": start, "end": end} for start, end in spans],
        "cut_text": _remove_spans(text, spans),
    }


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort the spans and merge those that are adjacent or overlapping."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Remove each span from the text, along with its trailing punctuation and whitespace."""
    char_offsets = [word.start() for word in _WORD.finditer(text)] + [len(text)]
    boundaries = [
        0,
        *(char_offsets[word_index] for span in spans for word_index in span),
        len(text),
    ]
    segments = (
        text[start:end].rstrip(" \t\r\n")
        for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return "\n".join(filter(None, segments))
