"""Tests for tokenizing blocks of text."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from practice_marts.llm.blocks import (
    TokenizedBlock,
    block_slices,
    pack,
    map_blocks,
    unpack,
)
from tests.llm.corpora import lower, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB é\t\n\x0b\x0c\r\x1c\x85\xa0\x00😀"), min_size=2))
def test_tokenization_matches_regex_on_sliced_array(texts):
    block = TokenizedBlock.of(pa.array(texts)[1:])
    tokens = block.vocabulary.take(block.codes).to_pylist()
    actual = [tokens[start:end] for start, end in zip(block.offsets, block.offsets[1:])]
    assert actual == [split_words(lower(text)) for text in texts[1:]]


def test_block_slices_cover_each_text_once_without_splitting():
    texts = pa.array(["ab", "", "cd", "e" * 50, "f", "g"])
    blocks = [texts[block].to_pylist() for block in block_slices(texts, 4)]
    assert blocks == [["ab", "", "cd"], ["e" * 50], ["f", "g"]]


def test_pack_unpack_round_trip():
    blobs = pack(np.arange(7), np.array([0, 3, 3, 7]))
    reordered = pa.chunked_array([blobs[2:], blobs[:2]])
    assert unpack(reordered, np.int64).tolist() == [3, 4, 5, 6, 0, 1, 2]


def test_map_blocks_decodes_invalid_utf8_as_replacement_character(spark):
    # These bytes are deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    identity_expr = map_blocks(
        lambda texts: pa.array(texts.to_pylist()), pa.string(), "text"
    )
    assert invalid_df.select(identity_expr).first()[0] == "a\ufffdb"
