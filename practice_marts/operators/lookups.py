"""Joins that broadcast a side only when its size is bounded or measured to be small."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)

from practice_marts.operators.skew import HotKeys
from practice_marts.session import materialize

BROADCAST_SETTING = "spark.practice_marts.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Hash table overhead per row and per value, excluding the value's content.
_ROW_BYTES = 16
_VALUE_BYTES = 8
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with few rows per key, for joins with potentially skewed data.

    Small tables are broadcast. Larger ones use a shuffle join with hot keys salted.
    """

    rows: DataFrame
    keys: list[str]
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> Lookup:
        """Create a lookup, estimating its size in a separate Spark job.

        ``df`` should already be materialized or be cheap to compute.
        """
        size_bytes = df.agg(_estimate_total_bytes(df)).first()["bytes"]
        return cls(df, list(keys), size_bytes <= _get_broadcast_threshold(df))

    @classmethod
    def store(cls, df: DataFrame, *keys: str) -> Lookup:
        """Materialize ``df`` to shared storage, estimating its size during the write."""
        observation = Observation()
        materialized = materialize(
            df.observe(observation, _estimate_total_bytes(df)), "lookup"
        )
        return cls(
            materialized,
            list(keys),
            observation.get["bytes"] <= _get_broadcast_threshold(df),
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to this lookup table using an inner, left, semi or anti join."""
        return join_lookups(df, self, how=how)


def join_lookups(df: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Join each of ``lookups`` to ``df``, which must contain all of their join keys."""
    joined = df
    for lookup in lookups:
        if lookup.is_small:
            joined = joined.join(F.broadcast(lookup.rows), lookup.keys, how)
        else:
            joined = HotKeys.of(df, *lookup.keys).join(joined, lookup.rows, how)
    return joined


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate the size of ``df`` in a separate job and add a broadcast hint if it is small."""
    return F.broadcast(df) if Lookup.of(df).is_small else df


def anti_join(df: DataFrame, exclusions: DataFrame, key: str) -> DataFrame:
    """Anti join ``df`` against ``exclusions``, broadcasting them if small to avoid a shuffle.

    Otherwise, only the rows of ``df`` that pass a Bloom filter are shuffled.
    """
    lookup = Lookup.of(exclusions.select(key), key)
    if lookup.is_small:
        return lookup.join(df, "left_anti")
    bloom_filter = KeyFilter.of(exclusions, key)
    return bloom_filter.failing(df).unionByName(
        lookup.join(bloom_filter.passing(df), "left_anti")
    )


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on join keys, used to prune non-matching rows before a shuffle.

    It is a table of 64-bit words, capped to fit the broadcast threshold. There are no false
    negatives, even for null keys. At the default threshold, the false positive rate is about
    0.01% for two million keys and 5% for twenty million.
    """

    words: DataFrame
    keys: tuple[str, ...]
    most_words: int

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> KeyFilter:
        """Build a filter on the ``keys`` of ``df``, evaluated lazily by the job that uses it."""
        max_words = max(
            1, _get_broadcast_threshold(df) // (_ROW_BYTES + 2 * _VALUE_BYTES)
        )
        word_index, mask = _word_index_and_mask(keys, max_words)
        words = df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        return cls(words, keys, max_words)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._match(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._match(df, "left_anti")

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = _word_index_and_mask(self.keys, self.most_words)
        might_contain = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.words), might_contain, how)


def _word_index_and_mask(
    keys: tuple[str, ...], num_words: int
) -> tuple[Column, Column]:
    one = F.lit(1).cast("long")
    # Shifting a long uses only the low six bits of the shift amount.
    offsets = (F.shiftright(F.hash(*keys), 6 * i) for i in range(_BITS_PER_KEY))
    bits = (F.call_function("shiftleft", one, offset) for offset in offsets)
    return F.pmod(F.xxhash64(*keys), F.lit(num_words)), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def _estimate_total_bytes(df: DataFrame) -> Column:
    value_sizes = (
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return F.coalesce(F.sum(sum(value_sizes, F.lit(_ROW_BYTES))), F.lit(0)).alias(
        "bytes"
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    overhead = F.lit(_VALUE_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        size = overhead + F.octet_length(value)
    elif isinstance(data_type, StructType):
        size = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            overhead,
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        size = F.aggregate(
            value,
            overhead,
            lambda acc, item: acc + _estimate_value_bytes(item, element_type),
        )
    elif isinstance(data_type, MapType | VariantType | UserDefinedType):
        raise TypeError(f"can't measure a column of type {data_type.simpleString()}")
    else:
        return overhead
    return F.coalesce(size, overhead)
