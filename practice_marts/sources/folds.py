"""Merge-on-read tables: changes are appended as deltas and merged with the base data when read.

Write cost depends only on the number of changed rows, not on the size of the table or partition.
Readers incur the merge cost until compaction merges the deltas into the base data.
"""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from practice_marts.operators.lookups import KeyFilter

_PACKAGE_PREFIX = f"{__name__.partition('.')[0]}."


class Fold(NamedTuple):
    """A reference to a function in this package that merges rows with the same ``keys``.

    The function name is stored with the table, so readers only need the table path. A partition's
    first folder holds its base data, and subsequent folders hold deltas.
    """

    function: str
    keys: tuple[str, ...]

    @classmethod
    def by(cls, function: Callable[[DataFrame], DataFrame], *keys: str) -> Fold:
        return cls(
            f"{function.__module__.removeprefix(_PACKAGE_PREFIX)}:{function.__name__}",
            keys,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return pkgutil.resolve_name(_PACKAGE_PREFIX + self.function)(df).select(
            *df.columns
        )

    def extend(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge ``delta_df`` into ``base_df``; a Bloom filter avoids shuffling unaffected rows."""
        key_filter = KeyFilter.of(delta_df, *self.keys)
        merged_df = self.apply(key_filter.passing(base_df).unionByName(delta_df))
        return key_filter.failing(base_df).unionByName(merged_df)
