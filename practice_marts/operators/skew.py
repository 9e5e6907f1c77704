"""Hot key detection and data skew mitigation."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from practice_marts.session import create_small_dataframe

HOT_KEY_SETTING = "spark.practice_marts.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 20_000
_SAMPLED_ROWS_PER_HOT_KEY = 200
_MAX_HOT_KEYS = 10_000
_MAX_TASKS_PER_KEY = 10_000

Transformation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of ``keys``, each with the number of tasks to distribute it across.

    ``found`` is None if there are no hot keys. It is capped at the 10,000 most frequent so it can
    be broadcast; any key beyond the cap has less than 0.01% of the rows.
    """

    keys: list[str]
    found: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> HotKeys:
        """Estimate hot keys from a sample. Sampling affects partitioning but never results.

        This triggers a Spark job, so materialize ``df`` first if it is expensive to compute.
        """
        spark = df.sparkSession
        threshold = int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        num_tasks = F.least(
            F.ceil(F.count("*") / (fraction * threshold)), F.lit(_MAX_TASKS_PER_KEY)
        )
        hot_keys_df = (
            df.select(_hash_keys(keys).alias("_hot_key"))
            .sample(fraction, seed=0)
            .groupBy("_hot_key")
            .agg(num_tasks.alias("_tasks"))
            .filter(F.col("_tasks") > 1)
            .orderBy(F.desc("_tasks"))
            .limit(_MAX_HOT_KEYS)
        )
        hot_keys = [row.asDict() for row in hot_keys_df.collect()]
        return cls(
            list(keys),
            (
                create_small_dataframe(spark, hot_keys, hot_keys_df.schema)
                if hot_keys
                else None
            ),
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner, left, semi or anti join ``df`` to a ``lookup_df`` that has few rows per key.

        Hot keys are salted, and only their lookup rows are replicated. Adaptive query execution
        can't split a skewed join when one side is an aggregate over the join key.
        """
        if self.found is None:
            return df.join(lookup_df, self.keys, how)
        num_salts = F.coalesce("_tasks", F.lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            return (
                self._match(side_df, "left")
                .withColumn("_salt", salt)
                .drop(*self.found.columns)
            )

        salted_df = add_salt(df, F.pmod(_draw(df), num_salts))
        replicated_df = add_salt(
            lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")

    def per_key(
        self, df: DataFrame, gathered: Transformation, crowded: Transformation
    ) -> DataFrame:
        """Transform non-skewed keys and hot keys separately, and union the results.

        ``gathered`` receives the non-skewed rows, already partitioned by key, and needs no further
        shuffle. ``crowded`` receives the hot keys' rows and must keep them spread across partitions.
        """
        if self.found is None:
            return gathered(df.repartition(*self.keys))
        non_skewed_df = self._match(df, "left_anti").repartition(*self.keys)
        return gathered(non_skewed_df).unionByName(
            crowded(self._match(df, "left_semi"))
        )

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            F.broadcast(self.found), _hash_keys(self.keys) == F.col("_hot_key"), how
        )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting any hot keys detected in ``df``."""
    return HotKeys.of(df, *keys).join(df, lookup_df, how)


def with_group_totals(df: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Add each non-null key's aggregates to its rows. Unlike a window, this splits hot keys."""
    totals_df = df.groupBy(key).agg(*(expr.alias(name) for name, expr in aggs.items()))
    return salted_join(df, totals_df, key)


def _hash_keys(keys: Iterable[str]) -> Column:
    """Hash the key columns, nulls included, to 64 bits. A collision only salts a non-skewed key."""
    return F.xxhash64(*keys)


def _draw(df: DataFrame) -> Column:
    """Return a per-row hash for salting that, unlike a random value, is stable across task retries.

    Column values spread a key confined to one partition, and the partition ID spreads exact
    duplicates. Fractional and array columns are excluded because they can depend on row order.
    """
    stable_types = IntegralType | StringType | BinaryType | DateType | TimestampNTZType
    columns = (
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, stable_types)
    )
    return F.xxhash64(F.spark_partition_id(), *columns)
