"""Mix sources to target weights, where a document may belong to several sources.

Word counts are aggregated by pattern (a document's set of sources), and a min-cost flow determines
how many words each pattern contributes to each source. A pattern's documents are then sampled in
seeded hash order, repeated every epoch, with consecutive ranges assigned to its sources. Only the
range boundaries are searched for, so documents are never sorted or shuffled, at any source size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate, cycle, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from practice_marts.llm.columns import (
    temp_column_name,
    unnest,
    with_column_computed_once,
)
from practice_marts.llm.quotas import (
    Pattern,
    Source,
    in_source_order,
    solve_word_flows,
    allocate_budget,
)
from practice_marts.session import materialize, create_small_dataframe

# A mapping from source to weight, or a function that builds one from the sorted list of sources.
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# A draw is a row's seeded 60-bit hash. Thresholds are found by radix selection, 12 bits per pass.
_DRAW_BITS = 60
_DIGIT_BITS = 12

_SAMPLING_RANGE_SCHEMA = (
    "source string, source_size long, target double, "
    "first_epoch long, first_draw long, end_epoch long, end_draw long"
)


def cyclic_weights(*weights: float) -> Weights:
    """Assign ``weights`` to the sources in order, cycling through them as needed."""
    return lambda sources: dict(zip(sources, cycle(weights)))


@dataclass(frozen=True)
class Mix:
    """A data mixture whose budget is ``epochs`` times the total word count, split by ``weights``.

    No document is sampled more than ``max_epochs`` times. A source's target is capped at that
    multiple of its size, and the excess is redistributed to the others. A source without a weight
    gets nothing. Overlapping sources can jointly miss their targets, since each sampled word counts
    toward only one of them.

    Totals for up to ``max_patterns`` patterns are collected to the driver to solve the flow;
    exceeding that limit raises ``ValueError``.
    """

    weights: Weights
    epochs: float = 1.0
    max_epochs: int = 2
    seed: int = 0
    max_patterns: int = 100_000

    def allot(self, docs: DataFrame, sources: Column, size: Column) -> DataFrame:
        """Add the number of times each row is sampled, given its ``size`` and ``sources`` array.

        ``copies`` holds that number. ``allotments`` breaks it down by source, with the fields
        ``source``, ``source_size``, ``target`` and ``copies``. Documents are never split, so each
        end of a sampling range can be off by up to half a document. Sampling depends only on the
        seed and each row's ``doc_id`` and size; rows that match on both are sampled together.

        Null is a regular source that sorts last, and a null or empty array maps to it. Rows with a
        null or zero size are never sampled. Empty input gives empty output. Input columns with
        either output name are overwritten; others pass through.
        """
        result_col = temp_column_name()
        return unnest(
            self._with_allotments(docs, result_col, sources, size), result_col
        )

    def apply(self, docs: DataFrame, sources: Column, size: Column) -> DataFrame:
        """Return the mixed dataset, with one row for each copy assigned by ``allot``.

        ``copy`` is the zero-based copy index, and ``mixed_as`` is the source it counts toward.
        Input columns with either output name are overwritten; others pass through.
        """
        result_col = temp_column_name()
        copy_col = temp_column_name()
        repeated_sources = F.transform(
            f"{result_col}.allotments",
            lambda x: F.array_repeat(x.source, x.copies.cast("int")),
        )
        copies = F.transform(
            F.flatten(repeated_sources),
            lambda source, index: F.struct(
                index.alias("copy"), source.alias("mixed_as")
            ),
        )
        df = self._with_allotments(docs, result_col, sources, size)
        return unnest(
            df.withColumn(copy_col, F.explode(copies)).drop(result_col), copy_col
        )

    def _with_allotments(
        self, docs: DataFrame, result_col: str, sources: Column, size: Column
    ) -> DataFrame:
        size_col = temp_column_name()
        pattern_col = temp_column_name()
        ranges_col = temp_column_name()
        df = with_column_computed_once(
            docs, size_col, F.greatest(size.cast("long"), F.lit(0))
        )
        df = df.withColumn(pattern_col, _source_pattern(sources))
        draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", size_col), 64 - _DRAW_BITS
        )
        draws_df = df.select(pattern_col, draw, size_col).toDF(
            "pattern", "draw", "size"
        )

        def build_allotment(sampling_range: Column) -> Column:
            copies_at_start, copies_at_end = (
                sampling_range[f"{bound}_epoch"]
                + (draw < sampling_range[f"{bound}_draw"]).cast("long")
                for bound in ("first", "end")
            )
            copies = F.when(
                F.col(size_col) > 0, copies_at_end - copies_at_start
            ).otherwise(0)
            fields = (
                sampling_range[field].alias(field)
                for field in ("source", "source_size", "target")
            )
            return F.struct(*fields, copies.alias("copies"))

        allotments = F.transform(ranges_col, build_allotment)
        copies = F.aggregate(
            allotments["copies"], F.lit(0).cast("long"), lambda a, b: a + b
        )
        plan_df = F.broadcast(
            self._plan(materialize(draws_df, "lots")).toDF(pattern_col, ranges_col)
        )
        return (
            df.join(plan_df, pattern_col)
            .withColumn(
                result_col,
                F.struct(copies.alias("copies"), allotments.alias("allotments")),
            )
            .drop(size_col, pattern_col, ranges_col)
        )

    def _plan(self, draws_df: DataFrame) -> DataFrame:
        """Return one row per pattern with the sampling range of each of its sources."""
        sizes = self._pattern_sizes(draws_df)
        source_sizes: dict[Source, int] = {}
        for pattern, size in sizes.items():
            source_sizes.update(
                {source: source_sizes.get(source, 0) + size for source in pattern}
            )
        sources = sorted(source_sizes, key=in_source_order)
        weights = self.weights(sources) if callable(self.weights) else self.weights
        limits = {source: self.max_epochs * source_sizes[source] for source in sources}
        targets = allocate_budget(self.epochs * sum(sizes.values()), weights, limits)

        quotas = {source: round(target) for source, target in targets.items()}
        boundaries = {
            pattern: [
                divmod(end, sizes[pattern] or 1)
                for end in (0, *accumulate(flows.values()))
            ]
            for pattern, flows in solve_word_flows(
                sizes, quotas, self.max_epochs
            ).items()
        }
        offsets = {
            (pattern, offset)
            for pattern in boundaries
            for _, offset in boundaries[pattern]
        }
        thresholds = _find_draw_thresholds(draws_df, offsets)

        def build_ranges(pattern: Pattern) -> list[tuple]:
            bounds = [
                (epoch, thresholds[pattern, offset])
                for epoch, offset in boundaries[pattern]
            ]
            return [
                (source, source_sizes[source], targets[source], *start, *end)
                for source, (start, end) in zip(pattern, pairwise(bounds))
            ]

        schema = StructType.fromDDL(
            f"pattern array<string>, stretches array<struct<{_SAMPLING_RANGE_SCHEMA}>>"
        )
        plan_rows = (
            {"pattern": pattern, "stretches": build_ranges(pattern)}
            for pattern in sizes
        )
        return create_small_dataframe(draws_df.sparkSession, plan_rows, schema)

    def _pattern_sizes(self, draws_df: DataFrame) -> dict[Pattern, int]:
        totals = (
            draws_df.groupBy("pattern")
            .sum("size")
            .limit(self.max_patterns + 1)
            .collect()
        )
        if len(totals) > self.max_patterns:
            raise ValueError(
                f"more than {self.max_patterns} patterns: merge the smallest sources"
            )
        totals.sort(key=lambda row: list(map(in_source_order, row["pattern"])))
        return {tuple(pattern): size for pattern, size in totals}


def _source_pattern(sources: Column) -> Column:
    normalized = F.array_sort(F.array_distinct(sources.cast("array<string>")))
    return F.when(F.size(normalized) > 0, normalized).otherwise(
        F.array(F.lit(None).cast("string"))
    )


def _find_draw_thresholds(
    draws_df: DataFrame, places: set[tuple[Pattern, int]]
) -> dict[tuple[Pattern, int], int]:
    """Map each (pattern, word offset) to the draw threshold with the closest cumulative word count.

    Each pass sums word counts by the next radix digit of the draw, within the bucket containing the
    offset. This bounds the number of rows per offset and narrows the search to a single draw.
    """
    spark = draws_df.sparkSession
    schema = StructType.fromDDL(
        "pattern array<string>, place long, prefix long, rest long"
    )
    thresholds = {(pattern, offset): 0 for pattern, offset in places if not offset}
    searches = [
        {"pattern": pattern, "place": offset, "prefix": 0, "rest": offset}
        for pattern, offset in places - thresholds.keys()
    ]
    shift = _DRAW_BITS
    while searches:
        prefixed_df = draws_df.withColumn("prefix", F.shiftright("draw", shift))
        shift -= _DIGIT_BITS
        words = F.col("words")
        window = Window.partitionBy("pattern", "place").orderBy("prefix")
        buckets_df = (
            prefixed_df.join(
                F.broadcast(create_small_dataframe(spark, searches, schema)),
                ["pattern", "prefix"],
            )
            .groupBy(
                "pattern", "place", "rest", F.shiftright("draw", shift).alias("prefix")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn("rest", F.col("rest") - F.sum(words).over(window) + words)
            .filter(F.col("rest").between(0, words - 1))
        )
        searches = []
        for bucket in buckets_df.collect():
            if bucket.low == bucket.high or not bucket.rest:
                round_up = 2 * bucket.rest > bucket.words
                thresholds[tuple(bucket.pattern), bucket.place] = bucket.low + round_up
            else:
                searches.append(bucket.asDict())
    return thresholds
