"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Documents with identical shingle sets form an equivalence class, represented by one node.
   Nodes with too few shared shingles are pruned.
2. Similar sets share one of their rarest shingles (prefix filter) and have similar sizes (length
   filter), so nodes are partitioned into tiles by those shingles and by size band.
3. Within each tile, bitmap signatures prune most pairs, and the rest are verified on sorted arrays.

When only connected components are needed, each node is first compared with the most typical node
nearby. This connects most of a near-duplicate cluster in linear time, and the tiles then skip
pairs that are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.llm import tiles
from practice_marts.llm.columns import temp_column_name
from practice_marts.llm.shingles import describe_shared_shingles, profile_shingle_sets
from practice_marts.operators.components import connected_components
from practice_marts.operators.lookups import Lookup
from practice_marts.operators.skew import salted_join, with_group_totals
from practice_marts.session import materialize

# Maximum ratio between set sizes in the same band.
_BAND_RATIO = 1.2
# Approximate upper bounds on the nodes and shingles on one side of a tile.
_NODES_PER_JOIN_SIDE = 512
_SHINGLES_PER_JOIN_SIDE = 2**20
# Number of shingles per node used to look up a more typical node as its star centre.
_LANDMARKS = 8

_SHINGLE_SET_SCHEMA = pa.schema(
    [
        ("node", pa.int64()),
        ("size", pa.int64()),
        ("n_shared", pa.int64()),
        ("shingles", pa.binary()),
        ("bitmap", pa.binary()),
        ("rarest", pa.list_(pa.int64())),
        ("landmarks", pa.list_(pa.int64())),
        ("typicality", pa.float64()),
    ]
)


@dataclass(frozen=True)
class JaccardJoin:
    """Materialized shingle sets of a corpus, used to compute similar pairs and components."""

    profiles: DataFrame
    classes: DataFrame
    sets: DataFrame
    percent: int
    side_nodes: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        side_nodes: int = _NODES_PER_JOIN_SIDE,
    ) -> JaccardJoin:
        """Prepare the self-join of ``docs``, which must have an integer ``doc_id`` and a ``text``.

        A document's set holds the distinct ``width``-word shingles of its full text, with A-Z
        lowercased; a shorter text is a single shingle. Two documents match if their Jaccard
        similarity is at least ``percent`` / 100. Null or blank text has an empty set and no matches.

        Rows with a null id are dropped. Rows are deduplicated by id, keeping the text that sorts
        last. Other columns are ignored, and empty input produces empty results.
        ``side_nodes`` limits the work per task and does not affect the results.
        """
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")
        valid_docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
        valid_docs = _deduplicate_by_id(valid_docs)
        profiles = profile_shingle_sets(valid_docs, width)
        classes = materialize(
            profiles.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("size")),
            "shingle-classes",
        )
        sets = describe_shared_shingles(
            valid_docs,
            profiles,
            classes,
            width,
            partial(_describe, percent),
            _SHINGLE_SET_SCHEMA,
        )
        sets = materialize(sets, "shingle-sets")
        return cls(profiles.drop("crowded"), classes, sets, percent, side_nodes)

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same set."""
        return self._per_document(
            self.classes.withColumnRenamed("node", "class_id"), "class_id"
        )

    def pairs(self) -> DataFrame:
        """Return each matching class pair once: ``class_id`` < ``other_id``, and ``jaccard``.

        The output is quadratic in the size of a near-duplicate cluster; ``components`` avoids this.
        """
        edges = self._links(
            self.sets.withColumn("label", F.col("node")), spanning=False
        )
        endpoints = F.least("node", "neighbour"), F.greatest("node", "neighbour")
        return (
            edges.select(*endpoints, "jaccard")
            .toDF("class_id", "other_id", "jaccard")
            .distinct()
        )

    def link_counts(self, pairs: DataFrame) -> DataFrame:
        """Return ``membership`` plus ``n_links``, each document's match count given ``pairs``."""
        members = materialize(self.membership(), "membership")
        class_sizes = members.groupBy("class_id").count()
        edges = pairs.select("class_id", "other_id").union(
            pairs.select("other_id", "class_id")
        )
        neighbour_sizes = salted_join(
            edges, class_sizes.toDF("other_id", "count"), "other_id"
        ).drop("other_id")
        n_links = (F.sum("count") - 1).alias("n_links")
        totals = class_sizes.union(neighbour_sizes).groupBy("class_id").agg(n_links)
        return salted_join(members, totals, "class_id").select(
            *members.columns, "n_links"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        ``component_id`` is the smallest id in the document's connected component, including its own.
        """
        stars = materialize(self._stars(), "stars")
        labelled_sets = self.sets.join(stars, "node")
        edges = self._links(labelled_sets, spanning=True).select(
            "label", "neighbour_label"
        )
        # A star's centre may itself belong to the star of a node with higher typicality.
        centres = stars.select(F.col("label").alias("node")).distinct()
        edges = edges.union(stars.join(centres, "node", "left_semi")).toDF(
            "node", "neighbour"
        )

        label_components = connected_components(edges).toDF("label", "component")
        nodes = salted_join(stars, label_components, "label", how="left").select(
            "node", F.coalesce("component", "label").alias("component")
        )
        nodes = materialize(nodes, "components")
        nodes = with_group_totals(nodes, "component", smallest=F.min("node"))
        classes = self.classes.join(nodes, "node", "left")
        classes = classes.withColumn("component_id", F.coalesce("smallest", "node"))
        return self._per_document(classes, "component_id")

    def _per_document(self, classes: DataFrame, id_col: str) -> DataFrame:
        joined = salted_join(
            self.profiles, classes.select("digest", id_col), "digest", how="left"
        )
        return joined.select(
            "doc_id", "n_shingles", F.coalesce(id_col, "doc_id").alias(id_col)
        )

    def _stars(self) -> DataFrame:
        """Assign each ``node`` a ``label``: a matching star centre, or the node itself."""
        landmarks = self.sets.select(
            "node", "size", "typicality", F.explode("landmarks").alias("mark")
        )
        sort_key = F.struct("typicality", "node", "size")
        votes = with_group_totals(landmarks, "mark", centre=F.max(sort_key))
        sizes = F.col("size"), F.col("centre.size")
        candidates = (
            votes.filter(100 * F.least(*sizes) >= self.percent * F.greatest(*sizes))
            .groupBy("node", "centre")
            .count()
            .groupBy("node")
            .agg(F.max(F.struct("count", "centre"))["centre"].alias("centre"))
            .filter(F.col("node") != F.col("centre.node"))
            .select("node", F.col("centre.node").alias("centre"), "centre.size")
        )
        candidates = materialize(candidates, "followers")
        n_partitions = self._parts(F.count("*"), F.max("size"))
        with_partition_counts = with_group_totals(
            candidates, "centre", parts=n_partitions
        )
        tile = F.concat_ws(":", "centre", F.pmod(F.xxhash64("node"), "parts")).alias(
            "tile"
        )
        members = (
            with_partition_counts.select(
                tile, F.posexplode(F.array("centre", "node")).alias("place", "node")
            )
            .distinct()
            .select(
                "tile",
                F.when(F.col("place") == 0, tiles.LEFT)
                .otherwise(tiles.RIGHT)
                .alias("side"),
                "node",
                F.col("node").alias("label"),
            )
        )
        edges = tiles.verify(members, self.sets, self.percent, spanning=False)
        assignments = edges.select("neighbour", "node").toDF("node", "centre")
        nodes = self.sets.select("node").join(assignments, "node", "left")
        return nodes.select("node", F.coalesce("centre", "node").alias("label"))

    def _links(self, labelled_sets: DataFrame, spanning: bool) -> DataFrame:
        members = self._tiles(
            materialize(self._size_bands(labelled_sets), "size-bands")
        )
        candidates = tiles.prefilter_by_bitmap(members, self.sets, self.percent)
        return tiles.verify(candidates, self.sets, self.percent, spanning)

    def _size_bands(self, labelled_sets: DataFrame) -> DataFrame:
        """Assign size bands so that any two similar nodes with different labels share a band.

        A pair is co-located by its rarest common shingle, in the band of the smaller set. A
        shingle's ``leader`` is the label of the most typical node containing it. Shingles with the
        same leader mostly occur in the same nodes, so they share their bands.
        """
        size = F.col("size")
        max_match_size = F.col("reach")
        prefixes = labelled_sets.select(
            "node", "label", "size", "n_shared", "typicality", "rarest"
        )
        # Positional filter: if this is the first common shingle, the overlap is limited to the
        # shingles from this position on, so a match can have at most ``max_match_size`` shingles.
        max_overlap = F.col("n_shared") - F.col("place")
        postings = (
            materialize(prefixes, "rarest-shingles")
            .select("*", F.posexplode("rarest").alias("place", "shingle"))
            .withColumn(
                "reach",
                F.floor(max_overlap * (100 + self.percent) / self.percent) - size,
            )
        )
        cross_label_shingles = (
            postings.groupBy("shingle")
            .agg(
                (F.min("label") != F.max("label")).alias("is_contested"),
                F.max_by("label", "typicality").alias("leader"),
                F.min(F.when(max_match_size >= size, size)).alias("smallest"),
            )
            .filter(F.col("is_contested") & F.col("smallest").isNotNull())
        )
        # max_by breaks ties nondeterministically, so materialize to keep leaders stable on retries.
        cross_label_shingles = materialize(cross_label_shingles, "contested-shingles")
        min_band = _size_band(F.ceil(size * self.percent / 100))
        return (
            salted_join(postings, cross_label_shingles, "shingle")
            .filter(F.least(size, max_match_size) >= F.col("smallest"))
            .groupBy("leader", "node", "label", "size")
            .agg(F.max(F.least(size, max_match_size)).alias("largest"))
            .withColumn(
                "band", F.explode(F.sequence(min_band, _size_band(F.col("largest"))))
            )
        )

    def _tiles(self, banded_nodes: DataFrame) -> DataFrame:
        """Partition each band and create a tile for each pair of partitions to compare.

        Nodes with the leader's label go in the last partitions and are not compared with each other.
        """
        has_other_label = F.col("label") != F.col("leader")
        bands = (
            banded_nodes.groupBy("leader", "band")
            .agg(
                self._parts(F.count_if(has_other_label), F.max("size")).alias("outer"),
                self._parts(F.count_if(~has_other_label), F.max("size")).alias("inner"),
                F.min("size").alias("least"),
                F.count("*").alias("nodes"),
            )
            .filter((F.col("outer") > 0) & (F.col("nodes") > 1))
            .filter(_size_band(F.col("least")) == F.col("band"))
        )
        n_outer = F.col("outer")
        n_inner = F.col("inner")
        node_hash = F.xxhash64("node")
        partition = F.col("part")
        other_partition = F.col("other")
        node_partition = F.when(has_other_label, F.pmod(node_hash, n_outer)).otherwise(
            n_outer + F.pmod(node_hash, n_inner)
        )
        paired_partitions = F.sequence(
            F.lit(0), F.when(has_other_label, n_outer + n_inner).otherwise(n_outer) - 1
        )
        tile = F.concat_ws(
            ":",
            "leader",
            "band",
            F.least(partition, other_partition),
            F.greatest(partition, other_partition),
        )
        side = F.when(partition < other_partition, tiles.LEFT).when(
            partition > other_partition, tiles.RIGHT
        )
        return (
            salted_join(banded_nodes, bands, "leader", "band")
            .select(
                "*",
                node_partition.alias("part"),
                F.explode(paired_partitions).alias("other"),
            )
            .select(
                tile.alias("tile"),
                side.otherwise(tiles.BOTH).alias("side"),
                "node",
                "label",
            )
        )

    def _parts(self, n_nodes: Column, size: Column) -> Column:
        """Return the number of partitions needed for ``n_nodes`` sets of ``size`` shingles."""
        n_partitions = F.ceil(
            F.greatest(
                n_nodes / self.side_nodes, n_nodes * size / _SHINGLES_PER_JOIN_SIDE
            )
        )
        return F.least(n_nodes, n_partitions)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, unchanged.

    Rows with a null id or no words match nothing and are kept. Rows are first deduplicated by id,
    keeping one whose text sorts last. Other columns pass through, regardless of their names.
    """
    docs = _deduplicate_by_id(docs)
    components = JaccardJoin.of(docs, width, percent).components()
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    packed_rows = docs.select("doc_id", F.struct("*").alias("row"))
    return (
        Lookup.store(duplicate_ids, "doc_id")
        .join(packed_rows, "left_anti")
        .select("row.*")
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping null-id rows. Only ids are shuffled unless duplicates exist."""
    has_id = F.col("doc_id").isNotNull()
    if docs.filter(has_id).groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    temp_col = temp_column_name()
    sort_key = F.struct("text", F.struct("*").cast("string"))
    deduplicated = (
        docs.filter(has_id)
        .groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), sort_key).alias(temp_col))
    )
    return materialize(
        deduplicated.select(f"{temp_col}.*").union(docs.filter(~has_id)), "documents"
    )


def _size_band(size: Column) -> Column:
    return F.floor(F.log(_BAND_RATIO, size))


def _describe(
    percent: int, node: int, size: int, shingles: np.ndarray, holders: np.ndarray
) -> Iterator[tuple]:
    """Yield a ``_SHINGLE_SET_SCHEMA`` row if the node shares enough shingles to have a match."""
    # A match can lack at most this many shared shingles, so it must contain at least one of any
    # ``max_missing + 1`` of them.
    max_missing = len(shingles) - (size * percent + 99) // 100
    if max_missing >= 0:
        yield (
            node,
            size,
            len(shingles),
            shingles.tobytes(),
            tiles.bitmap(shingles, size),
            shingles[np.argsort(holders, kind="stable")[: max_missing + 1]],
            shingles[:_LANDMARKS].copy(),
            np.log(holders).sum(dtype=np.float64) / size,
        )
