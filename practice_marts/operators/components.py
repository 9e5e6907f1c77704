"""Connected components by local contraction.

Each iteration draws a new pseudo-random order and merges every node into the first node within
two hops (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018). A star of any size contracts in one iteration and a path of n nodes in about
log n. Fully contracted components are excluded from later iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.operators.skew import HotKeys, salted_join
from practice_marts.session import materialize


def components_by_shared_key(node_keys: DataFrame, *keys: str) -> DataFrame:
    """Group nodes that are connected by shared keys, directly or transitively.

    Takes ``node`` and ``keys`` columns; returns ``node`` and ``component`` for every node that
    shares a key with another. Nodes are linked to their key's minimum node rather than pairwise,
    so the edge count never exceeds the input row count. ``node_keys`` is scanned several times.
    """
    representatives = (
        node_keys.groupBy(*keys)
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("_greatest"))
        .filter(F.col("neighbour") != F.col("_greatest"))
    )
    return connected_components(
        salted_join(node_keys, representatives, *keys).select("node", "neighbour")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for linked nodes, given (``node``, ``neighbour``) edges.

    A component is labelled by one of its nodes. Each iteration is materialized to truncate lineage.
    """
    both_directions = F.array(
        _edge_struct("node", "neighbour"), _edge_struct("neighbour", "node")
    )
    edges = _materialize_edges(edges.select(F.inline(both_directions)))
    merges: list[DataFrame] = []
    while not merges or not edges.isEmpty():
        hot_keys = HotKeys.of(edges, "node")
        merges.append(
            materialize(
                _choose_merge_targets(edges, hot_keys, seed=len(merges)), "merges"
            )
        )
        edges = _materialize_edges(_contract_edges(edges, hot_keys, merges[-1]))

    labels = merges.pop()
    for previous_merge in reversed(merges):
        joined = salted_join(
            previous_merge, labels.toDF("target", "_final"), "target", how="left"
        )
        labels = joined.select("node", F.coalesce("_final", "target").alias("target"))
    return labels.toDF("node", "component")


def _edge_struct(node: str, neighbour: str) -> Column:
    return F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter(F.col("node") != F.col("neighbour")).distinct(), "links"
    )


def _choose_merge_targets(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` it merges into, which may be itself."""

    def rank(node: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_endpoint = F.when(rank("node") < rank("neighbour"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    one_hop_min = edges.groupBy("node").agg(
        F.min_by(min_endpoint, rank(min_endpoint)).alias("first")
    )
    return (
        hot_keys.join(edges, one_hop_min)
        .groupBy(F.col("neighbour").alias("node"))
        .agg(F.min_by("first", rank("first")).alias("target"))
    )


def _contract_edges(
    edges: DataFrame, hot_keys: HotKeys, targets: DataFrame
) -> DataFrame:
    """Replace both endpoints of each edge with their merge targets, one endpoint per join."""
    for _ in range(2):
        edges = (
            hot_keys.join(edges, targets)
            .select("neighbour", "target")
            .toDF("node", "neighbour")
        )
    return edges
