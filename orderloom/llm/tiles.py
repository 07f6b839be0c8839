"""Pairwise comparison of large groups in bounded-size tiles, and connected components of the resulting matches."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.graph import connected_components
from orderloom.operators.joins import lookup


class UnionFind:
    """Task-local disjoint sets over item indices. Reduces any number of edges to one root pointer per item."""

    def __init__(self, size: int):
        self._roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            left_roots = self._roots[left]
            right_roots = self._roots[right]
            np.minimum.at(
                self._roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def roots(self) -> np.ndarray:
        """Return the smallest index in each item's component."""
        return self._roots


def build_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Pair the ``members`` of each ``tile`` (``left``) with those of each later tile in its ``group`` (``right``), up
    to ``last_partner``. Each tile also appears once with a null ``right`` for comparisons within the tile.

    Each pair is a separate row, so even a very large group is distributed across all tasks.
    """
    left = F.col("members").alias("left")
    self_pairs = tiles.select(
        "group", left, F.lit(None).cast(tiles.schema["members"].dataType).alias("right")
    )
    partner_tile = F.explode(F.sequence(F.col("tile") + 1, "last_partner")).alias(
        "tile"
    )
    left_tiles = tiles.filter(F.col("last_partner") > F.col("tile")).select(
        "group", partner_tile, left
    )
    right_tiles = tiles.filter(F.col("tile") > 0).select(
        "group", "tile", F.col("members").alias("right")
    )
    return self_pairs.unionByName(
        left_tiles.join(right_tiles, ["group", "tile"]).drop("tile")
    )


def with_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``first_reachable``, the minimum ``first`` in the connected component of each ``node``."""
    components = connected_components(edges).toDF("node", "component")
    component_mins = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first").alias("first_reachable"))
    )
    node_mins = lookup(
        components, component_mins, "component", "first_reachable", spread_by="node"
    ).drop("component")
    return nodes.join(node_mins, "node", "left").withColumn(
        "first_reachable", F.coalesce("first_reachable", "first")
    )
