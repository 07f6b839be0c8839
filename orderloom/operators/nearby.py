"""Exact geospatial radius counts and nearest-neighbor distances, without cross-joining places and sites.

Sites are aggregated into an octree of grid cells, each with a bounding box. Every place traverses the tree from the
coarsest level. A cell fully inside the radius is counted as a whole, and a cell is expanded only if it intersects
the radius boundary or may contain the nearest site. Sites in the interior of a dense city are therefore never
enumerated, and a remote place needs no wider search.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.geo import chord_to_km, km_to_chord, unit_vector
from orderloom.operators.frames import repartition_for_fanout
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize

# At depth d the globe's bounding cube is split into 2**d cells per axis: from octants down to about 1.5 km.
_DEPTHS = (1, 4, 6, 8, 10, 13)
_OCTANTS = 8
_AXES = ("x", "y", "z")


def summarize_nearby_sites(
    places_df: DataFrame, sites_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return, per ``place``, the total ``weight`` of sites ``within`` the radius and the ``nearest_km`` to any site.

    Both inputs need ``lat`` and ``lng`` columns, and places must be unique. The result is empty if there are no sites.
    """
    cells_df = materialize(
        _build_octree_cells(sites_df.withColumns(unit_vector("lat", "lng")))
    )
    radius_sq = km_to_chord(radius_km) ** 2
    place_window = Window.partitionBy("place")
    min_dist_sq = F.col("near")
    max_dist_sq = F.col("far")
    is_counted = F.col("counted")

    frontier_df = (
        repartition_for_fanout(places_df, "place")
        .withColumns(
            unit_vector("lat", "lng") | {"within": F.lit(0), "counted": F.lit(False)}
        )
        .withColumn(
            "cell", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(_OCTANTS - 1)))
        )
    )
    for level in range(len(_DEPTHS)):
        children_df = cells_df.filter(F.col("level") == level).drop("level")
        parents_df = frontier_df.select(
            "place", *_AXES, "within", "counted", F.col("cell").alias("parent")
        )
        bounds_df = lookup(
            parents_df,
            children_df,
            "parent",
            *children_df.drop("parent").columns,
            how="inner",
        ).select(
            "place",
            *_AXES,
            "within",
            "counted",
            "cell",
            "weight",
            *_squared_distance_bounds(),
        )
        added_weight = F.when(
            ~is_counted & (max_dist_sq <= radius_sq), F.col("weight")
        ).otherwise(0)
        frontier_df = bounds_df.withColumns(
            {
                "within": F.col("within") + F.sum(added_weight).over(place_window),
                "nearest_at_most": F.min(max_dist_sq).over(place_window),
                "counted": is_counted | (max_dist_sq <= radius_sq),
            }
        ).filter(
            (min_dist_sq <= F.col("nearest_at_most"))
            | (~is_counted & (min_dist_sq <= radius_sq))
        )
    return frontier_df.groupBy("place").agg(
        F.max("within").alias("within"),
        chord_to_km(F.sqrt(F.min(min_dist_sq))).alias("nearest_km"),
    )


def _build_octree_cells(sites_df: DataFrame) -> DataFrame:
    """Build the child nodes for each level: the cells of the next depth, or individual points at the leaf level."""
    cell_ids = [_cell_id(depth) for depth in _DEPTHS]
    edges = [
        (parent, cell, F.lit(None)) for parent, cell in zip(cell_ids, cell_ids[1:])
    ]
    edges.append((cell_ids[-1], F.lit(None), F.struct(*_AXES)))
    path = (
        F.struct(parent.alias("parent"), cell.alias("cell"), point.alias("point"))
        for parent, cell, point in edges
    )
    return (
        sites_df.select("*", F.posexplode(F.array(*path)).alias("level", "step"))
        .groupBy("level", "step.parent", "step.cell", "step.point")
        .agg(
            F.sum("weight").alias("weight"),
            *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        )
        .drop("point")
    )


def _cell_id(depth: int) -> Column:
    cells_per_axis = 2**depth
    x, y, z = (
        F.least(
            F.floor((F.col(axis) + 1) / 2 * cells_per_axis), F.lit(cells_per_axis - 1)
        )
        for axis in _AXES
    )
    return (x * cells_per_axis + y) * cells_per_axis + z


def _squared_distance_bounds() -> tuple[Column, Column]:
    """Return the min and max squared distance from a place to a cell's bounding box; equal for a single point."""
    offsets = [
        (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
        for axis in _AXES
    ]
    near_deltas = [F.greatest(below, above, F.lit(0.0)) for below, above in offsets]
    far_deltas = [F.least(below, above) for below, above in offsets]
    return sum(d * d for d in near_deltas).alias("near"), sum(
        d * d for d in far_deltas
    ).alias("far")
