"""Grid-based spatial joins that find nearby points in the same hour without comparing all pairs.

Points are rows with an `hour` and a `point`, a struct of `x`, `y` and `z` in km. They are bucketed
into a grid of cubes, and only points in the same or neighbouring cubes are compared.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.functions.geo import AXES, euclidean_km
from coldlane.functions.numeric import clamp
from coldlane.session import checkpoint, shuffle_partitions

# A cube with more points than this is salted into blocks that are spread across tasks.
POINTS_PER_BLOCK = 256

# Two cells are compared point by point once either has at most this many points.
FEW_POINTS = 64

# Stop subdividing cells once their size is on the order of floating-point error.
_SMALLEST_SIDE_KM = 1e-11


def cube(point: str, side_km: float) -> Column:
    """Return the grid coordinates of the cube containing a point."""
    return F.struct(
        *(F.floor(F.col(point)[axis] / side_km).alias(axis) for axis in AXES)
    )


def _explode_to_nearby_cubes(df: DataFrame, point: str, radius_km: float) -> DataFrame:
    """Replicate each row for every `cube` that its search box overlaps (at most eight)."""
    for axis in AXES:
        first, last = (
            F.floor((F.col(point)[axis] + offset) / (2 * radius_km))
            for offset in (-radius_km, radius_km)
        )
        df = df.withColumn(axis, F.explode(F.sequence(first, last)))
    return df.withColumn("cube", F.struct(*AXES)).drop(*AXES)


def _pack_join_side(points: DataFrame, name: str) -> DataFrame:
    return points.select("hour", F.struct(*points.drop("hour").columns).alias(name))


def near_pairs(left: DataFrame, right: DataFrame, radius_km: float) -> DataFrame:
    """Join rows `a` of `left` to rows `b` of `right` within `radius_km` in the same `hour`.

    The join is salted to spread dense cubes across tasks: right points are hashed into blocks,
    and each left point is replicated to every block.
    """
    join_key = ["hour", "cube"]
    num_blocks = F.col("blocks")
    indexed = _pack_join_side(right, "b").withColumn(
        "cube", cube("b.point", 2 * radius_km)
    )
    sizes = indexed.groupBy(*join_key).agg(
        F.ceil(F.count("*") / POINTS_PER_BLOCK).alias("blocks")
    )
    salted = indexed.join(sizes, join_key).withColumn(
        "block", F.pmod(F.xxhash64("b"), num_blocks)
    )
    replicated = (
        _explode_to_nearby_cubes(_pack_join_side(left, "a"), "a.point", radius_km)
        .join(sizes, join_key)
        .withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .repartition(shuffle_partitions(left.sparkSession), *join_key, "block")
    )
    joined = replicated.join(salted, [*join_key, "block"])
    return joined.where(euclidean_km("a.point", "b.point") <= radius_km).select(
        "hour", "a", "b"
    )


def _distance_to_box(point: str, box: str) -> Column:
    nearest = (
        clamp(f"{point}.{axis}", f"{box}.low.{axis}", f"{box}.high.{axis}").alias(axis)
        for axis in AXES
    )
    return euclidean_km(point, F.struct(*nearest))


def _distance_between_boxes() -> Column:
    def gap(box: str, other_box: str, axis: str) -> Column:
        return F.col(f"{box}.low.{axis}") - F.col(f"{other_box}.high.{axis}")

    gaps = (
        F.greatest(gap("a", "b", axis), gap("b", "a", axis), F.lit(0.0))
        for axis in AXES
    )
    return F.sqrt(sum(F.pow(axis_gap, 2) for axis_gap in gaps))


def _aggregate_cells(cell_points: DataFrame) -> DataFrame:
    """Return each non-empty cell's leader (lowest `node`), bounding box and point count."""
    return (
        cell_points.groupBy("hour", "cell")
        .agg(
            F.min(F.struct("node", "point")).alias("leader"),
            F.struct(*(F.min(f"point.{axis}").alias(axis) for axis in AXES)).alias(
                "low"
            ),
            F.struct(*(F.max(f"point.{axis}").alias(axis) for axis in AXES)).alias(
                "high"
            ),
            F.count("*").alias("points"),
        )
        .select("hour", "cell", "leader.*", "low", "high", "points")
    )


def _neighbouring_cells(cells: DataFrame, radius_km: float) -> DataFrame:
    """Return candidate cell pairs `a`, `b` that may have points within `radius_km` of each other.

    A leader is within the radius of every point in its cell, so the leaders of such cells are at
    most three radii apart. The number of cells in that range is bounded regardless of point count.
    """
    indexed = _pack_join_side(cells, "b").withColumn(
        "cube", cube("b.point", 6 * radius_km)
    )
    return (
        _explode_to_nearby_cubes(_pack_join_side(cells, "a"), "a.point", 3 * radius_km)
        .join(indexed, ["hour", "cube"])
        .where(F.col("a.node") < F.col("b.node"))
        .where(_distance_between_boxes() <= radius_km)
        .select("hour", "a", "b", F.array("a.node", "b.node").alias("link"))
    )


def _links_by_points(
    pairs: DataFrame, cell_points: DataFrame, radius_km: float
) -> DataFrame:
    """Compare cell pairs point by point and return the `link` of those within `radius_km`.

    The larger cell's points are salted into blocks, and the other's are replicated to every block.
    """
    a_is_larger = F.col("a.points") >= F.col("b.points")
    larger, smaller = (
        F.when(a_is_larger, F.col(x)).otherwise(F.col(y)) for x, y in ("ab", "ba")
    )
    pairs = pairs.withColumns({"a": larger, "b": smaller})
    num_blocks = F.ceil(F.col("a.points") / POINTS_PER_BLOCK)

    def get_candidate_points(side: str, other_side: str, block: Column) -> DataFrame:
        points = pairs.withColumn("cell", F.col(f"{side}.cell")).join(
            cell_points, ["hour", "cell"]
        )
        return points.where(_distance_to_box("point", other_side) <= radius_km).select(
            "hour",
            "link",
            F.array("a.cell", "b.cell").alias("cells"),
            block.alias("block"),
            F.col("point").alias(f"point_{side}"),
        )

    salted = get_candidate_points("a", "b", F.pmod(F.xxhash64("node"), num_blocks))
    replicated = get_candidate_points(
        "b", "a", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    joined = salted.join(replicated, ["hour", "link", "cells", "block"])
    return (
        joined.where(euclidean_km("point_a", "point_b") <= radius_km)
        .select("link")
        .distinct()
    )


def _refine_cell_pairs(
    pairs: DataFrame, cells: DataFrame, radius_km: float
) -> DataFrame:
    """Expand pairs into their quarter-width `cells`, keeping those with bounding boxes in range."""
    parent = F.struct(*(F.shiftright(f"cell.{axis}", 2).alias(axis) for axis in AXES))
    subcells = cells.select(
        "hour", parent.alias("cell"), F.struct(*cells.columns[1:]).alias("part")
    )
    for side in "ab":
        expanded = pairs.withColumn("cell", F.col(f"{side}.cell")).join(
            subcells, ["hour", "cell"]
        )
        pairs = expanded.withColumn(side, F.col("part")).select(*pairs.columns)
        pairs = pairs.where(_distance_between_boxes() <= radius_km)
    return pairs


def _link_cell_pairs(
    pairs: DataFrame, cell_points: DataFrame, side_km: float, radius_km: float
) -> DataFrame:
    """Return the `link` of each cell pair that has points within `radius_km` of each other.

    Most pairs are resolved by their leaders or bounding boxes. Unresolved pairs of dense cells,
    such as two quays just out of range, are repeatedly subdivided until each pair is resolved.
    """
    leaders_in_range = euclidean_km("a.point", "b.point") <= radius_km
    edge_dfs = []
    while True:
        edge_dfs.append(pairs.where(leaders_in_range).select("link").distinct())
        unresolved = checkpoint(pairs.join(edge_dfs[-1], "link", "left_anti"))
        is_small = F.least("a.points", "b.points") <= FEW_POINTS
        is_small |= F.lit(side_km < _SMALLEST_SIDE_KM)
        edge_dfs.append(
            _links_by_points(unresolved.where(is_small), cell_points, radius_km)
        )
        dense_pairs = unresolved.where(~is_small)
        if dense_pairs.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        side_km /= 4
        dense_cells = dense_pairs.select(
            "hour", F.explode(F.array("a.cell", "b.cell")).alias("cell")
        )
        cell_points = cell_points.join(
            dense_cells.distinct(), ["hour", "cell"], "left_semi"
        )
        cell_points = checkpoint(cell_points.withColumn("cell", cube("point", side_km)))
        pairs = checkpoint(
            _refine_cell_pairs(
                dense_pairs, checkpoint(_aggregate_cells(cell_points)), radius_km
            )
        )


def spanning_links(points: DataFrame, radius_km: float) -> DataFrame:
    """Return edges `a`, `b` between `node`s with the same connected components as all near pairs.

    Grid cells are small enough that all points in a cell are within `radius_km` of each other, so
    each point only needs an edge to its cell's leader. Two leaders are connected if any points of
    their cells are in range. A dense cluster of n points thus needs n edges instead of n * n.
    """
    side_km = radius_km / math.sqrt(3)
    cell_points = points.withColumn("cell", cube("point", side_km))
    cells = checkpoint(_aggregate_cells(cell_points))
    leaders = cells.select("hour", "cell", F.col("node").alias("b"))
    within_cells = cell_points.join(leaders, ["hour", "cell"]).select(
        F.col("node").alias("a"), "b"
    )
    neighbours = checkpoint(_neighbouring_cells(cells, radius_km))
    between_cells = _link_cell_pairs(neighbours, cell_points, side_km, radius_km)
    return within_cells.union(between_cells.select(F.col("link")[0], F.col("link")[1]))
