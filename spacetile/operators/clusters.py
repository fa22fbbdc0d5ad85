"""Density clusters of points: chains of crowded positions and what lies beside them.

A point is a *core* point when enough points lie within the distance ``d`` of it.  Core
points within ``d`` of each other are in one cluster.  A point that isn't core joins
the cluster of its nearest core point within ``d``; it never links two clusters.

Points are put into square cells whose diagonal is just below ``d``, so all points of one
cell are near each other.  That keeps the work in proportion to the number of points, however
dense an area is:

* A cell with enough points has only core points; nothing is compared there.
* Points of other cells are compared with those of the cells around them, and are few
  in each cell.
* The core points of a cell are one cluster, so clusters are components of a graph of
  cells.  Whether two cells are linked is told from the bounds of ever smaller boxes;
  positions are compared only where two boxes hold few of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetile.functions.predicates import distance, within_distance
from spacetile.operators.components import connected_components
from spacetile.operators.grid import is_finite, tile_of
from spacetile.sources.shared import stage_table

# Cell side as a share of the distance; the diagonal is then 0.99 of it.
CELL_SHARE = 0.7
# Cells on each side that can hold a point within the distance.
REACH = 2
# Boxes are cut into so many per axis when two of them hold too many positions to compare.
CUT = 4
# Pairs of positions that two boxes may have to be compared one by one.
COMPARED = 4096


def _around(positions: DataFrame, prefix: str) -> DataFrame:
    """Copy each position to its own cell and those around it, as ``cx, cy``, with prefixed columns."""
    steps = F.sequence(F.lit(-REACH), F.lit(REACH))
    named = positions.select(*[F.col(c).alias(f"{prefix}{c}") for c in positions.columns])
    return (named.withColumn("cx", F.explode(steps)).withColumn("cy", F.explode(steps))
            .withColumns({"cx": F.col("cx") + F.col(f"{prefix}cx"), "cy": F.col("cy") + F.col(f"{prefix}cy")}))


def _gap(a: str, b: str, axis: str) -> Column:
    """The least difference along an axis between two boxes."""
    return F.greatest(F.lit(0.0), F.col(f"{b}{axis}1") - F.col(f"{a}{axis}2"), F.col(f"{a}{axis}1") - F.col(f"{b}{axis}2"))


def _span(a: str, b: str, axis: str) -> Column:
    """The largest difference along an axis between two boxes."""
    return F.greatest(F.col(f"{b}{axis}2") - F.col(f"{a}{axis}1"), F.col(f"{a}{axis}2") - F.col(f"{b}{axis}1"))


def linked_cells(core: DataFrame, d: float, side: float) -> DataFrame:
    """``a, b``: pairs of cells that hold two positions within ``d`` of each other.

    ``core`` has the positions ``x, y`` with their cell's indices ``cx, cy`` and name ``cell``.
    """
    zero = F.lit(0.0)

    def boxes(level: int, name: str) -> DataFrame:
        """Bounds of the positions in each box, with the box of the level above that holds it."""
        index = lambda c, lv: tile_of(F.col(c), side / CUT**lv)
        above = [index(c, level - 1).alias(f"{name}p{c}") for c in ("x", "y")] if level else []
        keys = [F.col("cell").alias(name), *above, index("x", level).alias(f"{name}ix"), index("y", level).alias(f"{name}iy")]
        return core.groupBy(*keys).agg(
            F.min("x").alias(f"{name}x1"), F.max("x").alias(f"{name}x2"), F.min("y").alias(f"{name}y1"),
            F.max("y").alias(f"{name}y2"), F.count("*").alias(f"{name}n"))

    def positions(name: str, level: int) -> DataFrame:
        return core.select(F.col("cell").alias(name), F.col("x").alias(f"{name}x"), F.col("y").alias(f"{name}y"),
                           tile_of(F.col("x"), side / CUT**level).alias(f"{name}ix"), tile_of(F.col("y"), side / CUT**level).alias(f"{name}iy"))

    cells = core.select("cell", "cx", "cy").distinct()
    steps = [(i, j) for i in range(REACH + 1) for j in range(-REACH, REACH + 1) if (i, j) > (0, 0)]
    later = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps])
    near = (cells.select(F.col("cell").alias("a"), "cx", "cy", F.inline(later))
            .select("a", (F.col("cx") + F.col("i")).alias("cx"), (F.col("cy") + F.col("j")).alias("cy"))
            .join(cells.withColumnRenamed("cell", "b"), ["cx", "cy"]).select("a", "b"))
    pairs, found, level = near.join(boxes(0, "a"), "a").join(boxes(0, "b"), "b"), [], 0
    while True:
        pairs = stage_table(pairs.where(within_distance(_gap("a", "b", "x"), _gap("a", "b", "y"), zero, zero, d)), "boxes")
        sure = within_distance(_span("a", "b", "x"), _span("a", "b", "y"), zero, zero, d)
        certain = pairs.where(sure).select("a", "b").distinct()
        unsure = pairs.join(certain, ["a", "b"], "left_anti").select("a", "b", "aix", "aiy", "bix", "biy", (F.col("an") * F.col("bn")).alias("n"))
        few = unsure.where(F.col("n") <= COMPARED).drop("n")
        compared = (few.join(positions("a", level), ["a", "aix", "aiy"]).join(positions("b", level), ["b", "bix", "biy"])
                    .where(within_distance("ax", "ay", "bx", "by", d)).select("a", "b").distinct())
        found += [certain, compared]
        many = unsure.where(F.col("n") > COMPARED).drop("n")
        if many.isEmpty():
            break
        level += 1
        renamed = {"aix": "apx", "aiy": "apy", "bix": "bpx", "biy": "bpy"}
        pairs = (many.withColumnsRenamed(renamed).join(boxes(level, "a"), ["a", "apx", "apy"])
                 .join(boxes(level, "b"), ["b", "bpx", "bpy"]).drop("apx", "apy", "bpx", "bpy"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def density_clusters(points: DataFrame, d: float, least: int) -> DataFrame:
    """``point_id, cluster_id, is_core`` for every row of ``points(point_id, x, y)`` with a usable position.

    A core point has at least ``least`` rows within ``d``, itself included.  ``cluster_id`` is
    the smallest ``point_id`` among a cluster's core points, null for points in no cluster.
    Of equally near core points, a point beside a cluster follows the one with the
    smallest ``point_id``.  Rows at one position count each.
    """
    side = d * CELL_SHARE
    usable = points.where(is_finite(F.col("x")) & is_finite(F.col("y"))).select("point_id", "x", "y")
    at = usable.groupBy("x", "y").agg(F.count("*").alias("w"), F.min("point_id").alias("id")).withColumns(
        {"cx": tile_of(F.col("x"), side), "cy": tile_of(F.col("y"), side)})
    positions = stage_table(at, "positions")
    held = positions.groupBy("cx", "cy").agg(F.sum("w").alias("held"))
    placed = positions.join(held, ["cx", "cy"])
    crowded = F.col("held") >= least
    sparse = placed.where(~crowded).drop("held")
    near = within_distance("sx", "sy", "x", "y", d)
    # A cell that isn't crowded has fewer than `least` positions, which bounds what every position is compared with.
    counted = (_around(sparse, "s").join(positions, ["cx", "cy"]).where(near)
               .groupBy(F.col("sx").alias("x"), F.col("sy").alias("y")).agg((F.sum("w") >= least).alias("core")))
    judged = stage_table(
        placed.where(crowded).select("x", "y", "id", "cx", "cy", F.lit(True).alias("core"))
        .unionByName(sparse.join(counted, ["x", "y"]).select("x", "y", "id", "cx", "cy", "core")), "judged")
    core = judged.where("core")
    named = core.groupBy("cx", "cy").agg(F.min("id").alias("cell"))
    core = stage_table(core.drop("core").join(named, ["cx", "cy"]), "core")
    joined = connected_components(linked_cells(core, d, side))
    clusters = core.join(joined, F.col("cell") == F.col("node"), "left").select(
        "x", "y", "id", "cx", "cy", F.coalesce("component", "cell").alias("cluster_id"))
    beside = (_around(judged.where(~F.col("core")).drop("core"), "s").join(clusters, ["cx", "cy"]).where(near)
              .groupBy(F.col("sx").alias("x"), F.col("sy").alias("y"))
              .agg(F.min_by("cluster_id", F.struct(distance("sx", "sy", "x", "y"), "id")).alias("cluster_id")))
    labels = clusters.select("x", "y", "cluster_id", F.lit(True).alias("is_core")).unionByName(
        beside.withColumn("is_core", F.lit(False)))
    return usable.join(labels, ["x", "y"], "left").select(
        "point_id", "cluster_id", F.coalesce("is_core", F.lit(False)).alias("is_core"))
