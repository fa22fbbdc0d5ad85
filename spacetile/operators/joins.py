"""Range and distance joins as tile equi-joins, and pair counts that never list pairs.

``range_join`` pairs rectangles with the points they contain; ``distance_join``
pairs points of two tables that lie within a distance of each other.  Both
return exactly the pairs an all-pairs comparison with the exact predicate
would return, as a bag: repeated rows on either side pair repeatedly.

Tile size only changes how work is split, never the result.

* Range join: points get one tile; each rectangle is copied to every tile it
  covers.  Rectangles much larger than the typical one would be copied to very
  many tiles, so rectangles are sorted into *levels*: level ``L`` uses tiles
  ``16**L`` times larger, and each rectangle goes to the lowest level where it
  covers at most about ``MAX_SPAN`` tiles per axis.  Each point is tiled once
  per level in use, in the same pass, and one join on ``(level, tile)``
  pairs them, so every pair meets exactly once.
* Distance join: left points get one tile of side ``t >= 2 * d``; each right
  point is copied to the (at most four) tiles its square of half-side ``d``
  touches.

The counting forms first collapse rows with equal geometry into one weighted
row.  A position shared by a large share of all rows (a depot, or ``(0, 0)``
from a broken feed) then costs one comparison instead of a quadratic number.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spacetile.functions.predicates import can_contain, contains, within_distance
from spacetile.operators.counting import columns_of, meet, pairs_within, weight_inside
from spacetile.operators.grid import (
    COORD_LIMIT,
    DEFAULT_BROADCAST_ROWS,
    DEFAULT_ROWS_PER_TASK,
    is_finite,
    salted_join,
    tile_join,
    tile_of,
    tile_span,
)
from spacetile.sources.shared import stage_table

# Largest number of tiles a rectangle covers per axis at its level.
MAX_SPAN = 8
# Each level's tiles are this many times wider than the level below.
LEVEL_FACTOR = 16
# Highest level; at the smallest tile size its tiles still cover the clamped
# coordinate range (twice COORD_LIMIT) in MAX_SPAN tiles.
MAX_LEVEL = 15
# Smallest tile side in coordinate units, so zero-sized inputs still tile.
MIN_TILE = 1e-6
# Tile side used when the rectangles give no usable size.
FALLBACK_TILE = 0.01
# Relative and absolute padding of the distance join's candidate square, so
# that rounding in the exact test can never lose a boundary pair.
PAD_REL = 1e-9
PAD_ABS = 1e-9
# Positions to a tile where pairs are counted and not listed, about.
TILE_POSITIONS = 300


def _empty_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    spark = left.sparkSession
    return spark.createDataFrame([], StructType(left.schema.fields + right.schema.fields))


def _level_thresholds(tile: float) -> list[float]:
    """Extents above which a rectangle moves up a level: ``(MAX_SPAN - 1)`` tiles of each level."""
    return [(MAX_SPAN - 1) * tile * float(LEVEL_FACTOR) ** lv for lv in range(MAX_LEVEL)]


def _level_of(extent: Column, tile: float) -> Column:
    """Lowest level whose tiles make ``extent`` span at most about ``MAX_SPAN`` tiles.

    The level counts the thresholds the extent exceeds, using the same double
    literals that :func:`_max_level` compares on the driver, so both agree.
    """
    lv = F.lit(0)
    for th in _level_thresholds(tile):
        lv = lv + F.when(extent > F.lit(th), 1).otherwise(0)
    return lv


def _max_level(max_extent: float | None, tile: float) -> int:
    if max_extent is None:
        return 0
    return sum(1 for th in _level_thresholds(tile) if max_extent > th)


def _levels_in_use(sizes: list[int], tile: float) -> list[int]:
    """Levels that extents with these binary logarithms, rounded up, can have."""
    return sorted({level for s in sizes
                   for level in range(_max_level(2.0 ** (s - 1) * 0.999, tile), _max_level(2.0**s * 1.001, tile) + 1)})


def _clamp(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(-COORD_LIMIT)), F.lit(COORD_LIMIT))


def _in_tiles(
    rects: DataFrame, points: DataFrame, rect_cols: tuple[str, str, str, str], point_cols: tuple[str, str],
    match: tuple[str, str] | None, tile: float | None = None, sides: int = 1,
) -> tuple[int, DataFrame, DataFrame, list[str]] | None:
    """The number of usable rectangles, both sides with their tiles, and the columns to join them on.

    Unless given, a tile is ``sides`` times as wide as the median rectangle.  None without usable rectangles.
    """
    x1, y1, x2, y2 = rect_cols
    px, py = point_cols
    usable = rects.where(
        can_contain(x1, y1, x2, y2)
        & is_finite(F.col(x1)) & is_finite(F.col(y1)) & is_finite(F.col(x2)) & is_finite(F.col(y2))
    )
    xlo, xhi = F.least(x1, x2), F.greatest(x1, x2)
    ylo, yhi = F.least(y1, y2), F.greatest(y1, y2)
    extent = F.greatest(_clamp(xhi) - _clamp(xlo), _clamp(yhi) - _clamp(ylo))
    stats = usable.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(extent, 0.5, 1000).alias("side"),
        # At most about 60 different values, from MIN_TILE to twice COORD_LIMIT.
        F.collect_set(F.ceil(F.log2(F.greatest(extent, F.lit(MIN_TILE)))).cast("int")).alias("sizes"),
    ).first()
    if stats is None or stats["n"] == 0:
        return None
    if tile is None:
        side = stats["side"]
        tile = float(side) * sides if side is not None and side > 0 else FALLBACK_TILE
    tile = max(float(tile), MIN_TILE)
    levels = _levels_in_use(stats["sizes"], tile)

    def tile_size(level: Column) -> Column:
        return F.lit(tile) * F.pow(F.lit(float(LEVEL_FACTOR)), level)

    def tile_idx(c: Column, size: Column) -> Column:
        return F.floor(_clamp(c) / size).cast("bigint")

    leveled = usable.withColumn("_level", _level_of(extent, tile))
    size = tile_size(F.col("_level"))
    rect_tiles = (
        leveled.withColumn("_tx", F.explode(F.sequence(tile_idx(xlo, size), tile_idx(xhi, size))))
        .withColumn("_ty", F.explode(F.sequence(tile_idx(ylo, size), tile_idx(yhi, size))))
    )
    pts = points.where(is_finite(F.col(px)) & is_finite(F.col(py)))
    if len(levels) > 1:
        pts = pts.withColumn("_level", F.explode(F.array(*map(F.lit, levels))))
    else:
        pts = pts.withColumn("_level", F.lit(levels[0]))
    psize = tile_size(F.col("_level"))
    pt_tiles = pts.withColumns({"_tx": tile_idx(F.col(px), psize), "_ty": tile_idx(F.col(py), psize)})
    keys = ["_level", "_tx", "_ty"]
    if match is not None:
        keys.append("_match")
        rect_tiles, pt_tiles = rect_tiles.withColumn("_match", F.col(match[0])), pt_tiles.withColumn("_match", F.col(match[1]))
    return stats["n"], rect_tiles, pt_tiles, keys


def range_join(
    rects: DataFrame,
    points: DataFrame,
    *,
    rect_cols: tuple[str, str, str, str] = ("x1", "y1", "x2", "y2"),
    point_cols: tuple[str, str] = ("x", "y"),
    match: tuple[str, str] | None = None,
    tile: float | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    plain: bool = False,
) -> DataFrame:
    """Every (rectangle row, point row) pair where the rectangle contains the point.

    Returns the columns of ``rects`` followed by those of ``points``; the two
    must not share column names.  Null or non-finite geometry never matches.
    With ``match``, a column of each side, only rows with equal values there are paired.

    One small aggregate over the rectangles plans the join: their number, the
    median of their larger side (the tile size, unless given) and the orders of
    size they have (the levels needed).  Points are then tiled at every
    level in use within one pass, and one equi-join on ``(level, tile)``
    follows.  The rectangle tiles are broadcast when their count is bounded by
    ``broadcast_rows``; otherwise both sides shuffle and hot tiles are salted.
    ``plain=True`` shuffles without salting, which saves the pass that counts
    points per tile and leaves oversized partitions to adaptive execution.
    """
    x1, y1, x2, y2 = rect_cols
    px, py = point_cols
    tiled = _in_tiles(rects, points, rect_cols, point_cols, match, tile)
    if tiled is None:
        return _empty_pairs(rects, points)
    n, rect_tiles, pt_tiles, keys = tiled
    exact = contains(F.col(x1), F.col(y1), F.col(x2), F.col(y2), F.col(px), F.col(py))
    # Each rectangle covers at most (MAX_SPAN + 1)^2 tiles at its level.
    if n * (MAX_SPAN + 1) ** 2 <= broadcast_rows:
        joined = pt_tiles.join(F.broadcast(rect_tiles), keys, "inner").where(exact)
    elif plain:
        joined = pt_tiles.join(rect_tiles, keys, "inner").where(exact)
    else:
        joined = salted_join(pt_tiles, rect_tiles, keys, rows_per_task=rows_per_task, condition=exact)
    return joined.select(*rects.columns, *points.columns)


def distance_join(
    left: DataFrame,
    right: DataFrame,
    d: float,
    *,
    left_cols: tuple[str, str] = ("x", "y"),
    right_cols: tuple[str, str] = ("x2", "y2"),
    tile: float | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    plain: bool = False,
) -> DataFrame:
    """Every (left row, right row) pair at planar distance ``<= d``.

    Returns the columns of ``left`` followed by those of ``right``; the two must
    not share column names.  ``d = 0`` pairs equal positions; a negative or
    non-finite ``d`` gives no rows.  ``plain`` is passed to
    :func:`~spacetile.operators.grid.tile_join`.
    """
    if d is None or not (d >= 0) or math.isinf(d):
        return _empty_pairs(left, right)
    lx, ly = left_cols
    rx, ry = right_cols
    t = max(float(tile), MIN_TILE) if tile is not None else max(2.0 * d, MIN_TILE)
    if t < 2.0 * d:
        raise ValueError("tile must be at least twice the distance")
    pad = d * (1.0 + PAD_REL) + PAD_ABS
    lt = left.where(is_finite(F.col(lx)) & is_finite(F.col(ly))).withColumns(
        {"_tx": tile_of(F.col(lx), t), "_ty": tile_of(F.col(ly), t)}
    )
    rt = (
        right.where(is_finite(F.col(rx)) & is_finite(F.col(ry)))
        .withColumn("_tx", F.explode(tile_span(F.col(rx) - pad, F.col(rx) + pad, t)))
        .withColumn("_ty", F.explode(tile_span(F.col(ry) - pad, F.col(ry) + pad, t)))
    )
    exact = within_distance(F.col(lx), F.col(ly), F.col(rx), F.col(ry), float(d))
    joined = tile_join(
        lt, rt, ["_tx", "_ty"], exact, broadcast_rows=broadcast_rows, rows_per_task=rows_per_task, plain=plain
    )
    return joined.select(*left.columns, *right.columns)


def weighted_positions(points: DataFrame, x: str = "x", y: str = "y", weight: str = "w") -> DataFrame:
    """Usable point positions with the number of rows at each, as ``x, y, w``."""
    return (
        points.where(is_finite(F.col(x)) & is_finite(F.col(y)))
        .groupBy(F.col(x).alias("x"), F.col(y).alias("y"))
        .agg(F.count(F.lit(1)).alias(weight))
    )


def distance_pair_count(
    left: DataFrame,
    right: DataFrame | None,
    d: float,
    *,
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """One row, ``pairs``: ordered (left row, right row) pairs within ``d``.

    With ``right=None`` the left table is paired with itself, self pairs and
    both orders included.  Rows at equal positions are counted by weight.  A
    null, negative or infinite ``d`` gives 0.
    """
    d = float(d) if d is not None and 0 <= d < math.inf else None

    def one_group(points: DataFrame) -> DataFrame:
        return weighted_positions(points, x, y).select(F.lit(0).alias("group"), F.lit(d).cast("double").alias("d"), "x", "y", "w")

    lefts = one_group(left)
    totals = pair_totals(lefts, lefts if right is None else one_group(right))
    return totals.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("pairs"))


def pair_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """``group, pairs``: weighted pairs of positions within the distance of their group.

    Both sides have ``group`` (a number or text), ``d`` (one distance for each group), finite ``x``
    and ``y``, and a weight ``w``.  Groups without pairs, and those whose ``d`` is null
    or negative, are left out.

    Every left position is in one tile, and right ones are copied to all tiles within their distance.
    Pairs are counted there by :func:`~spacetile.operators.counting.pairs_within`, so each
    position moves once or a few times, however many others are near it.
    """
    left, right = stage_table(left, "positions"), None if right is left else stage_table(right, "positions")
    right = left if right is None else right

    def middle(c: str) -> Column:
        quarters = F.percentile_approx(_clamp(F.col(c)), [0.25, 0.75], 1000)
        return quarters[1] - quarters[0]

    # Tiles that hold some hundred positions where most positions are; a row for each group.
    width = F.greatest(middle("x"), middle("y")) / F.sqrt(F.count("*") / TILE_POSITIONS)
    tiles = F.broadcast(left.where("d >= 0").groupBy("group").agg(
        F.greatest(width, 2 * F.max("d"), F.lit(MIN_TILE)).alias("tile")))
    reach = F.col("d") * (1.0 + PAD_REL) + PAD_ABS

    def touched(axis: str) -> Column:
        return F.explode(F.sequence(_index(F.col(axis) - reach, F.col("tile")), _index(F.col(axis) + reach, F.col("tile"))))

    lefts = left.join(tiles, "group").select(
        "group", _index(F.col("x"), F.col("tile")).alias("tx"), _index(F.col("y"), F.col("tile")).alias("ty"),
        F.col("d").alias("ld"), F.col("x").alias("lx"), F.col("y").alias("ly"), F.col("w").alias("lw"))
    rights = right.join(tiles, "group").withColumn("tx", touched("x")).withColumn("ty", touched("y")).select(
        "group", "tx", "ty", F.col("x").alias("rx"), F.col("y").alias("ry"), F.col("w").alias("rw"))

    def count(near: pa.Table, others: pa.Table) -> pa.RecordBatch:
        pairs = pairs_within(columns_of(near, "lx", "ly", "lw"), columns_of(others, "rx", "ry", "rw"), near["ld"][0].as_py())
        return pa.record_batch({"group": near["group"].slice(0, 1).combine_chunks(), "pairs": pa.array([pairs], pa.int64())})

    kind = left.schema["group"].dataType.simpleString()
    counts = meet(lefts, rights, ["group", "tx", "ty"], count, f"group {kind}, pairs long")
    return counts.where("pairs > 0").groupBy("group").agg(F.sum("pairs").cast("bigint").alias("pairs"))


def _index(c: Column, side: Column) -> Column:
    return F.floor(_clamp(c) / side).cast("bigint")


def range_counts(
    rects: DataFrame,
    points: DataFrame,
    by: list[str],
    *,
    rect_cols: tuple[str, str, str, str] = ("x1", "y1", "x2", "y2"),
    point_cols: tuple[str, str] = ("x", "y"),
    match: tuple[str, str] | None = None,
) -> DataFrame:
    """``by`` and ``points``: how many pairs :func:`range_join` lists for each value of some columns of ``rects``.

    No pair is listed: the points of a tile are counted for all its rectangles at
    once.  Values without pairs are left out.
    """
    x1, y1, x2, y2 = rect_cols
    px, py = point_cols
    weighted = rects.groupBy(*dict.fromkeys([*by, *rect_cols, *([match[0]] if match else [])])).agg(F.count("*").alias("_rw"))
    positions = points.groupBy(px, py, *([match[1]] if match else [])).agg(F.count("*").alias("_pw"))
    tiled = _in_tiles(weighted, positions, rect_cols, point_cols, match, sides=4)
    if tiled is None:
        return rects.select(*by, F.lit(0).cast("bigint").alias("points")).where(F.lit(False))
    _, areas, places, keys = tiled
    areas = areas.select(*keys, *[F.col(c).alias(f"_by_{c}") for c in by], "_rw", F.least(x1, x2).alias("_x1"), F.least(y1, y2).alias("_y1"),
                         F.greatest(x1, x2).alias("_x2"), F.greatest(y1, y2).alias("_y2"))
    places = places.select(*keys, F.col(px).alias("_px"), F.col(py).alias("_py"), "_pw")

    def count(areas: pa.Table, places: pa.Table) -> pa.RecordBatch:
        inside = weight_inside(columns_of(places, "_px", "_py"), places["_pw"].to_numpy(), columns_of(areas, "_x1", "_y1", "_x2", "_y2"))
        inside = inside * areas["_rw"].to_numpy()
        some = np.flatnonzero(inside)
        if not by:
            return pa.record_batch({"points": pa.array([inside.sum()], pa.int64())})
        return pa.record_batch({**{c: areas[f"_by_{c}"].combine_chunks().take(pa.array(some)) for c in by}, "points": pa.array(inside[some], pa.int64())})

    schema = ", ".join([*[f"`{c}` {rects.schema[c].dataType.simpleString()}" for c in by], "points long"])
    counts = meet(areas, places, keys, count, schema)
    return counts.where("points > 0").groupBy(*by).agg(F.sum("points").cast("bigint").alias("points"))


def range_pair_count(
    rects: DataFrame,
    points: DataFrame,
    *,
    rect_cols: tuple[str, str, str, str] = ("x1", "y1", "x2", "y2"),
    point_cols: tuple[str, str] = ("x", "y"),
) -> DataFrame:
    """One row, ``pairs``: (rectangle row, point row) pairs with containment."""
    counts = range_counts(rects, points, [], rect_cols=rect_cols, point_cols=point_cols)
    return counts.agg(F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("pairs"))
