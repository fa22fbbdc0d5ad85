"""Straight lines that meet rectangles.

Rectangles are filed under the grid tiles they cover, and a line under the tiles it
walks through, so only neighbours are compared.  A line and a rectangle can meet in
several tiles; the pair counts in the one where the line enters the rectangle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetile.functions.predicates import can_contain
from spacetile.operators.grid import DEFAULT_BROADCAST_ROWS, is_finite

# Tiles per axis over the area of all rectangles, at most.
MOST_TILES = 1000
# Lines are filed as if they were this much wider, so that rounding loses no tile.
PAD = 1e-9
# A corner is touched when the line passes it by no more than rounding, as a share of the line's length.
TOUCH = 2e-14


def meets(ax, ay, bx, by, xlo, ylo, xhi, yhi) -> Column:
    """Whether the line from ``a`` to ``b`` has a point in common with a rectangle; edges and corners belong to it."""
    near = (F.least(ax, bx) <= xhi) & (F.greatest(ax, bx) >= xlo) & (F.least(ay, by) <= yhi) & (F.greatest(ay, by) >= ylo)
    sides = [(bx - ax) * (cy - ay) - (by - ay) * (cx - ax) for cx in (xlo, xhi) for cy in (ylo, yhi)]
    rounding = (F.abs(bx - ax) + F.abs(by - ay)) * TOUCH
    return near & (F.least(*sides) <= rounding) & (F.greatest(*sides) >= -rounding)


def line_crossings(lines: DataFrame, rects: DataFrame) -> DataFrame:
    """Every pair of a line ``ax, ay, bx, by`` and a rectangle ``x1, y1, x2, y2`` that meet.

    Returns the columns of both, whose names must not clash.  Lines or rectangles with
    null or non-finite coordinates meet nothing, nor do rectangles that can hold no point.
    """
    a_x, a_y, b_x, b_y = (F.col(c) for c in ("ax", "ay", "bx", "by"))
    boxes = rects.where(can_contain("x1", "y1", "x2", "y2") & reduce(Column.__and__, [is_finite(F.col(c)) for c in ("x1", "y1", "x2", "y2")])).withColumns({
        "_xlo": F.least("x1", "x2"), "_xhi": F.greatest("x1", "x2"), "_ylo": F.least("y1", "y2"), "_yhi": F.greatest("y1", "y2")})
    xlo, xhi, ylo, yhi = (F.col(c) for c in ("_xlo", "_xhi", "_ylo", "_yhi"))
    area = boxes.agg(F.min(xlo).alias("x1"), F.max(xhi).alias("x2"), F.min(ylo).alias("y1"), F.max(yhi).alias("y2"),
                     F.percentile_approx(F.greatest(xhi - xlo, yhi - ylo), 0.5).alias("side")).first()
    if area.x1 is None:
        return lines.crossJoin(rects).where(F.lit(False))
    tile = max(area.side, (area.x2 - area.x1) / MOST_TILES, (area.y2 - area.y1) / MOST_TILES, PAD * MOST_TILES)
    index = lambda c: F.floor(c / F.lit(tile)).cast("long")

    filed = boxes.withColumn("_tx", F.explode(F.sequence(index(xlo), index(xhi)))).withColumn(
        "_ty", F.explode(F.sequence(index(ylo), index(yhi))))
    # Only the part of a line over the rectangles' area is walked, column by column.
    west, east = F.greatest(F.least(a_x, b_x), F.lit(area.x1)), F.least(F.greatest(a_x, b_x), F.lit(area.x2))
    usable = reduce(Column.__and__, [is_finite(c) for c in (a_x, a_y, b_x, b_y)])
    columns = lines.where(usable & (west <= east)).withColumn("_tx", F.explode(F.sequence(index(west), index(east))))
    left, right = F.greatest(west, F.col("_tx") * tile - PAD), F.least(east, (F.col("_tx") + 1) * tile + PAD)
    height = lambda x: F.when(a_x == b_x, a_y).otherwise(a_y + (x - a_x) * ((b_y - a_y) / (b_x - a_x)))
    steep = F.abs(b_x - a_x) <= PAD
    pad = PAD * (1 + F.coalesce(F.try_divide(F.abs(b_y - a_y), F.abs(b_x - a_x)), F.lit(0.0)))
    low = F.when(steep, F.least(a_y, b_y)).otherwise(F.least(height(left), height(right)) - pad)
    high = F.when(steep, F.greatest(a_y, b_y)).otherwise(F.greatest(height(left), height(right)) + pad)
    spans = columns.withColumns({"_low": F.greatest(low, F.lit(area.y1)), "_high": F.least(high, F.lit(area.y2))}).where("_low <= _high")
    walked = spans.withColumn("_ty", F.explode(F.sequence(index(F.col("_low")), index(F.col("_high")))))

    def entry(a: Column, b: Column, lo: Column, hi: Column) -> Column:
        """How far along the line, from 0 to 1, it comes between two bounds of an axis."""
        return F.when(a == b, 0.0).otherwise((F.when(b > a, lo).otherwise(hi) - a) / (b - a))

    way = F.least(F.greatest(F.lit(0.0), entry(a_x, b_x, xlo, xhi), entry(a_y, b_y, ylo, yhi)), F.lit(1.0))
    enters = lambda a, b, lo, hi: F.least(F.greatest(a + F.col("_way") * (b - a), lo, F.least(a, b)), hi, F.greatest(a, b))
    small = filed.count() <= DEFAULT_BROADCAST_ROWS
    met = walked.join(F.broadcast(filed) if small else filed, ["_tx", "_ty"]).where(
        meets(a_x, a_y, b_x, b_y, xlo, ylo, xhi, yhi)).withColumn("_way", way)
    once = met.where((index(enters(a_x, b_x, xlo, xhi)) == F.col("_tx")) & (index(enters(a_y, b_y, ylo, yhi)) == F.col("_ty")))
    return once.select(*lines.columns, *rects.columns)
