"""Convex outlines of groups of points, merged from partial outlines.

Only corners can be corners of a larger outline, so every task first reduces its own
points to the corners of their outline; the few that are left meet in one task for each
group, which adds them to the outline a batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetile.operators.joins import range_join, weighted_positions

Corner = tuple[float, float]
# A point counts as on an edge up to this distance from it, as a share of the edge's length: the rounding of decimals.
ON_EDGE = 2e-14
# Points gathered before the outline so far is reduced to its corners.
GATHERED = 50_000


def turn(a: Corner, b: Corner, c: Corner) -> float:
    """Above 0 if the way from ``a`` over ``b`` to ``c`` turns left, 0 if it is straight.

    Coordinates stand for their shortest decimals, so points given in decimals lie exactly on a line.
    """
    left, right = (b[0] - a[0]) * (c[1] - a[1]), (b[1] - a[1]) * (c[0] - a[0])
    if abs(left - right) > 1e-13 * (1 + abs(a[0]) + abs(a[1])) * (abs(b[0] - a[0]) + abs(b[1] - a[1]) + abs(c[0] - a[0]) + abs(c[1] - a[1])):
        return left - right
    (ax, ay), (bx, by), (cx, cy) = [[Fraction(repr(v)) for v in p] for p in (a, b, c)]
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def outline_of(points: set[Corner]) -> list[Corner]:
    """Corners of the smallest convex shape around points, counter-clockwise from the leftmost, lowest one."""
    ordered = sorted(points)
    if len(ordered) < 3:
        return ordered
    chains = []
    for way in (ordered, ordered[::-1]):
        chain: list[Corner] = []
        for point in way:
            while len(chain) > 1 and turn(chain[-2], chain[-1], point) <= 0:
                chain.pop()
            chain.append(point)
        chains.append(chain[:-1])
    return chains[0] + chains[1]


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The outline of each run of equal groups in sorted rows ``group, x, y``."""
    schema = pa.schema([("group", pa.int64()), ("outline", pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))])
    group, held = None, set()

    def finished() -> dict:
        return {"group": group, "outline": [{"x": x, "y": y} for x, y in outline_of(held)]}

    for batch in batches:
        rows = []
        for own, x, y in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if own != group:
                if held:
                    rows.append(finished())
                group, held = own, set()
            held.add((x + 0.0, y + 0.0))  # -0.0 becomes 0.0
            if len(held) >= GATHERED:
                held = set(outline_of(held))
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)
    if held:
        yield pa.RecordBatch.from_pylist([finished()], schema)


def convex_outlines(points: DataFrame) -> DataFrame:
    """``group, outline``: the corners around the positions of each group of ``points(group, x, y)``.

    Rows are in no need of order; groups are numbers, positions finite.
    """
    schema = "group long, outline array<struct<x:double,y:double>>"
    partial = points.select("group", "x", "y").sortWithinPartitions("group").mapInArrow(_outlines, schema)
    corners = partial.select("group", F.inline("outline"))
    return corners.repartition("group").sortWithinPartitions("group").mapInArrow(_outlines, schema)


def _edges(outline: str) -> Column:
    following = F.concat(F.slice(outline, 2, 1_000_000_000), F.slice(outline, 1, 1))
    return F.arrays_zip(F.col(outline).alias("a"), following.alias("b"))


def outline_area(outline: str) -> Column:
    """The area inside an outline, 0 for a point or a line; measured from its first corner for precision."""
    first = F.get(outline, F.lit(0))
    part = lambda e: ((e["a"]["x"] - first["x"]) * (e["b"]["y"] - first["y"]) - (e["b"]["x"] - first["x"]) * (e["a"]["y"] - first["y"])) / 2
    return F.when(F.size(outline) < 3, 0.0).otherwise(F.aggregate(_edges(outline), F.lit(0.0), lambda total, e: total + part(e)))


def points_in_outlines(outlines: DataFrame, points: DataFrame) -> DataFrame:
    """``group, points``: rows of ``points(x, y)`` inside or on each of ``outlines(group, outline)``."""
    bound = lambda f, axis: f(F.transform("outline", lambda p: p[axis]))
    boxes = outlines.select("group", _edges("outline").alias("edges"), bound(F.array_min, "x").alias("x1"), bound(F.array_min, "y").alias("y1"),
                            bound(F.array_max, "x").alias("x2"), bound(F.array_max, "y").alias("y2"))
    positions = weighted_positions(points)
    x, y = F.col("x"), F.col("y")

    def inner(e: Column) -> Column:
        dx, dy = e["b"]["x"] - e["a"]["x"], e["b"]["y"] - e["a"]["y"]
        return dx * (y - e["a"]["y"]) - dy * (x - e["a"]["x"]) >= -ON_EDGE * (F.abs(dx) + F.abs(dy)) * (1 + F.abs(x) + F.abs(y)) / 100

    return range_join(boxes, positions).where(F.forall("edges", inner)).groupBy("group").agg(F.sum("w").alias("points"))
