"""Zone activity: points per zone rectangle, keyed by the rectangle's text.

A zone's identity is its original text, byte for byte; counts are never
rebuilt from parsed numbers.  The count is a bag count over (zone row, point
row) pairs: a zone listed twice doubles its count, a point delivered twice
counts twice, and a point in overlapping zones counts in each.  Zones without
points are absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spacetile.operators.joins import range_join


def zone_point_pairs(zones: DataFrame, points: DataFrame, **join_options) -> DataFrame:
    """Every (zone row, point row) pair with containment; columns of both sides."""
    return range_join(zones, points, **join_options)


def hot_zones(
    zones: DataFrame,
    points: DataFrame,
    *,
    key: str = "rectangle",
    by: list[str] | None = None,
    **join_options,
) -> DataFrame:
    """``(key, *by, count)``: containment pairs per zone text (and per ``by`` value).

    ``zones`` holds the key text and ``x1, y1, x2, y2``; ``points`` holds
    ``x, y`` and any ``by`` columns.  Only the key and ``by`` columns travel
    through the join, and the count is combined map-side before its shuffle.
    """
    by = list(by or [])
    z = zones.select(key, "x1", "y1", "x2", "y2")
    p = points.select("x", "y", *by)
    pairs = range_join(z, p, **join_options)
    return pairs.groupBy(key, *by).agg(F.count(F.lit(1)).alias("count"))


def top_zones(counts: DataFrame, k: int = 10, key: str = "rectangle") -> DataFrame:
    """The ``k`` zones with the highest count, ties by ascending key text; rank from 1."""
    order = [F.col("count").desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "count")
