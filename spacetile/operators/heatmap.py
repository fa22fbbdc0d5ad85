"""A map of squares that are small where points are dense and large elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.operators.grid import is_finite


def adaptive_squares(points: DataFrame, *, most: int = 100, levels: int = 20, half: float = 256.0) -> DataFrame:
    """``level, x, y, side, points``: squares of ``points(x, y)`` with at most ``most`` points each.

    The square of level 0 reaches from ``-half`` to ``half`` on both axes; points outside it,
    or without a usable position, are left out.  A square with more points is split into four of
    the next level; squares of the last level are never split.  A square includes its left
    and lower edges.  ``x, y`` is its lower left corner; squares without points are absent.

    Points are counted in squares of the last level first, which a task does for its own
    rows, so stacked points cost no more than one.
    """
    inside = is_finite(F.col("x")) & is_finite(F.col("y")) & (F.col("x") >= -half) & (F.col("x") < half) & (F.col("y") >= -half) & (F.col("y") < half)
    finest = 2 * half / 2**levels  # a power of two for the usual sizes, so that dividing by it is exact
    cells = points.where(inside).groupBy(
        F.floor((F.col("x") + half) / finest).cast("long").alias("i"), F.floor((F.col("y") + half) / finest).cast("long").alias("j")).count()
    counts = cells.select(F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"), "i", "j", "count").select(
        "level", *[F.floor(F.col(c) / F.pow(F.lit(2.0), levels - F.col("level"))).cast("long").alias(c) for c in ("i", "j")], "count",
    ).groupBy("level", "i", "j").agg(F.sum("count").alias("points"))
    split = counts.where((F.col("points") > most) & (F.col("level") < levels))
    opened = split.select((F.col("level") + 1).alias("level"), F.col("i").alias("up_i"), F.col("j").alias("up_j"))
    whole = counts.where((F.col("points") <= most) | (F.col("level") == levels)).withColumns(
        {"up_i": F.floor(F.col("i") / 2), "up_j": F.floor(F.col("j") / 2)})
    top = whole.where("level = 0").drop("up_i", "up_j")
    leaves = whole.join(opened, ["level", "up_i", "up_j"], "left_semi").select(*top.columns).unionByName(top)
    side = F.lit(2 * half) / F.pow(F.lit(2.0), "level")
    return leaves.select("level", (F.col("i") * side - half).alias("x"), (F.col("j") * side - half).alias("y"), side.alias("side"), "points")
