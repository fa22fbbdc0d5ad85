"""Nearest neighbour of every point, at any distance."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.operators.grid import is_finite
from spacetile.sources.shared import stage_table

# Side of the first search tiles, in coordinate units.
FIRST_TILE = 0.01
# Positions that the fullest of the first tiles should hold, about; in denser areas the search starts with smaller tiles.
TILE_POSITIONS = 32
# Tiles grow by this factor a step, and faster once few positions are left; those may meet many targets each.
GROWTH = 3.0
FEW_POSITIONS = 1000
# A match counts as nearest only up to this share of the tile side, so that
# rounding at a tile's edge cannot hide a nearer point.
SAFE_SHARE = 0.999999


def nearest(points: DataFrame, targets: DataFrame, tile: float = FIRST_TILE) -> DataFrame:
    """``x, y, target_id, distance``: the nearest target of every distinct position.

    ``points`` holds ``x, y`` and ``targets`` ``x, y, target_id``; of equally
    near targets the smallest id counts.  Positions without usable coordinates,
    and all positions if there is no usable target, are absent.

    Each position looks in its own tile and the eight around it.  Whatever it
    finds within one tile side is its nearest target; positions that find none
    look again in larger tiles.  The last tiles cover everything, so the search
    ends after some ten steps at any scale.  The first tiles are the smaller the
    denser the fullest of them is, so that a position meets few targets however
    many there are.
    """
    usable = is_finite(F.col("x")) & is_finite(F.col("y"))
    spots = targets.where(usable).groupBy("x", "y").agg(F.min("target_id").alias("target_id"))
    spots = stage_table(spots.toDF("tx", "ty", "target_id"), "targets")
    left = stage_table(points.where(usable).select("x", "y").distinct(), "positions")
    places = left.unionByName(spots.select(F.col("tx").alias("x"), F.col("ty").alias("y")))
    facts = (
        places.groupBy(F.floor(F.col("x") / tile), F.floor(F.col("y") / tile))
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.greatest(F.abs("x"), F.abs("y"))).alias("span"))
        .agg(F.max("n").alias("n"), F.max("span").alias("span")).first()
    )
    span = facts["span"] or 0.0
    tile /= math.sqrt(max(1.0, (facts["n"] or 0) / TILE_POSITIONS))
    found, growth = [], GROWTH
    around = F.sequence(F.lit(-1), F.lit(1))
    distance = F.sqrt((F.col("x") - F.col("tx")) * (F.col("x") - F.col("tx"))
                      + (F.col("y") - F.col("ty")) * (F.col("y") - F.col("ty")))
    while True:
        last = tile > span
        copied = (
            spots.withColumn("i", F.explode(around)).withColumn("j", F.explode(around))
            .withColumns({"i": F.floor(F.col("tx") / tile) + F.col("i").cast("double"),
                          "j": F.floor(F.col("ty") / tile) + F.col("j").cast("double")})
        )
        own_tile = {"i": F.floor(F.col("x") / tile).cast("double"), "j": F.floor(F.col("y") / tile).cast("double")}
        placed = left.withColumns(own_tile)
        # The smallest distance first, then the smallest id at it: plain numbers are added up without sorting all pairs.
        best = placed.join(copied, ["i", "j"]).groupBy("x", "y").agg(F.min(distance).alias("distance"))
        tried = stage_table(left.join(best, ["x", "y"], "left"), "nearest")
        near = F.col("distance").isNotNull() & (F.lit(last) | (F.col("distance") <= tile * SAFE_SHARE))
        found.append(
            tried.where(near).withColumns(own_tile).join(copied, ["i", "j"]).where(distance == F.col("distance"))
            .groupBy("x", "y", "distance").agg(F.min("target_id").alias("target_id"))
            .select("x", "y", "target_id", "distance"))
        left = tried.where(~F.coalesce(near, F.lit(False))).select("x", "y")
        waiting = left.count()
        if last or not waiting:
            break
        tile *= growth
        growth = GROWTH if waiting > FEW_POSITIONS else growth * 1.5
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
