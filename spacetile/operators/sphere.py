"""Neighbours within a true distance on the Earth's sphere.

Points are in degrees: ``x`` longitude, ``y`` latitude.  The sphere is cut into bands of
latitude as high as the distance, and each band into columns at least as wide, so there are
fewer columns towards the poles, and they close up across longitude 180.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
# Bands and columns are made and searched this much wider, so that rounding loses no pair.
PAD = 1e-9


def on_globe(x: Column, y: Column) -> Column:
    """Whether a position has a usable longitude and latitude."""
    return F.coalesce(x.between(-180, 180) & y.between(-90, 90), F.lit(False))


def metres_between(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """The shortest way over the sphere, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2.0)
    share = half(y1, y2) + F.cos(F.radians(y1)) * F.cos(F.radians(y2)) * half(x1, x2)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.sqrt(share), F.lit(1.0)))


def targets_within(points: DataFrame, targets: DataFrame, metres: float) -> DataFrame:
    """``x, y, targets, nearest``: for each distinct position of ``points``, the rows of ``targets`` within ``metres``.

    ``nearest`` is the distance to the nearest of them in metres.  Positions without any, and
    those that aren't on the globe, are absent.  Targets at one position count each.
    """
    height = math.degrees(metres / EARTH_RADIUS) * (1 + PAD) + PAD
    band = lambda y: F.floor((y + 90) / height)

    def columns_of(band: Column) -> Column:
        """How many columns a band has: as many as are `height` wide where the band is narrowest."""
        edge = F.least(F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90)), F.lit(90.0))
        return F.greatest(F.floor(360 * F.cos(F.radians(edge)) / height), F.lit(1))

    x, y = F.col("x"), F.col("y")
    filed = (targets.where(on_globe(x, y)).groupBy("x", "y").agg(F.count("*").alias("w"))
             .withColumn("band", band(y)).withColumn("n", columns_of(F.col("band")))
             .select(x.alias("tx"), y.alias("ty"), "w", "band", F.pmod(F.floor((x + 180) / 360 * F.col("n")), F.col("n")).alias("column")))
    # The farthest longitude within the distance; near a pole that is any.
    widest = F.sin(F.lit(math.radians(height))) / F.cos(F.radians(y))
    reach = F.when(F.abs(y) + height >= 90, 360.0).otherwise(F.degrees(F.asin(F.least(widest, F.lit(1.0)))) * (1 + PAD) + PAD)
    at = lambda lon: F.floor((lon + 180) / 360 * F.col("n"))
    looked = (points.where(on_globe(x, y)).select("x", "y").distinct()
              .withColumn("band", F.explode(F.sequence(band(y) - 1, band(y) + 1)))
              .withColumn("n", columns_of(F.col("band")))
              .withColumns({"first": at(x - reach), "last": at(x + reach)})
              .withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), F.least(F.col("last") - F.col("first"), F.col("n") - 1))))
              .select("x", "y", "band", F.pmod(F.col("first") + F.col("step"), F.col("n")).alias("column")))
    met = looked.join(filed, ["band", "column"]).withColumn("metres", metres_between(x, y, F.col("tx"), F.col("ty")))
    return met.where(F.col("metres") <= metres).groupBy("x", "y").agg(F.sum("w").alias("targets"), F.min("metres").alias("nearest"))
