"""Hot regions: touching hot cells merged, so that one hot spot is reported once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.functions.cells import NYC_CUBE, Cube
from spacetile.operators.components import connected_components
from spacetile.operators.hotcells import CELL_COLS
from spacetile.sources.shared import stage_table

# Gi* score of a hot cell at 99% confidence.
HOT_SCORE = 2.576


def hot_regions(scores: DataFrame, counts: DataFrame, least_score: float = HOT_SCORE, cube: Cube = NYC_CUBE) -> DataFrame:
    """One row per largest set of hot cells that hang together.

    Cells touch when they differ by at most 1 on every axis.  A region carries
    its first cell, size, pickups, first and last day and highest score.  All
    steps work on hot cells, whose number the cube bounds.
    """
    place = ((F.col("cell_x") - cube.x_lo) * cube.ny + F.col("cell_y") - cube.y_lo) * cube.nz + F.col("cell_z") - cube.z_lo
    hot = stage_table(
        scores.where(F.col("g_score") >= least_score).join(counts, CELL_COLS, "left")
        .select(place.cast("bigint").alias("node"), *CELL_COLS, "g_score", F.coalesce("pickups", F.lit(0)).alias("pickups")),
        "hot-cells",
    )
    around = hot.select(F.col("node").alias("a"), *CELL_COLS)
    for c in CELL_COLS:
        around = around.withColumn("_d", F.explode(F.sequence(F.lit(-1), F.lit(1)))).withColumn(c, F.col(c) + F.col("_d"))
    links = around.join(hot.withColumnRenamed("node", "b"), CELL_COLS).where("a > b").select("a", "b")
    return (
        hot.join(connected_components(links), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("region"))
        .agg(
            F.min(F.struct(*CELL_COLS)).alias("first"),
            F.count("*").alias("cells"),
            F.sum("pickups").alias("pickups"),
            F.min("cell_z").alias("first_day"),
            F.max("cell_z").alias("last_day"),
            F.max("g_score").alias("peak_score"),
        )
        .select("first.*", "cells", "pickups", "first_day", "last_day", "peak_score")
    )
