"""Data-quality accounting for raw trip feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.functions.cells import NYC_CUBE, Cube

# The reasons a trip row is kept out of hot-cell analysis, in the order they
# are tested; every row gets the first that holds, or 'ok'.
REASONS = ("bad_point", "bad_time", "outside_cube", "ok")


def first_defect(cube: Cube = NYC_CUBE) -> F.Column:
    """The first reason that holds for a row with ``x, y, pickup_ts`` and cell columns."""
    inside = cube.contains(F.col("cell_x"), F.col("cell_y"), F.col("cell_z"))
    return (
        F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit(REASONS[0]))
        .when(F.col("pickup_ts").isNull(), F.lit(REASONS[1]))
        .when(~inside, F.lit(REASONS[2]))
        .otherwise(F.lit(REASONS[3]))
    )


def defect_summary(cells: DataFrame, cube: Cube = NYC_CUBE) -> DataFrame:
    """``(reason, rows)`` with one row per reason, zero where none applies.

    The per-row reason is combined map-side into at most four rows per task;
    the four reason labels are joined on afterwards so absent reasons show 0.
    """
    counts = cells.groupBy(first_defect(cube).alias("reason")).agg(F.count(F.lit(1)).alias("_n"))
    labels = cells.sparkSession.createDataFrame([(r, i) for i, r in enumerate(REASONS)], "reason string, _ord int")
    return (
        labels.join(counts, "reason", "left")
        .orderBy("_ord")
        .select("reason", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("rows"))
    )
