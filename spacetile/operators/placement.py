"""Storing points so that neighbours share files and a range query opens few of them.

A position that holds more points than a file should gets files of its own.  For the others,
the plane is cut in two again and again, each time where few points lie near the cut,
until there is a part for every file.  All this is chosen on a bounded sample; every row
then finds its file by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.operators.queries import range_query, window_bounds

# Positions on which the cuts are chosen, about.
SAMPLE_ROWS = 200_000
# No file is planned for more than this multiple of an even share.
FULLEST = 1.5
# Files on the two sides of a cut may differ by this factor for a better place to cut.
UNEVEN = 1.1
# Places tried for a cut on each axis.
TRIED = 64


@dataclass
class Cut:
    """Points below ``at`` on an axis (0 or 1) go to ``low``, others to ``high``: a further cut or a file."""

    axis: int
    at: float
    low: Cut | int
    high: Cut | int


@dataclass
class Stack:
    """A position whose points are dealt over ``files`` files, from number ``first`` on."""

    x: float
    y: float
    first: int
    files: int


def choose_cuts(points: np.ndarray, files: int, near: float, first: int = 0) -> Cut | int:
    """Cut ``points`` (columns x and y) into parts for ``files`` files, numbered from ``first``."""
    if files == 1 or not len(points):
        return first
    best = None
    for axis in (0, 1):
        values = np.sort(points[:, axis])
        # Places at even ranks, and the next value after each, so that equal values can be set apart.
        tried = values[np.linspace(0, len(values) - 1, TRIED).astype(int)]
        after = np.searchsorted(values, tried, "right")
        for at in np.unique(np.concatenate([tried, values[after[after < len(values)]]])):
            below = int(np.searchsorted(values, at))
            if not below:
                continue
            # Windows around points near the cut meet both sides.
            crossed = int(np.searchsorted(values, at + near, "right") - np.searchsorted(values, at - near))
            low = max(1, min(files - 1, round(files * below / len(values))))
            shares = [below / low, (len(values) - below) / (files - low)]
            cost = (max(max(shares) / min(shares), UNEVEN), crossed / min(low, files - low), axis, float(at), low)
            best = min(best or cost, cost)
    if best is None:  # all at one position, but too few for files of their own
        return first
    *_, axis, at, low = best
    under = points[:, axis] < at
    return Cut(axis, at, choose_cuts(points[under], low, near, first), choose_cuts(points[~under], files - low, near, first + low))


def plan_files(points: np.ndarray, files: int, near: float) -> tuple[list[Stack], Cut | int]:
    """Files for stacked positions, and cuts for all other points."""
    positions, held, counts = np.unique(points, axis=0, return_inverse=True, return_counts=True)
    even = len(points) / files
    stacks, first = [], 0
    for i in np.flatnonzero(counts > even * FULLEST / 2):
        own = min(int(np.ceil(counts[i] / even / FULLEST)), files - 1 - first)
        if own > 0:
            stacks.append(Stack(*positions[i].tolist(), first, own))
            first += own
    stacked = counts[held.reshape(-1)] > even * FULLEST / 2
    return stacks, choose_cuts(points[~stacked], files - first, near, first)


def _follow(cut: Cut | int, points: np.ndarray, rows: np.ndarray, files: np.ndarray) -> None:
    if isinstance(cut, int):
        files[rows] = cut
        return
    under = points[rows, cut.axis] < cut.at
    _follow(cut.low, points, rows[under], files)
    _follow(cut.high, points, rows[~under], files)


def files_for(plan: tuple[list[Stack], Cut | int], points: np.ndarray, drawn: np.ndarray, files: int) -> np.ndarray:
    """The file of each point; ``drawn``, from 0 to 1, deals out stacked points and those without a position."""
    stacks, cuts = plan
    found = (drawn * files).astype(np.int32)
    _follow(cuts, points, np.flatnonzero(~np.isnan(points).any(axis=1)), found)
    for stack in stacks:
        own = (points[:, 0] == stack.x) & (points[:, 1] == stack.y)
        found[own] = stack.first + (drawn[own] * stack.files).astype(np.int32)
    return found


def file_of(rows: DataFrame, files: int, near: float, x: str = "x", y: str = "y") -> Column:
    """A number from 0 to ``files - 1`` for each row, equal for most neighbours.

    ``near`` is how far the usual range query reaches around a point.  Rows without a position
    are spread over all files.
    """
    # The same for equal rows, which only divides them less finely.
    drawn = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) / float(1 << 30)
    placed = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(x, y, drawn.alias("drawn"))
    share = min(1.0, SAMPLE_ROWS / max(1, placed.count()))
    sample = placed.where(F.xxhash64("drawn", F.lit("sample")) % 1_000_000 < int(share * 2_000_000) - 1_000_000).select(x, y).toArrow()
    plan = plan_files(np.column_stack([c.to_numpy() for c in sample.columns]).reshape(-1, 2), files, near)

    @F.arrow_udf("int")
    def place(x: pa.Array, y: pa.Array, drawn: pa.Array) -> pa.Array:
        points = np.column_stack([c.to_numpy(zero_copy_only=False) for c in (x, y)])
        return pa.array(files_for(plan, points, drawn.to_numpy(), files))

    return place(F.col(x), F.col(y), drawn)


def write_by_place(rows: DataFrame, path: str, files: int, near: float) -> None:
    """Write ``rows(x, y, …)`` as one file for each part, and the bounds of each beside them.

    ``rows`` are read several times, so they should be a stored table.
    """
    placed = rows.withColumn("file", file_of(rows, files, near))
    placed.repartitionById(files, "file").write.partitionBy("file").parquet(f"{path}/rows")
    bounds = rows.sparkSession.read.parquet(f"{path}/rows").groupBy("file").agg(
        F.min("x").alias("x1"), F.min("y").alias("y1"), F.max("x").alias("x2"), F.max("y").alias("y2"))
    bounds.coalesce(1).write.parquet(f"{path}/bounds")


def read_in_window(spark: SparkSession, path: str, window: str) -> DataFrame:
    """The rows inside ``"x1,y1,x2,y2"``, from only those files whose bounds meet it."""
    bounds = window_bounds(window)
    if bounds is None:
        return spark.read.parquet(f"{path}/rows").where(F.lit(False))
    x1, x2, y1, y2 = bounds
    # One row for each file.
    met = spark.read.parquet(f"{path}/bounds").where((F.col("x1") <= x2) & (F.col("x2") >= x1) & (F.col("y1") <= y2) & (F.col("y2") >= y1))
    files = [f"{path}/rows/file={r.file}" for r in met.select("file").collect()]
    if not files:
        return spark.read.parquet(f"{path}/rows").where(F.lit(False))
    return range_query(spark.read.option("basePath", f"{path}/rows").parquet(*files), window)
