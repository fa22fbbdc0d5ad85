"""Space-time hot spots: cell assignment, counts and the Getis-Ord Gi* score.

The plan over trip rows is: parse -> assign cells -> clip to the cube ->
count per cell (one shuffle, combined map-side, at most one row per cube cell
leaves each task) -> scatter each count to its 27 neighbours and sum (a
shuffle bounded by 27 times the occupied cells) -> attach the cube-wide mean
and deviation -> score.  Only the first aggregation sees trip-sized data.

Gi* with binary weights over the cube's ``n`` cells::

    v(c)  pickups in cell c, 0 if empty
    mean  = sum(v) / n,   S = sqrt(sum(v^2) / n - mean^2)
    N(i)  cube cells within 1 of i on every axis, i included;  W = |N(i)|
    G(i)  = (sum_{j in N(i)} v(j) - mean * W) / (S * sqrt((n * W - W^2) / (n - 1)))

``G`` is null when ``S = 0`` (all cells equal) or when ``W = n``.

Every function takes an optional ``by`` list of grouping columns (such as a
year and month); the cube, the statistics and the ranking are then computed
separately per group, as separate runs over each group's rows would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spacetile.functions.cells import NYC_CUBE, Cube, cell_index, exact_product, time_step
from spacetile.sources.tables import materialize

CELL_COLS = ["cell_x", "cell_y", "cell_z"]
# Default number of hot cells reported.
DEFAULT_TOP_K = 50


def assign_cells(
    trips: DataFrame,
    *,
    axis: str = "day_of_month",
    x: str = "x",
    y: str = "y",
    ts: str = "pickup_ts",
    step: float = NYC_CUBE.step,
) -> DataFrame:
    """Add ``cell_x, cell_y, cell_z``: the 0.01-degree square and the time step."""
    return trips.withColumns(
        {
            "cell_x": cell_index(x, step),
            "cell_y": cell_index(y, step),
            "cell_z": time_step(ts, axis),
        }
    )


def clip_to_cube(cells: DataFrame, cube: Cube = NYC_CUBE) -> DataFrame:
    """Keep rows whose cell is non-null and inside the cube, bounds inclusive."""
    return cells.where(cube.contains(F.col("cell_x"), F.col("cell_y"), F.col("cell_z")))


def cell_counts(cells: DataFrame, cube: Cube = NYC_CUBE, by: list[str] | None = None) -> DataFrame:
    """Rows per occupied cube cell, as ``pickups``; empty cells are absent."""
    by = list(by or [])
    return (
        clip_to_cube(cells, cube)
        .groupBy(*by, *CELL_COLS)
        .agg(F.count(F.lit(1)).alias("pickups"))
    )


def cube_stats(counts: DataFrame, cube: Cube = NYC_CUBE, by: list[str] | None = None) -> DataFrame:
    """``n_cells, total, mean, std`` of pickups over all cube cells, empty ones as 0."""
    by = list(by or [])
    n = cube.n
    v = F.col("pickups")
    agg = counts.groupBy(*by).agg(
        F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias("total"),
        # A busy cell's square outgrows a bigint long before its count does.
        F.coalesce(F.sum(exact_product(v, v)), F.lit(0)).cast("double").alias("_sumsq"),
    )
    mean = F.col("total").cast("double") / F.lit(float(n))
    var = F.col("_sumsq") / F.lit(float(n)) - mean * mean
    return agg.select(
        *by,
        F.lit(n).cast("bigint").alias("n_cells"),
        "total",
        mean.alias("mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"),
    )


def cube_cells(spark_df: DataFrame, cube: Cube = NYC_CUBE, by: list[str] | None = None) -> DataFrame:
    """Every cell of the cube, once per distinct group of ``spark_df`` when ``by`` is given.

    Without groups this is ``spark.range(n)``; with groups each group row
    generates its ``n`` cells, so the output is (groups x n) rows by design.
    """
    by = list(by or [])
    nz, ny = cube.nz, cube.ny
    if by:
        base = spark_df.select(*by).distinct().withColumn("_id", F.explode(F.sequence(F.lit(0), F.lit(cube.n - 1))))
        idx = F.col("_id")
    else:
        base = spark_df.sparkSession.range(cube.n)
        idx = F.col("id")
    return base.select(
        *by,
        (F.lit(cube.x_lo) + (idx / F.lit(ny * nz)).cast("int")).cast("int").alias("cell_x"),
        (F.lit(cube.y_lo) + F.pmod((idx / F.lit(nz)).cast("bigint"), F.lit(ny))).cast("int").alias("cell_y"),
        (F.lit(cube.z_lo) + F.pmod(idx, F.lit(nz))).cast("int").alias("cell_z"),
    )


def neighbour_weight(cube: Cube = NYC_CUBE) -> Column:
    """|N(i)|: cube cells within 1 of the cell on every axis, the cell included."""

    def axis(c: str, lo: int, hi: int) -> Column:
        col = F.col(c)
        return F.least(col + 1, F.lit(hi)) - F.greatest(col - 1, F.lit(lo)) + 1

    return (
        axis("cell_x", cube.x_lo, cube.x_hi)
        * axis("cell_y", cube.y_lo, cube.y_hi)
        * axis("cell_z", cube.z_lo, cube.z_hi)
    ).cast("int")


def neighborhood_sums(counts: DataFrame, cube: Cube = NYC_CUBE, by: list[str] | None = None) -> DataFrame:
    """Per cube cell: ``neighbourhood_sum`` of pickups over N(i) and its ``weight``.

    Every cell of the cube appears, empty neighbourhoods with sum 0.
    """
    by = list(by or [])
    offsets = F.sequence(F.lit(-1), F.lit(1))
    scattered = (
        counts.withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_dz", F.explode(offsets))
        .select(
            *by,
            (F.col("cell_x") + F.col("_dx")).alias("cell_x"),
            (F.col("cell_y") + F.col("_dy")).alias("cell_y"),
            (F.col("cell_z") + F.col("_dz")).alias("cell_z"),
            "pickups",
        )
    )
    sums = (
        clip_to_cube(scattered, cube)
        .groupBy(*by, *CELL_COLS)
        .agg(F.sum("pickups").alias("_nsum"))
    )
    cells = cube_cells(counts, cube, by)
    return cells.join(sums, [*by, *CELL_COLS], "left").select(
        *by,
        *CELL_COLS,
        F.coalesce(F.col("_nsum"), F.lit(0)).cast("bigint").alias("neighbourhood_sum"),
        neighbour_weight(cube).alias("weight"),
    )


def gi_star(nsum: Column, w: Column, mean: Column, std: Column, n: int) -> Column:
    """The Gi* z-score from a neighbourhood sum and weight; null when undefined."""
    wd = w.cast("double")
    nd = F.lit(float(n))
    spread = (nd * wd - wd * wd) / F.lit(float(n - 1))
    denom = std * F.sqrt(spread)
    num = nsum.cast("double") - mean * wd
    return F.when((std > 0) & (spread > 0), num / denom)


def materialize_counts(counts: DataFrame) -> DataFrame:
    """Write the per-cell counts once to the session's checkpoint folder.

    The counts feed both the neighbourhood sums and the cube statistics; read
    back from the checkpoint, the trip scan behind them runs once.  They are
    bounded by the cube size.
    """
    return materialize(counts)


def getis_ord(
    counts: DataFrame, cube: Cube = NYC_CUBE, by: list[str] | None = None, materialize: bool = True
) -> DataFrame:
    """``g_score`` for every cube cell (per group when ``by`` is given).

    Without groups the cube-wide mean and deviation enter as one scalar
    subquery; with groups the one-row-per-group statistics are attached by a
    hash join on the group keys.  ``materialize=False`` skips the checkpoint of
    the counts, for callers that have already persisted them.
    """
    by = list(by or [])
    if materialize:
        counts = materialize_counts(counts)
    sums = neighborhood_sums(counts, cube, by)
    stats = cube_stats(counts, cube, by).select(*by, "mean", "std")
    if by:
        scored = sums.join(stats, by, "inner")
        mean, std = F.col("mean"), F.col("std")
    else:
        scored = sums
        both = stats.select(F.struct("mean", "std").alias("s")).scalar()
        mean, std = both.getField("mean"), both.getField("std")
    return scored.select(
        *by,
        *CELL_COLS,
        gi_star(F.col("neighbourhood_sum"), F.col("weight"), mean, std, cube.n).alias("g_score"),
    )


def hot_cells(scores: DataFrame, k: int = DEFAULT_TOP_K, by: list[str] | None = None) -> DataFrame:
    """The ``k`` cells with the highest score, ranked from 1 (per group when ``by``).

    Ties rank by ascending ``cell_x, cell_y, cell_z``; null scores are not
    ranked.  Without groups the sort and limit plan as one top-k operator, so
    only ``k`` rows per task are ever sorted; the rank is numbered over those
    ``k`` rows.
    """
    by = list(by or [])
    order = [F.col("g_score").desc(), *[F.col(c).asc() for c in CELL_COLS]]
    ranked = scores.where(F.col("g_score").isNotNull())
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return (
            ranked.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*by, F.col("rank").cast("int"), *CELL_COLS, "g_score")
        )
    top = ranked.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *CELL_COLS, "g_score")
