"""Grid tiling and skew-safe equi-joins, the machinery behind the spatial joins.

Spark has no spatial join strategy: a join on a containment or distance
condition becomes a nested loop over every pair.  The joins in this package
turn the condition into an equality on a *tile* key, ``(floor(x / t),
floor(y / t))``, so Spark plans an ordinary hash join, and then apply the
exact predicate to the candidate pairs.  One side always gets exactly one tile
per row, so every pair meets in exactly one tile and no de-duplication is
needed.

Two things decide whether such a join scales:

* **Which side moves.**  When the side that is replicated over tiles is small
  (checked by counting it, never assumed), it is broadcast and the large side
  is joined map-side without a shuffle.  Otherwise both sides shuffle on the
  tile key.
* **Hot tiles.**  Real point data is clustered: a depot or a city centre can
  hold a large share of all rows in one tile.  Before a shuffled join both
  sides' rows per tile are counted (a map-side-combined aggregate), tiles above
  ``rows_per_task`` or ``PAIRS_PER_TASK`` get a fan-out, their rows are spread over that many salt
  values by a hash of the row, and the other side's rows for those tiles are copied once
  per salt value.  Every pair still meets exactly once.

Where rows per tile are bounded anyway (joins of distinct positions), or the
extra counting pass is not wanted, a *plain* tile join skips both steps and
leaves broadcasting and the splitting of oversized partitions to adaptive
execution, which decides from measured sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of the replicated side up to which it is broadcast instead of shuffled.
# At a few dozen bytes per tile row this keeps a broadcast well under 100 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Rows of one join key that one task is expected to handle comfortably; keys
# above it are split over several tasks.
DEFAULT_ROWS_PER_TASK = 1_000_000
# Pairs of one join key that one task compares at most, about.
PAIRS_PER_TASK = 300_000_000


# Coordinates are clamped to this magnitude before tiling, so that absurd but
# finite values still get a tile index that fits a bigint.  Clamping is
# monotone, so a point inside an interval stays inside its tile span; the exact
# predicates always use the original values.
COORD_LIMIT = 1e12


def tile_of(coord: Column, tile: float) -> Column:
    """Tile index of a coordinate, as a bigint; null for null coordinates."""
    clamped = F.least(F.greatest(coord, F.lit(-COORD_LIMIT)), F.lit(COORD_LIMIT))
    return F.floor(clamped / F.lit(float(tile))).cast("bigint")


def tile_span(lo: Column, hi: Column, tile: float) -> Column:
    """All tile indices an interval ``[lo, hi]`` touches, as an array."""
    return F.sequence(tile_of(lo, tile), tile_of(hi, tile))


def is_finite(c: Column) -> Column:
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else None.

    The count is one job over ``df`` in which every task counts its own rows.
    """
    return F.broadcast(df) if df.count() <= max_rows else None


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    *,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    condition: Column | None = None,
) -> DataFrame:
    """Inner equi-join on ``keys`` that splits hot keys of ``big`` over several tasks.

    ``condition``, if given, is an extra predicate over columns of both sides
    (their column names must not clash apart from ``keys``).  A key is hot if it has
    many rows in ``big`` or makes many pairs.  Such keys are few, as they need
    thousands of rows each, which bounds the broadcast used to attach them.  Salts
    depend on a row's values alone, so a task that runs again salts its rows as
    before, in whatever order they come.
    """
    counts = big.groupBy(*keys).agg(F.count("*").alias("_rows")).join(small.groupBy(*keys).agg(F.count("*").alias("_others")), keys)
    fanout = F.greatest(F.ceil(F.col("_rows") / rows_per_task), F.ceil(F.col("_rows") * F.col("_others") / PAIRS_PER_TASK))
    hot = counts.select(*keys, fanout.cast("int").alias("_fanout")).where("_fanout > 1")
    hot_b = F.broadcast(hot)
    salted_big = big.join(hot_b, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_fanout").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*big.columns), F.col("_fanout")).cast("int")
        ),
    ).drop("_fanout")
    copied_small = small.join(hot_b, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_fanout"), F.lit(1)) - 1))
    ).drop("_fanout")
    if condition is None:
        return salted_big.join(copied_small, keys + ["_salt"], "inner").drop("_salt")
    # Few bytes can stand for many pairs here, so tasks are dealt by number and not by size.
    tasks = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_big, copied_small = (side.repartition(tasks, *keys, "_salt") for side in (salted_big, copied_small))
    return salted_big.join(copied_small, keys + ["_salt"], "inner").where(condition).drop("_salt")


def tile_join(
    single: DataFrame,
    replicated: DataFrame,
    keys: list[str],
    condition: Column,
    *,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    plain: bool = False,
) -> DataFrame:
    """Join a one-tile-per-row side to a many-tiles-per-row side on ``keys``.

    ``condition`` is the exact predicate; it may refer to columns of either side
    by name (names must not clash apart from ``keys``).  The replicated side is
    broadcast when its size check passes; otherwise the join shuffles, with hot
    tiles of the single side salted.

    ``plain=True`` skips both the size check and the salting and leaves the
    choice to adaptive execution, which broadcasts a side whose measured size
    is small and splits oversized partitions.  It suits inputs whose rows per
    tile are bounded, such as distinct positions, and saves the extra pass
    over an input that is itself an aggregate.
    """
    if plain:
        return single.join(replicated, keys, "inner").where(condition).drop(*keys)
    small = broadcast_if_small(replicated, broadcast_rows)
    if small is not None:
        return single.join(small, keys, "inner").where(condition).drop(*keys)
    return salted_join(single, replicated, keys, rows_per_task=rows_per_task, condition=condition).drop(*keys)
