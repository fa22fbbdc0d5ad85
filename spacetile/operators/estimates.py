"""Fast approximate answers where an exact one costs far more than it is worth.

* Distinct occupied squares per time step use HyperLogLog++ sketches
  (``approx_count_distinct``): one pass, constant memory per group, merged
  map-side, so no distinct set is ever shuffled.
* Pairs within a small distance are dominated by rows at *identical*
  positions (a depot, a broken feed's ``(0, 0)``).  Those pairs are counted
  exactly from per-position weights, ``sum(w^2)``.  Only pairs between
  *different* nearby positions are estimated: a fixed, hash-chosen fraction
  of the positions is joined against all positions, and that part is scaled
  up by the inverse fraction (a Horvitz-Thompson estimate).  The join's probe
  side shrinks by that fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.functions.cells import exact_product
from spacetile.operators.joins import distance_join, weighted_positions

# Relative standard deviation asked of the HyperLogLog++ sketch.
DISTINCT_RSD = 0.01
# Fraction of positions whose cross-position pairs are counted, in thousandths.
PAIR_SAMPLE_PER_MILLE = 100
# Seed of the position sample, fixed so the estimate is reproducible.
PAIR_SAMPLE_SEED = 11


def distinct_squares_estimate(cells: DataFrame, by: str = "cell_z") -> DataFrame:
    """``(by, cells_estimate)``: approximate distinct ``(cell_x, cell_y)`` per ``by``."""
    key = F.struct("cell_x", "cell_y")
    return cells.groupBy(by).agg(F.approx_count_distinct(key, DISTINCT_RSD).cast("double").alias("cells_estimate"))


def pair_count_estimate(points: DataFrame, d: float, x: str = "x", y: str = "y") -> DataFrame:
    """One row, ``pairs_estimate``: ordered self pairs within ``d``, self pairs included."""
    pos = weighted_positions(points, x, y)
    same = pos.agg(F.coalesce(F.sum(exact_product(F.col("w"), F.col("w"))), F.lit(0)).cast("double").alias("same"))
    frac = PAIR_SAMPLE_PER_MILLE / 1000.0
    pick = F.pmod(F.xxhash64(F.col("x"), F.col("y"), F.lit(PAIR_SAMPLE_SEED)), F.lit(1000)) < PAIR_SAMPLE_PER_MILLE
    left = pos.where(pick).toDF("lx", "ly", "lw")
    right = pos.toDF("rx", "ry", "rw")
    near = distance_join(left, right, d, left_cols=("lx", "ly"), right_cols=("rx", "ry"), plain=True)
    cross = near.where(~((F.col("lx") == F.col("rx")) & (F.col("ly") == F.col("ry")))).agg(
        F.coalesce(F.sum(exact_product(F.col("lw"), F.col("rw"))), F.lit(0)).cast("double").alias("cross")
    )
    return same.join(cross, how="inner").select(
        (F.col("same") + F.col("cross") / F.lit(frac)).alias("pairs_estimate")
    )
