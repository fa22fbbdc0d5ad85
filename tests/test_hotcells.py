"""Gi* on a small cube against the closed-form example and a dense NumPy computation."""

import numpy as np
import pytest

from spacetile.functions.cells import Cube
from spacetile.operators.hotcells import cube_stats, getis_ord, hot_cells, neighborhood_sums
from spacetile.plans import trips

SMALL = Cube(x_lo=0, x_hi=3, y_lo=0, y_hi=2, z_lo=1, z_hi=3)


def _counts(spark):
    return spark.createDataFrame([(0, 0, 1, 4), (1, 1, 2, 2), (3, 2, 3, 1)], "cell_x int, cell_y int, cell_z int, pickups long")


def test_worked_example(spark):
    scores = {(r.cell_x, r.cell_y, r.cell_z): r.g_score for r in getis_ord(_counts(spark), SMALL).collect()}
    assert len(scores) == 36
    want = {(0, 0, 1): 2.378594, (0, 0, 2): 1.730621, (0, 1, 1): 1.730621, (1, 0, 1): 1.730621,
            (1, 1, 2): 0.385376, (3, 2, 3): -0.297324, (3, 0, 1): -0.832508}
    for cell, g in want.items():
        assert scores[cell] == pytest.approx(g, abs=1e-6)
    stats = cube_stats(_counts(spark), SMALL).first()
    assert stats["n_cells"] == 36 and stats["total"] == 7
    assert stats["mean"] == pytest.approx(0.194444, abs=1e-6) and stats["std"] == pytest.approx(0.738596, abs=1e-6)


def test_ranking_ties_break_on_cell(spark):
    top = hot_cells(getis_ord(_counts(spark), SMALL), 4).collect()
    assert [(r.rank, r.cell_x, r.cell_y, r.cell_z) for r in top] == [
        (1, 0, 0, 1), (2, 0, 0, 2), (3, 0, 1, 1), (4, 1, 0, 1)]


def test_weights_by_position(spark):
    sums = {(r.cell_x, r.cell_y, r.cell_z): (r.neighbourhood_sum, r.weight)
            for r in neighborhood_sums(_counts(spark), SMALL).collect()}
    assert sums[(0, 0, 1)] == (6, 8) and sums[(0, 0, 2)] == (6, 12) and sums[(1, 1, 2)] == (6, 27)
    assert sums[(1, 0, 2)][1] == 18


def test_uniform_counts_give_null_scores(spark):
    counts = spark.createDataFrame(
        [(x, y, z, 1) for x in range(4) for y in range(3) for z in range(1, 4)], "cell_x int, cell_y int, cell_z int, pickups long")
    assert all(r.g_score is None for r in getis_ord(counts, SMALL).collect())
    assert hot_cells(getis_ord(counts, SMALL), 5).count() == 0


def test_trip_scores_match_dense_numpy(spark, sf01):
    counts = trips.run_cell_counts(spark, sf01).collect()
    cube = trips.NYC_CUBE
    v = np.zeros((cube.nx, cube.ny, cube.nz))
    for r in counts:
        v[r.cell_x - cube.x_lo, r.cell_y - cube.y_lo, r.cell_z - cube.z_lo] = r.pickups
    n = v.size
    mean = v.sum() / n
    s = np.sqrt((v * v).sum() / n - mean * mean)
    padded = np.pad(v, 1)
    ones = np.pad(np.ones_like(v), 1)
    nsum = np.zeros_like(v)
    w = np.zeros_like(v)
    for dx in (-1, 0, 1):
        for dy in (-1, 0, 1):
            for dz in (-1, 0, 1):
                sl = (slice(1 + dx, 1 + dx + cube.nx), slice(1 + dy, 1 + dy + cube.ny), slice(1 + dz, 1 + dz + cube.nz))
                nsum += padded[sl]
                w += ones[sl]
    g = (nsum - mean * w) / (s * np.sqrt((n * w - w * w) / (n - 1)))
    got = trips.run_hot_cell_analysis_scored(spark, sf01).collect()
    order = sorted(np.ndindex(v.shape), key=lambda i: (-g[i], i))[:50]
    want = [(i[0] + cube.x_lo, i[1] + cube.y_lo, i[2] + cube.z_lo, g[i]) for i in order]
    assert [(r.cell_x, r.cell_y, r.cell_z) for r in got] == [w_[:3] for w_ in want]
    assert [r.g_score for r in got] == pytest.approx([w_[3] for w_ in want], rel=1e-12)


def test_months_score_separately(spark, sf001):
    by_month = trips.run_hot_cells_by_month(spark, sf001).collect()
    months = sorted({(r.year, r.month) for r in by_month})
    assert (2009, 1) in months
    for ym in months:
        ranks = [r.rank for r in by_month if (r.year, r.month) == ym]
        assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 50


def test_very_busy_cell_does_not_overflow(spark):
    counts = spark.createDataFrame([(-7400, 4070, 1, 4_000_000_000)], "cell_x int, cell_y int, cell_z int, pickups long")
    row = cube_stats(counts).first()
    mean = 4e9 / row.n_cells
    assert row.mean == pytest.approx(mean)
    assert row.std == pytest.approx((16e18 / row.n_cells - mean**2) ** 0.5)
