"""Hot regions, rolling windows and the demand forecast against plain Python."""

from collections import defaultdict

import numpy as np

from spacetile.functions.cells import Cube
from spacetile.operators.nearest import nearest
from spacetile.sources.shared import stage_table
from spacetile.operators.regions import hot_regions
from spacetile.plans import trips


def test_touching_hot_cells_form_one_region(spark):
    cube = Cube(x_lo=-5, x_hi=5, y_lo=0, y_hi=9, z_lo=1, z_hi=9)
    chain = [(-5, 0, 1), (-4, 1, 2), (-3, 2, 3)]
    rows = [(*c, 3.0 + i) for i, c in enumerate(chain)] + [(3, 5, 9, 2.576), (3, 5, 1, 9.0), (0, 9, 9, 2.5), (1, 9, 9, None)]
    scores = spark.createDataFrame(rows, "cell_x int, cell_y int, cell_z int, g_score double")
    counts = spark.createDataFrame([(-5, 0, 1, 7), (-3, 2, 3, 4)], "cell_x int, cell_y int, cell_z int, pickups long")
    got = {tuple(r) for r in hot_regions(scores, counts, cube=cube).collect()}
    assert got == {(-5, 0, 1, 3, 11, 1, 3, 5.0), (3, 5, 9, 1, 0, 9, 9, 2.576), (3, 5, 1, 1, 0, 1, 1, 9.0)}


def test_rolling_week_matches_dense_scores(spark, sf001):
    cells = trips.run_assign_cells_day_of_year(spark, sf001).collect()
    top = defaultdict(list)
    for r in trips.run_hot_cells_rolling_week(spark, sf001).orderBy("first_day", "rank").collect():
        top[r.first_day].append(r)
    for first in (1, 40, 360):
        v = np.zeros((81, 41, 7))
        for r in cells:
            if None not in (r.cell_x, r.cell_y, r.cell_z):
                i, j, k = r.cell_x + 7450, r.cell_y - 4050, r.cell_z - first
                if 0 <= i < 81 and 0 <= j < 41 and 0 <= k < 7:
                    v[i, j, k] += 1
        if v.sum() == 0:
            assert first not in top
            continue
        padded, ones = np.pad(v, 1), np.pad(np.ones_like(v), 1)
        shifts = [(slice(a, a + 81), slice(b, b + 41), slice(c, c + 7)) for a in range(3) for b in range(3) for c in range(3)]
        total, w = sum(padded[s] for s in shifts), sum(ones[s] for s in shifts)
        g = (total - v.mean() * w) / (v.std() * np.sqrt((v.size * w - w * w) / (v.size - 1)))
        rows = top[first]
        assert [r.rank for r in rows] == list(range(1, 51))
        assert np.allclose([r.g_score for r in rows], np.sort(g.ravel())[::-1][:50])
        assert all(np.isclose(r.g_score, g[r.cell_x + 7450, r.cell_y - 4050, r.cell_z - first]) for r in rows)


def test_nearest_target_at_any_distance(spark):
    rng = np.random.default_rng(5)
    points = [(float(x), float(y)) for x, y in rng.normal(0, 3, (60, 2))] + [(5000.0, -7000.0), (0.0, 0.0), (0.0, 0.0), (None, 1.0)]
    targets = [(float(x), float(y), i) for i, (x, y) in enumerate(rng.normal(1, 0.5, (40, 2)))]
    targets += [(0.0, 0.02, 90), (0.0, -0.02, 80), (0.0, -0.02, 85), (None, None, 1)]
    got = nearest(spark.createDataFrame(points, "x double, y double"),
                  spark.createDataFrame(targets, "x double, y double, target_id long"))
    want = {}
    for x, y in points:
        if x is not None:
            want[x, y] = min(((x - a) * (x - a) + (y - b) * (y - b), i) for a, b, i in targets if a is not None)[1]
    assert {(r.x, r.y): r.target_id for r in got.collect()} == want
    assert nearest(spark.createDataFrame(points, "x double, y double"),
                   spark.createDataFrame([], "x double, y double, target_id long")).count() == 0


def test_nearest_search_sorts_no_pairs(spark, monkeypatch):
    plans = []

    def staged(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage_table(df, name)

    monkeypatch.setattr("spacetile.operators.nearest.stage_table", staged)
    rng = np.random.default_rng(6)
    points, targets = rng.normal(0, 0.002, (300, 2)), rng.normal(0, 0.002, (200, 2))
    got = nearest(spark.createDataFrame(points.tolist(), "x double, y double"),
                  spark.createDataFrame([(*t, i) for i, t in enumerate(targets.tolist())], "x double, y double, target_id long"))
    want = ((points[:, None] - targets[None]) ** 2).sum(2).argmin(1)
    assert {(r.x, r.y): r.target_id for r in got.collect()} == dict(zip(map(tuple, points.tolist()), want.tolist()))
    assert not any("SortAggregate" in plan for plan in plans)
