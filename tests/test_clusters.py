"""Density clusters against a plain comparison of all pairs."""

import math
import os

import numpy as np
import pytest

from spacetile.operators import clusters
from spacetile.operators.clusters import density_clusters
from spacetile.plans import landmarks


def brute_force(rows, d, least):
    rows = [(i, x, y) for i, x, y in rows if x is not None and y is not None and math.isfinite(x + y)]
    xs, ys, ids = (np.array([r[k] for r in rows]) for k in (1, 2, 0))
    apart = np.sqrt((xs[:, None] - xs) ** 2 + (ys[:, None] - ys) ** 2)
    core = (apart <= d).sum(axis=1) >= least
    label = {i: None for i in range(len(rows))}
    for seed in sorted(np.flatnonzero(core), key=lambda i: ids[i]):
        if label[seed] is None:
            reached, todo = {seed}, [seed]
            while todo:
                new = set(np.flatnonzero((apart[todo.pop()] <= d) & core).tolist()) - reached
                reached |= new
                todo += new
            label |= dict.fromkeys(reached, int(ids[seed]))
    result = {}
    for i in range(len(rows)):
        near = [(apart[i, j], ids[j], label[j]) for j in np.flatnonzero(core & (apart[i] <= d))]
        result[int(ids[i])] = (label[i] if core[i] else min(near)[2] if near else None, bool(core[i]))
    return result


def made_up_points():
    """Chains, bridges that aren't dense, stacked points, parallel walls just within and beyond reach."""
    rng = np.random.default_rng(2)
    spots = [*rng.normal(0, 0.02, (250, 2)), *rng.normal((0.2, 0), 0.004, (200, 2)), *rng.uniform(-0.5, 0.5, (150, 2))]
    spots += [(0.3 + 0.004 * i, 0.3) for i in range(12) for _ in range(4)] + [(0.4, 0.4)] * 12 + [(0.405, 0.4), (0.41, 0.4)]
    spots += [(x, 0.7 + i * 1e-5) for x in (-0.3, -0.295, -0.2899) for i in range(100)]
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(spots)]
    return rows[::-1] + [(9000, None, None), (9001, math.inf, 1.0), (9002, math.nan, 0.0)]


@pytest.mark.parametrize("compared", [4096, 4])
def test_equals_all_pairs(spark, monkeypatch, compared):
    monkeypatch.setattr(clusters, "COMPARED", compared)  # 4: boxes are cut again and again
    rows = made_up_points()
    got = density_clusters(spark.createDataFrame(rows, "point_id long, x double, y double"), 0.005, 10)
    assert {r.point_id: (r.cluster_id, r.is_core) for r in got.collect()} == brute_force(rows, 0.005, 10)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_landmarks(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = [(r.point_id, r.x, r.y) for r in landmarks.run_load_points(spark, folder).collect()]
    got = landmarks.run_landmark_clusters(spark, folder).collect()
    want = brute_force(rows, 0.005, 10)
    assert len(got) == len(want)
    assert {r.point_id: (r.cluster_id, r.is_core) for r in got} == want
    assert len({c for c, _ in want.values()}) > 2


def test_no_points(spark):
    assert density_clusters(spark.createDataFrame([], "point_id long, x double, y double"), 0.005, 10).collect() == []
