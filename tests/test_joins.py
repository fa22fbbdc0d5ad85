"""Grid joins against all-pairs brute force, across tile sizes and both join paths."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spacetile.operators.counting import meet, pairs_within
from spacetile.operators.grid import salted_join
from spacetile.operators.joins import (
    _levels_in_use, distance_join, distance_pair_count, pair_totals, range_counts, range_join, range_pair_count,
)


def _points(n, seed, dup_every=7):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        if i % dup_every == 0 and pts:
            x, y = pts[rnd.randrange(len(pts))][1:]
        elif i % 11 == 0:
            # exactly on a tile border for several tile sizes
            x, y = round(rnd.randint(0, 40) * 0.05, 6), round(rnd.randint(0, 40) * 0.05, 6)
        else:
            x, y = round(rnd.uniform(0, 2), 6), round(rnd.uniform(0, 2), 6)
        pts.append((i, x, y))
    pts.append((n, None, None))
    return pts


def _rects(n, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        x, y = rnd.uniform(0, 2), rnd.uniform(0, 2)
        w, h = rnd.choice([0.0, 0.01, 0.1, 0.3, 1.5]), rnd.choice([0.0, 0.02, 0.2])
        kind = i % 5
        if kind == 1:
            out.append((i, x + w, y + h, x, y))  # both axes reversed
        elif kind == 2:
            out.append((i, x + w, y, x, y + h))  # x reversed only
        else:
            out.append((i, x, y, x + w, y + h))
    out.append((n, None, 0.0, 1.0, 1.0))
    out.append((n + 1, -10.0, -10.0, 10.0, 10.0))  # covers everything
    return out


def _brute_range(rects, pts):
    want = []
    for rid, x1, y1, x2, y2 in rects:
        if None in (x1, y1, x2, y2):
            continue
        for pid, x, y in pts:
            if x is None:
                continue
            if (x1 <= x <= x2 and y1 <= y <= y2) or (x2 <= x <= x1 and y2 <= y <= y1):
                want.append((rid, pid))
    return sorted(want)


@pytest.mark.parametrize("tile", [None, 0.01, 0.05, 0.3])
@pytest.mark.parametrize("broadcast_rows, plain", [(2_000_000, False), (0, False), (0, True)])
def test_range_join_matches_all_pairs(spark, tile, broadcast_rows, plain):
    pts, rects = _points(300, 1), _rects(60, 2)
    p = spark.createDataFrame(pts, "pid int, x double, y double")
    r = spark.createDataFrame(rects, "rid int, x1 double, y1 double, x2 double, y2 double")
    got = range_join(r, p, tile=tile, broadcast_rows=broadcast_rows, rows_per_task=5, plain=plain)
    assert sorted((row["rid"], row["pid"]) for row in got.select("rid", "pid").collect()) == _brute_range(rects, pts)


def _brute_distance(a, b, d):
    want = []
    for i, x, y in a:
        for j, u, v in b:
            if x is None or u is None:
                continue
            if np.sqrt((x - u) * (x - u) + (y - v) * (y - v)) <= d:
                want.append((i, j))
    return sorted(want)


@pytest.mark.parametrize("d", [0.0, 0.05, 0.1, 0.37])
@pytest.mark.parametrize("broadcast_rows", [2_000_000, 0])
def test_distance_join_matches_all_pairs(spark, d, broadcast_rows):
    a, b = _points(250, 3), _points(200, 4, dup_every=3)
    left = spark.createDataFrame(a, "i int, x double, y double")
    right = spark.createDataFrame(b, "j int, x2 double, y2 double")
    got = distance_join(left, right, d, broadcast_rows=broadcast_rows, rows_per_task=4)
    assert sorted((r["i"], r["j"]) for r in got.select("i", "j").collect()) == _brute_distance(a, b, d)


def test_distance_join_negative_distance_is_empty(spark):
    left = spark.createDataFrame([(1, 0.0, 0.0)], "i int, x double, y double")
    right = spark.createDataFrame([(1, 0.0, 0.0)], "j int, x2 double, y2 double")
    assert distance_join(left, right, -1.0).count() == 0


def test_self_pair_counts(spark):
    # {(0,0), (0,0), (3,4)}: 9 pairs at D = 5 and 5 at D = 0.
    pts = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (3.0, 4.0), (None, None)], "x double, y double")
    assert distance_pair_count(pts, None, 5.0).first()["pairs"] == 9
    assert distance_pair_count(pts, None, 0.0).first()["pairs"] == 5


def test_weighted_counts_equal_listing(spark):
    pts, rects = _points(300, 5, dup_every=2), _rects(40, 6)
    p = spark.createDataFrame(pts, "pid int, x double, y double")
    r = spark.createDataFrame(rects + rects[:5], "rid int, x1 double, y1 double, x2 double, y2 double")
    assert range_pair_count(r, p).first()["pairs"] == len(_brute_range(rects + rects[:5], pts))
    assert distance_pair_count(p, None, 0.08).first()["pairs"] == len(_brute_distance(pts, pts, 0.08))


def test_dense_area_pair_count_is_exact(spark):
    # A lattice with steps of 1/64: many pairs lie at exactly the distance, and all share few tiles.
    lattice = [(i, (i % 20) / 64, (i // 20) / 64) for i in range(400)]
    far = [(400, 50.0, 50.0), (401, 50.0, 50.125), (402, -1e300, 2e12), (403, -1e300, 2e12)]
    points = spark.createDataFrame(lattice + far, "pid int, x double, y double")
    for d in (0.125, 5 / 64, 1000.0):
        assert distance_pair_count(points, None, d).first()["pairs"] == len(_brute_distance(lattice + far, lattice + far, d))
    assert distance_pair_count(points, None, -1.0).first()["pairs"] == 0


def test_pair_totals_use_the_distance_of_each_group(spark):
    a, b = _points(150, 7)[:-1], _points(120, 8)[:-1]
    near, wide = 0.03, 1.4

    def rows(points):
        return spark.createDataFrame([(g, d, x, y, 1) for g, d in (("near", near), ("wide", wide), ("none", -1.0))
                                      for _, x, y in points], "group string, d double, x double, y double, w long")

    assert {r["group"]: r["pairs"] for r in pair_totals(rows(a), rows(b)).collect()} == {
        "near": len(_brute_distance(a, b, near)), "wide": len(_brute_distance(a, b, wide))}


def test_points_are_tiled_only_at_levels_in_use():
    # Sizes of about 0.001 and 1000, with nothing in between.
    levels = _levels_in_use([-10, 10], 0.001)
    assert levels[0] == 0 and len(levels) <= 3 and levels[-1] >= 4


def test_hot_tile_is_split_and_exact(spark):
    # A third of all rows sit on one position, as a depot might.
    rnd = random.Random(9)
    pts = [(i, 0.5, 0.5) if i % 3 == 0 else (i, round(rnd.uniform(0, 1), 4), round(rnd.uniform(0, 1), 4))
           for i in range(600)]
    rects = [(0, 0.4, 0.4, 0.6, 0.6), (1, 0.0, 0.0, 0.5, 0.5), (2, 0.9, 0.9, 1.0, 1.0)]
    p = spark.createDataFrame(pts, "pid int, x double, y double")
    r = spark.createDataFrame(rects, "rid int, x1 double, y1 double, x2 double, y2 double")
    got = range_join(r, p, tile=0.25, broadcast_rows=0, rows_per_task=20)
    assert sorted((row["rid"], row["pid"]) for row in got.select("rid", "pid").collect()) == _brute_range(rects, pts)
    left = spark.createDataFrame(pts, "i int, x double, y double")
    right = spark.createDataFrame(pts, "j int, x2 double, y2 double")
    pairs = distance_join(left, right, 0.01, broadcast_rows=0, rows_per_task=20)
    assert pairs.count() == len(_brute_distance(pts, pts, 0.01))


def test_pair_counts_split_dense_boxes(spark):
    rng = random.Random(31)
    # 3,000 positions within one distance, some of them all but equal, and one far off.
    dense = [(rng.uniform(-0.06, 0.06), rng.uniform(-0.06, 0.06)) for _ in range(2900)]
    dense += [(0.01 + i * 1e-13, 0.01) for i in range(100)] + [(1e12, -1e12)]
    x, y = np.array(dense).T
    want = int((np.sqrt((x[:, None] - x) ** 2 + (y[:, None] - y) ** 2) <= 0.08).sum())
    assert distance_pair_count(spark.createDataFrame(dense, "x double, y double"), None, 0.08).first()["pairs"] == want


def test_range_join_of_matching_rows(spark):
    rects = spark.createDataFrame([("a", 0.0, 0.0, 1.0, 1.0), ("b", 0.0, 0.0, 1.0, 1.0), (None, 0.0, 0.0, 1.0, 1.0)],
                                  "layer string, x1 double, y1 double, x2 double, y2 double")
    points = spark.createDataFrame([("a", 0.5, 0.5), ("a", 1.0, 1.0), ("c", 0.5, 0.5), (None, 0.5, 0.5)],
                                   "kind string, x double, y double")
    for broadcast_rows in (0, 10_000):
        got = range_join(rects, points, match=("layer", "kind"), broadcast_rows=broadcast_rows)
        assert sorted((r.layer, r.kind, r.x) for r in got.collect()) == [("a", "a", 0.5), ("a", "a", 1.0)]


def test_a_tile_with_many_pairs_is_shared_by_tasks(spark):
    left = spark.range(30_000).selectExpr("0 AS tile", "id AS a")
    right = spark.range(30_000).selectExpr("0 AS tile", "id AS b")
    pairs = salted_join(left, right, ["tile"], condition=F.expr("a - b = 0")).select("a", "b", F.spark_partition_id().alias("task"))
    rows = pairs.collect()
    assert sorted((r.a, r.b) for r in rows) == [(i, i) for i in range(30_000)]
    assert len({r.task for r in rows}) > 1


def test_counts_need_no_list_of_pairs(spark):
    # Nested squares around nested points: 200 million pairs, in one tile.
    n = 20_000
    rects = spark.range(n).selectExpr("id", "-id - 0.5D AS x1", "-id - 0.5D AS y1", "id + 0.5D AS x2", "id + 0.5D AS y2")
    points = spark.range(n).selectExpr("CAST(id AS DOUBLE) AS x", "CAST(-id AS DOUBLE) AS y")
    got = range_counts(rects, points, ["id"])
    assert got.where("points <> id + 1").count() == 0 and got.count() == n
    assert range_pair_count(rects, points).first()["pairs"] == n * (n + 1) // 2


@pytest.mark.parametrize("part_rows", [7, 250_000])
def test_parts_of_a_crowded_key_meet_once(spark, part_rows):
    left = spark.range(40).selectExpr("id % 2 AS k", "id AS a")
    right = spark.range(30).selectExpr("id % 2 AS k", "id AS b")

    def pairs(a, b):
        return pa.record_batch({"n": [len(a) * len(b)], "size": [max(len(a), len(b))]})

    rows = meet(left, right, ["k"], pairs, "n long, size long", part_rows=part_rows).collect()
    assert sum(r.n for r in rows) == 2 * 20 * 15
    assert (len(rows) > 2) == (part_rows == 7)


@pytest.mark.parametrize("d", [0.0, 0.001, 0.03, 0.25, 5.0])
def test_weights_within_a_distance_match_all_pairs(d):
    rng = np.random.default_rng(3)
    left, right = (np.vstack([rng.normal(0, 0.2, (2, n)).round(3), rng.integers(1, 4, n)]) for n in (900, 1100))
    near = np.sqrt((left[0][:, None] - right[0]) ** 2 + (left[1][:, None] - right[1]) ** 2) <= d
    assert pairs_within(left, right, d) == int((near * left[2][:, None] * right[2]).sum())
