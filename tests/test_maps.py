"""Through traffic, adaptive squares and merged summaries against plain Python."""

import os
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from spacetile.operators.heatmap import adaptive_squares
from spacetile.operators.lines import line_crossings
from spacetile.operators.summaries import merged_quantiles, summarize
from spacetile.plans import journeys, maps


def meets_exactly(line, rect):
    """Clip the line to the rectangle in exact fractions."""
    ax, ay, bx, by = map(Fraction, line)
    x1, y1, x2, y2 = map(Fraction, rect)
    if not (x1 <= x2 and y1 <= y2 or x2 <= x1 and y2 <= y1):
        return False
    first, last = Fraction(0), Fraction(1)
    for a, b, lo, hi in ((ax, bx, min(x1, x2), max(x1, x2)), (ay, by, min(y1, y2), max(y1, y2))):
        if a == b:
            if not lo <= a <= hi:
                return False
            continue
        near, far = sorted([(lo - a) / (b - a), (hi - a) / (b - a)])
        first, last = max(first, near), min(last, far)
    return first <= last


def test_lines_meet_rectangles(spark):
    rng = np.random.default_rng(3)
    # Multiples of an eighth: many lines touch corners and run along edges, without rounding.
    lines = [tuple(float(v) for v in row) for row in rng.integers(-40, 40, (300, 4)) / 8]
    lines += [(0.0, 0.0, 0.0, 0.0), (-900.0, -900.0, 900.0, 900.0), (0.0, -1e6, 0.0, 1e6), (1.0, 5.0, 1.0, -5.0)]
    rects = [tuple(float(v) for v in row) for row in rng.integers(-30, 30, (60, 4)) / 8] + [(0.5, 0.5, 0.5, 0.5), (-3.0, -3.0, 3.0, 3.0)]
    frame = spark.createDataFrame([(i, *line) for i, line in enumerate(lines)] + [(999, None, 1.0, 1.0, 1.0), (998, float("inf"), 1.0, 1.0, 1.0)],
                                  "line int, ax double, ay double, bx double, by double")
    boxes = spark.createDataFrame([(i, *rect) for i, rect in enumerate(rects)] + [(99, None, 0.0, 1.0, 1.0)],
                                  "rect int, x1 double, y1 double, x2 double, y2 double")
    got = line_crossings(frame, boxes)
    assert got.columns == frame.columns + boxes.columns
    assert sorted((r.line, r.rect) for r in got.collect()) == [
        (i, j) for i, line in enumerate(lines) for j, rect in enumerate(rects) if meets_exactly(line, rect)]
    assert line_crossings(frame, boxes.limit(0)).collect() == []


def test_squares_cover_every_point_once(spark):
    rng = np.random.default_rng(4)
    points = [tuple(map(float, p)) for p in np.concatenate([rng.normal(10, 0.01, (500, 2)), rng.uniform(-256, 256, (300, 2))])]
    points += [(-73.78135, 40.64512)] * 150 + [(-256.0, -256.0), (256.0, 0.0), (0.0, -300.0), (None, 0.0), (0.0, 0.0)]
    squares = adaptive_squares(spark.createDataFrame(points, "x double, y double"), most=20).collect()
    held = [sum(p[0] is not None and s.x <= p[0] < s.x + s.side and s.y <= p[1] < s.y + s.side for p in points) for s in squares]
    assert [s.points for s in squares] == held
    assert sum(held) == len(points) - 3
    assert all(s.points <= 20 or s.level == 20 for s in squares)
    assert sorted(s.points for s in squares)[-1] == 150
    for s in squares:  # the square above each held too many
        side = 2 * s.side
        x, y = -256 + (s.x + 256) // side * side, -256 + (s.y + 256) // side * side
        assert sum(p[0] is not None and x <= p[0] < x + side and y <= p[1] < y + side for p in points) > 20


def fits(values, found, share, error=0.01):
    values = np.asarray(values)
    return (values < found).mean() <= share + error and (values <= found).mean() >= share - error


def test_merged_summaries_keep_their_error(spark):
    rng = np.random.default_rng(5)
    groups = {0: rng.exponential(100, 5000), 1: rng.normal(0, 1, 300), 2: np.array([7.0]), 3: np.repeat([1.0, 2.0], [900, 100])}
    rows = [(k, float(v)) for k, own in groups.items() for v in own] + [(1, None), (4, None)]
    stored = summarize(spark.createDataFrame(rows, "k int, v double"), ["k"], "v")
    shares = {"low": 0.01, "half": 0.5, "high": 0.95}
    for row in merged_quantiles(stored, ["k"], shares).collect():
        assert row.n == len(groups[row.k]) and all(fits(groups[row.k], row[name], q) for name, q in shares.items())
    every = merged_quantiles(stored.where("k < 4").drop("k").selectExpr("1 AS one", "*"), ["one"], shares).first()
    assert every.n == 6301 and all(fits(np.concatenate([*groups.values()]), every[name], q) for name, q in shares.items())


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_trip_durations(spark, data_root, name):
    folder = os.path.join(data_root, name)
    own = defaultdict(list)
    for r in journeys.run_clean_trips(spark, folder).select("pickup_ts", "dropoff_ts").collect():
        day = np.datetime64(r.pickup_ts.date())
        week = day - (day.astype("datetime64[D]").astype(int) + 3) % 7
        for key in (("day", day), ("week", week), ("month", day.astype("datetime64[M]").astype("datetime64[D]"))):
            own[key].append((r.dropoff_ts - r.pickup_ts).total_seconds())
    got = maps.run_trip_duration_quantiles(spark, folder).collect()
    assert {(r.period, np.datetime64(r.period_start)): r.trips for r in got} == {k: len(v) for k, v in own.items()}
    for r in got:
        values = own[r.period, np.datetime64(r.period_start)]
        assert r.p50 <= r.p90 <= r.p99
        assert all(fits(values, r[c], q) for c, q in maps.QUANTILES.items())
