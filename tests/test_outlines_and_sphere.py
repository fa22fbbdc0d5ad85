"""Outlines, distances on the sphere and exact text files against plain Python."""

import math
import os
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from spacetile.operators import outlines
from spacetile.operators.outlines import convex_outlines, outline_area, points_in_outlines
from spacetile.operators.sphere import targets_within
from spacetile.plans import landmarks
from spacetile.sources.escaped import read_point_files, read_rectangle_files, write_escaped_text


def exact(p):
    return tuple(Fraction(repr(float(v))) for v in p)


def side(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def check_outline(corners, points):
    """The corners are points, turn left all the way round, and leave no point outside."""
    corners, points = [exact(p) for p in corners], {exact(p) for p in points}
    assert set(corners) <= points and corners[0] == min(points)
    if len(corners) == 2:
        assert corners == [min(points), max(points)] and all(side(*corners, p) == 0 for p in points)
    elif len(corners) == 1:
        assert points == set(corners)
    else:
        for a, b, c in zip(corners, corners[1:] + corners, corners[2:] + corners):
            assert side(a, b, c) > 0
        assert all(side(a, b, p) >= 0 for a, b in zip(corners, corners[1:] + corners) for p in points)


def test_outlines(spark, monkeypatch):
    monkeypatch.setattr(outlines, "GATHERED", 20)
    rng = np.random.default_rng(1)
    groups = {i: [tuple(round(float(v), 6) for v in p) for p in rng.normal(-94 + i, 0.01, (int(rng.integers(1, 400)), 2))] for i in range(8)}
    groups[20] = [(-94.1 + i / 1000, 37.3 + i / 1000) for i in range(50)]
    groups[20] = [(round(x, 6), round(y, 6)) for x, y in groups[20]]
    groups[21] = [(1.5, 2.5)] * 9
    groups[22] = [(round(0.1 * i, 1), round(0.1 * j, 1)) for i in range(9) for j in range(9)]
    rows = [(g, *p) for g, own in groups.items() for p in own]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "group long, x double, y double").repartition(7)
    found = convex_outlines(frame).withColumn("area", outline_area("outline"))
    got = {r.group: r for r in found.collect()}
    assert set(got) == set(groups)
    for group, own in groups.items():
        check_outline(got[group].outline, own)
    assert (len(got[20].outline), len(got[21].outline), len(got[22].outline)) == (2, 1, 4)
    assert got[20].area == got[21].area == 0 and math.isclose(got[22].area, 0.64)
    inside = {r.group: r.points for r in points_in_outlines(found.drop("area"), frame).collect()}
    for group, row in got.items():
        corners = [exact(p) for p in row.outline]
        box = [(min(c[k] for c in corners), max(c[k] for c in corners)) for k in (0, 1)]
        points = [exact(p[1:]) for p in rows]
        assert inside[group] == sum(all(lo <= v <= hi for v, (lo, hi) in zip(p, box)) and all(
            side(a, b, p) >= 0 for a, b in zip(corners, corners[1:] + corners[:1])) for p in points)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_town_outlines(spark, data_root, name):
    folder = os.path.join(data_root, name)
    at = {r.point_id: (r.x, r.y) for r in landmarks.run_load_points(spark, folder).collect()}
    members = defaultdict(list)
    for r in landmarks.run_landmark_clusters(spark, folder).collect():
        if r.cluster_id is not None:
            members[r.cluster_id].append(at[r.point_id])
    got = landmarks.run_town_outlines(spark, folder).collect()
    assert {r.cluster_id: r.members for r in got} == {c: len(own) for c, own in members.items()}
    for r in got:
        check_outline(r.outline, members[r.cluster_id])
        assert r.points_inside >= r.members and (r.area > 0) == (len(r.outline) > 2)


def test_neighbours_on_the_sphere(spark):
    rng = np.random.default_rng(9)
    cap = [(float(lon), float(lat)) for lon, lat in zip(rng.uniform(-180, 180, 120), rng.choice([-1, 1], 120) * (90 - rng.exponential(0.01, 120)))]
    line = [(float(s * (180 - abs(e))), float(lat)) for s, e, lat in zip(rng.choice([-1, 1], 120), rng.normal(0, 0.01, 120), rng.normal(60, 0.01, 120))]
    town = [tuple(map(float, p)) for p in rng.normal((-94, 37), 0.01, (150, 2))]
    places = cap + line + town + [(180.0, 10.0), (0.0, 90.0), (77.0, -90.0), (181.0, 0.0), (0.0, 91.0), (None, 0.0)]
    targets = [(x + float(e), y) if abs(x + e) <= 180 else (x, y) for (x, y), e in zip(cap + line + town, rng.normal(0, 0.003, 390))]
    targets += [(-180.0, 10.0), (-180.0, 10.0), (123.0, 90.0), (0.0, -90.0)]

    def metres(a, b):
        unit = [(math.cos(math.radians(y)) * math.cos(math.radians(x)), math.cos(math.radians(y)) * math.sin(math.radians(x)), math.sin(math.radians(y))) for x, y in (a, b)]
        return 2 * 6_371_000 * math.asin(min(1, math.dist(*unit) / 2))

    want = {}
    for p in places[:-3]:
        near = [m for t in targets if (m := metres(p, t)) <= 500]
        if near:
            want[p] = (len(near), min(near))
    frames = [spark.createDataFrame(rows, "x double, y double") for rows in (places, targets)]
    got = {(r.x, r.y): (r.targets, r.nearest) for r in targets_within(*frames, 500.0).collect()}
    assert {p: n for p, (n, _) in got.items()} == {p: n for p, (n, _) in want.items()}
    assert all(abs(got[p][1] - m) < 1e-3 for p, (_, m) in want.items())


def test_text_files_keep_everything(spark, scratch):
    # Made-up labels with everything that separates, quotes or escapes.
    odd = ["", None, " a ", "a\tb", 'say "x"', "\\", "\\\\", "\\n", "\\N", "\\\\n", "line\nbreak\r\n", "日本\u2028 é", "'", "\t", "\\t\t\\"]
    rows = [("1.5,2", i, text, text) for i, text in enumerate(odd)] + [(" 1 , 2,3", 90, "a", "b"), (None, 91, "a", "b"), ("\tabc", 92, "a", "b"), ("", 93, "a", "b")]
    write_escaped_text(spark.createDataFrame(rows, "location string, id long, label string, note string"), f"{scratch}/points")
    got = read_point_files(spark, f"{scratch}/points", ["id", "label"]).collect()
    assert {int(r.id): (r.location, r.label, r.further) for r in got} == {i: (loc, label, [note]) for loc, i, label, note in rows}
    assert {int(r.id): (r.x, r.y) for r in got if int(r.id) >= 90} == {90: (1, 2), 91: (None, None), 92: (None, None), 93: (None, None)}
    with pytest.raises(Exception, match="unusable location"):
        read_point_files(spark, f"{scratch}/points", strict=True).collect()
    write_escaped_text(spark.createDataFrame([("1,2,3,4", "a\tb"), ("1,2,3", None)], "r string, note string"), f"{scratch}/rects")
    read = read_rectangle_files(spark, f"{scratch}/rects", ["note"]).collect()
    assert {(r.rectangle, r.x1, r.y2, r.note, tuple(r.further)) for r in read} == {("1,2,3,4", 1, 4, "a\tb", ()), ("1,2,3", None, None, None, ())}
    with pytest.raises(Exception, match="unusable rectangle"):
        read_rectangle_files(spark, f"{scratch}/rects", strict=True).collect()
