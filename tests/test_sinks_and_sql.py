"""Output files, the SQL functions, and the request batch runner."""

import glob
import math
import os
import re

import numpy as np
import pandas as pd
import pytest
from spacetile.plans import landmarks, sql_jobs, trips
from spacetile.sources.sinks import write_counts, write_zone_counts


def _lines(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    assert len(parts) == 1
    with open(parts[0]) as f:
        return f.read().splitlines()


def test_zone_file_is_quoted_and_ordered(spark, scratch):
    df = spark.createDataFrame(
        [("9,9,12,12", 1), ("0,0,2,2", 2), ("10,10,11,11", 1), ("1,1,3,3", 2)], "rectangle string, count long")
    out = os.path.join(scratch, "zones")
    write_zone_counts(df, out)
    write_zone_counts(df, out)  # a rerun replaces the folder
    assert _lines(out) == ['"0,0,2,2",2', '"1,1,3,3",2', '"10,10,11,11",1', '"9,9,12,12",1']


def test_hot_zone_example(spark):
    zones_df = spark.createDataFrame(
        [(1, "0,0,2,2"), (2, "0,0,2,2"), (3, "1,1,3,3"), (4, "10,10,11,11"), (5, "9,9,12,12"), (6, "5,5,6,6")],
        "zone_id long, rectangle string")
    from spacetile.operators.zones import hot_zones
    from spacetile.sources.loaders import load_rectangles

    pts = spark.createDataFrame([(1.0, 1.0), (3.0, 3.0), (10.0, 10.0)], "x double, y double")
    got = hot_zones(load_rectangles(zones_df, "rectangle"), pts).orderBy("rectangle").collect()
    assert [(r.rectangle, r["count"]) for r in got] == [("0,0,2,2", 2), ("1,1,3,3", 2), ("10,10,11,11", 1), ("9,9,12,12", 1)]


def test_count_file_has_two_rows(spark, scratch):
    out = os.path.join(scratch, "count0")
    write_counts(spark, out, "rangequery", 4)
    assert _lines(out) == ["rangequery", "4"]


def test_hot_cell_files(spark, sf001, scratch):
    top = trips.run_hot_cell_analysis_scored(spark, sf001).orderBy("rank").collect()
    plain, scored = os.path.join(scratch, "cells"), os.path.join(scratch, "cells_scored")
    trips.save_hot_cells(spark, sf001, plain)
    trips.save_hot_cells(spark, sf001, scored, scored=True)
    assert _lines(plain) == [f"{r.cell_x},{r.cell_y},{r.cell_z}" for r in top]
    rows = [line.split(",") for line in _lines(scored)]
    assert [tuple(map(int, r[:3])) for r in rows] == [(r.cell_x, r.cell_y, r.cell_z) for r in top]
    assert [float(r[3]) for r in rows] == pytest.approx([r.g_score for r in top])


def test_typed_tables_round_trip(spark, sf001, scratch):
    out = os.path.join(scratch, "points")
    landmarks.save_points(spark, sf001, out)
    back = spark.read.parquet(out)
    assert sorted(back.collect()) == sorted(landmarks.run_load_points(spark, sf001).collect())
    assert back.schema == landmarks.run_load_points(spark, sf001).schema


def test_sql_counts_of_a_dense_place(spark, scratch):
    # Every point is within the distance of all others and inside every area: 9 million pairs of each kind.
    n = 3000
    spark.range(n).selectExpr("id AS point_id", "'a' AS layer", "concat('1.00', id, ',2') AS location").write.parquet(f"{scratch}/landmarks.parquet")
    spark.range(n).selectExpr("id AS area_id", "concat('0,0,3,', 3 + id) AS boundary").write.parquet(f"{scratch}/zip_areas.parquet")
    found = sql_jobs.run_spatial_sql(spark, scratch)
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    got = {r.query_name: r["count"] for r in found.collect()}
    assert got == {"range": 0, "range_join": n * n, "distance": 0, "distance_join": n * n}


def test_spatial_sql_counts_equal_jobs(spark, sf001):
    got = {r.query_name: r["count"] for r in sql_jobs.run_spatial_sql(spark, sf001).collect()}
    assert got["range"] == landmarks.run_range_query(spark, sf001).count()
    assert got["distance"] == landmarks.run_distance_query(spark, sf001).count()
    assert got["range_join"] == landmarks.run_range_join_count(spark, sf001).first()["pairs"]
    assert got["distance_join"] == landmarks.run_distance_join_count(spark, sf001).first()["pairs"]


_NUM = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")


def _num(s):
    if s is None or not _NUM.fullmatch(s.strip()):
        return None
    v = float(s.strip())
    return v if math.isfinite(v) else None


def _fields(t, n):
    if t is None:
        return None
    p = t.split(",")
    v = [_num(x) for x in p[:n]] if len(p) >= n else [None]
    return None if any(a is None for a in v) else v


def _brute_batch(folder):
    req = pd.read_parquet(f"{folder}/query_requests.parquet")
    lm = pd.read_parquet(f"{folder}/landmarks.parquet")
    za = pd.read_parquet(f"{folder}/zip_areas.parquet")
    pts = [_fields(s, 2) for s in lm.location]
    lm["x"] = [p[0] if p else np.nan for p in pts]
    lm["y"] = [p[1] if p else np.nan for p in pts]
    rects = [r for r in (_fields(s, 4) for s in za.boundary) if r]

    def inside(r, x, y):
        x1, y1, x2, y2 = r
        return ((x1 <= x) & (x <= x2) & (y1 <= y) & (y <= y2)) | ((x2 <= x) & (x <= x1) & (y2 <= y) & (y <= y1))

    arity = {"rangequery": 2, "rangejoinquery": 2, "distancequery": 3, "distancejoinquery": 3}
    layers = set(lm.layer)
    out = {}
    for row in req.itertuples():
        w, name, res = row.params.strip().split(), row.query_name.lower(), None
        if name in arity and len(w) == arity[name] and w[0] in layers:
            a = lm[lm.layer == w[0]]
            if name == "rangequery" and _fields(w[1], 4):
                res = int(inside(_fields(w[1], 4), a.x.values, a.y.values).sum())
            elif name == "rangejoinquery" and w[1] == "zip_areas":
                res = int(sum(inside(r, a.x.values, a.y.values).sum() for r in rects))
            elif name == "distancequery" and _fields(w[1], 2) and _num(w[2]) is not None:
                c, d = _fields(w[1], 2), _num(w[2])
                res = int((np.sqrt((a.x.values - c[0]) ** 2 + (a.y.values - c[1]) ** 2) <= d).sum())
            elif name == "distancejoinquery" and w[1] in layers and _num(w[2]) is not None:
                b, d = lm[lm.layer == w[1]], _num(w[2])
                dx = a.x.values[:, None] - b.x.values[None, :]
                dy = a.y.values[:, None] - b.y.values[None, :]
                res = int((np.sqrt(dx * dx + dy * dy) <= d).sum())
        out[row.request_id] = res
    return out
