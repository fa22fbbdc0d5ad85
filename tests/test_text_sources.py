"""Headerless text inputs: tab-separated points and rectangles, ';'-separated trips."""

import os

import pytest

from spacetile.operators.queries import query_counts, range_query
from spacetile.sources.loaders import (
    load_points, load_rectangles, load_trips, read_points_text, read_rectangles_text, read_trips_text,
)


def _write(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_point_and_rectangle_text(spark, scratch):
    points, rectangles = os.path.join(scratch, "pts"), os.path.join(scratch, "rects")
    _write(points, [" -12.5 , 4e1\tharbour\tnorth", "1,2,9", "abc,1\tnowhere", "(1,2)"])
    _write(rectangles, ["7,8.25,-3,2\tA1", "0,0,1"])
    rows = read_points_text(spark, points, ["name"]).collect()
    assert [(r.x, r.y, r.name) for r in rows] == [
        (-12.5, 40.0, "harbour"), (1.0, 2.0, None), (None, None, "nowhere"), (None, None, None)]
    rows = read_rectangles_text(spark, rectangles, ["code"]).collect()
    assert rows[0] == ("7,8.25,-3,2", "A1", 7.0, 8.25, -3.0, 2.0)
    assert rows[1].x1 is None


def test_strict_loaders_fail_on_unusable_text(spark):
    good = spark.createDataFrame([("1,2",), (None,)], "location string")
    assert [(r.x, r.y) for r in load_points(good, strict=True).collect()] == [(1.0, 2.0), (None, None)]
    bad = spark.createDataFrame([("1;2",)], "location string")
    with pytest.raises(Exception, match="unusable location: 1;2"):
        load_points(bad, strict=True).collect()
    with pytest.raises(Exception, match="unusable boundary: 1,2,3"):
        load_rectangles(spark.createDataFrame([("1,2,3",)], "boundary string"), strict=True).collect()
    trips = spark.createDataFrame([("yesterday", "(1,2)")], "pickup_datetime string, pickup_point string")
    with pytest.raises(Exception, match="unusable pickup_datetime: yesterday"):
        load_trips(trips, strict=True).collect()


def test_trip_text_round_trip(spark, scratch):
    # invented rows of the trip text layout, for the test
    lines = [
        "V;2009-01-15 13:05:00;2009-01-15 13:20:00;1;2.5;(-73.985000,40.755000)",
        "V;2009-02-30 10:00:00;x;1;2.5;(-73.985000,40.755000)",
        "V;2009-01-15 13:05:00;x;1;2.5",
    ]
    _write(os.path.join(scratch, "trips"), lines)
    rows = read_trips_text(spark, os.path.join(scratch, "trips")).collect()
    assert (rows[0].x, rows[0].y, rows[0].pickup_ts.day) == (-73.985, 40.755, 15)
    assert rows[1].pickup_ts is None and rows[1].x == -73.985
    assert rows[2].x is None and rows[2].pickup_ts is not None


def test_query_counts(spark):
    pts = spark.createDataFrame([(0.5, 0.5), (2.0, 2.0), (None, None)], "x double, y double")
    got = {r.query: r["count"] for r in query_counts(
        {"inside": range_query(pts, "0,0,1,1"), "all": pts}).collect()}
    assert got == {"inside": 1, "all": 3}
