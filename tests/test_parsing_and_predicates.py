"""Edge cases of text parsing, containment, distance and cell assignment."""

import pytest
from pyspark.sql import functions as F

from spacetile.functions.cells import cell_index, time_step
from spacetile.functions.parsing import parse_literal_fields, with_pickup_time, with_point, with_rectangle, with_trip_point
from spacetile.functions.predicates import contains, within_distance

CONTAINMENT = [
    ("0,0,2,2", "1,1", True),
    ("0,0,2,2", "2,1", True),
    ("0,0,2,2", "0,0", True),
    ("0,0,2,2", "2.000001,1", False),
    ("2,2,0,0", "1,1", True),
    ("2,0,0,2", "1,1", False),
    ("0,2,2,0", "1,1", False),
    ("2,1,0,1", "1,1", True),
    ("1,1,1,1", "1,1", True),
    ("0,0,2,2", "1,1,9", True),
    ("0,0,2,2", None, False),
    ("0,0,2,2", "", False),
    ("0,0,2,2", "NaN,1", False),
    ("0,0,2,2", "abc,1", False),
    ("0,0,2,2", " 1 , 1 ", True),
    ("0,0,2,2", "(1,1)", False),
    ("0,0,2,2", "1;1", False),
    ("0, 0 ,2,2", "1e0,1", True),
    ("0,0,2", "1,1", False),
    ("0,0,2,1e999", "1,1", False),
]


def test_containment_vectors(spark):
    df = spark.createDataFrame(CONTAINMENT, "r string, p string, want boolean")
    df = with_point(with_rectangle(df, "r"), "p")
    got = df.select("want", contains("x1", "y1", "x2", "y2", "x", "y").alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


DISTANCE = [
    ("0,0", "3,4", 5.0, True),
    ("0,0", "3,4", 4.999999, False),
    ("1,1", "1,1", 0.0, True),
    ("1,1", "1,1", -1.0, False),
    ("0.3,0", "0.4,0", 0.1, False),
    ("0,0", "0.65,0.79", 1.0230347012687302, True),
    (None, "0,0", 1.0, False),
    ("", "0,0", 1.0, False),
]


def test_distance_vectors(spark):
    df = spark.createDataFrame(DISTANCE, "a string, b string, d double, want boolean")
    df = with_point(with_point(df, "a", "ax", "ay"), "b", "bx", "by")
    got = df.select("want", within_distance("ax", "ay", "bx", "by", F.col("d")).alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_cell_index_uses_double_floor(spark):
    vals = [(-73.985, -7399), (-74.04, -7405), (-74.5, -7450), (-73.695, -7370), (40.73, 4072), (40.51, 4050), (40.905, 4090)]
    df = spark.createDataFrame(vals, "v double, want int")
    got = df.select("want", cell_index("v").alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_pickup_time_rules(spark):
    rows = [
        ("2009-01-15 13:05:00", 15, 15),
        ("2009-02-01 00:00:00", 1, 32),
        ("2009-02-30 10:00:00", None, None),
        ("  2009-01-15 13:05:00  ", 15, 15),
        ("2009-01-15 13:05:00.000", 15, 15),
        ("2009-01-15T13:05:00", None, None),
        ("01/15/2009 13:05:00", None, None),
        ("2008-12-31 23:59:59", 31, 366),
        (None, None, None),
    ]
    df = with_pickup_time(spark.createDataFrame(rows, "s string, dom int, doy int"), "s")
    got = df.select("dom", "doy", time_step("pickup_ts").alias("a"), time_step("pickup_ts", "day_of_year").alias("b"))
    for r in got.collect():
        assert (r["a"], r["b"]) == (r["dom"], r["doy"])


def test_trip_point_strips_parentheses(spark):
    rows = [("(-73.985000,40.755000)", -73.985, 40.755), ("(x,40.7)", None, None), ("(-73.9,40.7,0)", -73.9, 40.7),
            ("(NaN,NaN)", None, None), ("( -73.9 , 40.7 )", -73.9, 40.7), ("-73.9,40.7", -73.9, 40.7)]
    df = with_trip_point(spark.createDataFrame(rows, "s string, wx double, wy double"), "s")
    for r in df.collect():
        assert (r["x"], r["y"]) == (r["wx"], r["wy"])


@pytest.mark.parametrize(
    "text, n, want",
    [("1,2", 2, (1.0, 2.0)), (" 1 ,2,3", 2, (1.0, 2.0)), ("1", 2, None), ("a,2", 2, None), ("1,inf", 2, None)],
)
def test_literal_parameters(text, n, want):
    assert parse_literal_fields(text, n) == want
