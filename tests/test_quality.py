"""The trip defect summary on rows the test builds."""

from spacetile.operators.hotcells import assign_cells
from spacetile.operators.quality import defect_summary
from spacetile.sources.loaders import load_trips


def test_every_reason_is_reported_and_rows_add_up(spark):
    # made-up trip text for the test: good, broken point, broken time, far away
    rows = [
        ("2009-01-15 13:05:00", "(-73.985000,40.755000)"),
        ("2009-01-15 13:05:00", "(-73.985000,40.755000)"),
        ("2009-01-15 13:05:00", "(abc,40.7)"),
        ("2009-02-30 10:00:00", None),
        ("2009-02-30 10:00:00", "(-73.985000,40.755000)"),
        ("2009-01-15 13:05:00", "(0.000000,0.000000)"),
    ]
    raw = spark.createDataFrame(rows, "pickup_datetime string, pickup_point string")
    got = {r.reason: r.rows for r in defect_summary(assign_cells(load_trips(raw))).collect()}
    assert got == {"bad_point": 2, "bad_time": 1, "outside_cube": 1, "ok": 2}
    only_good = spark.createDataFrame(rows[:2], "pickup_datetime string, pickup_point string")
    got = {r.reason: r.rows for r in defect_summary(assign_cells(load_trips(only_good))).collect()}
    assert got == {"bad_point": 0, "bad_time": 0, "outside_cube": 0, "ok": 2}
