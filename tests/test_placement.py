"""Trips stored by place: same rows, even files, and few of them opened."""

import os
from collections import Counter

import numpy as np
import pytest

from spacetile.operators.placement import read_in_window
from spacetile.operators.queries import range_query
from spacetile.plans import maps, trips


def files_met(points, numbers, reach=0.005):
    """How many files' extents the window around each point meets, on average."""
    bounds = np.array([[*points[numbers == f].min(axis=0), *points[numbers == f].max(axis=0)] for f in np.unique(numbers)])
    total = 0
    for x1, y1, x2, y2 in bounds:
        x, y = points.T
        total += ((x + reach >= x1) & (x - reach <= x2) & (y + reach >= y1) & (y - reach <= y2)).sum()
    return total / len(points)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_stored_trips(spark, data_root, scratch, name):
    folder = os.path.join(data_root, name)
    maps.save_trips_by_place(spark, folder, f"{scratch}/trips")
    stored = spark.read.parquet(f"{scratch}/trips/rows")
    typed = trips.run_load_trips(spark, folder)
    assert stored.columns == [*typed.columns, "file"]
    rows = stored.collect()
    assert Counter(tuple(r)[:-1] for r in rows) == Counter(map(tuple, typed.collect()))
    sizes = Counter(r.file for r in rows)
    assert set(sizes) <= set(range(64)) and max(sizes.values()) <= 2 * -(-len(rows) // 64)
    assert sum(f.endswith(".parquet") for _, _, names in os.walk(f"{scratch}/trips/rows") for f in names) == len(sizes)
    usable = [r for r in rows if r.x is not None]
    points, numbers = np.array([(r.x, r.y) for r in usable]), np.array([r.file for r in usable])
    order = np.lexsort(points.T[::-1])
    strips = np.empty(len(points), int)
    strips[order] = np.arange(len(points)) * 64 // len(points)
    assert files_met(points, numbers) <= 0.9 * files_met(points, strips)
    window = "-73.99,40.74,-73.98,40.75"
    assert read_in_window(spark, f"{scratch}/trips", "500,500,501,501").count() == 0
    found = read_in_window(spark, f"{scratch}/trips", window)
    assert 0 < len(found.inputFiles()) < 16
    assert Counter(map(tuple, found.drop("file").collect())) == Counter(map(tuple, range_query(typed, window).collect()))
