"""Approximate answers against exact ones, and the shape of the physical plans."""

import os

import pytest

from spacetile.operators.hotcells import clip_to_cube
from spacetile.plans import landmarks, sql_jobs, trips


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_pair_estimate_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    exact = trips.run_trip_pair_count(spark, d).first()["pairs"]
    est = trips.run_trip_pair_count_estimate(spark, d).first()["pairs_estimate"]
    assert abs(est - exact) <= 0.05 * exact


def test_occupied_cells_estimate_within_five_percent(spark, sf01):
    cells = clip_to_cube(trips.trip_cells(spark, sf01))
    exact = {r.cell_z: r.n for r in cells.select("cell_z", "cell_x", "cell_y").distinct().groupBy("cell_z").count()
             .withColumnRenamed("count", "n").collect()}
    est = {r.cell_z: r.cells_estimate for r in trips.run_occupied_cells_estimate(spark, sf01).collect()}
    assert set(est) == set(exact)
    for z, n in exact.items():
        assert abs(est[z] - n) <= 0.05 * n


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [landmarks.run_range_join, landmarks.run_distance_self_join, landmarks.run_distance_join_count,
      trips.run_hot_cell_analysis_scored,
     trips.run_trip_pair_count, landmarks.run_neighbour_counts, sql_jobs.run_spatial_sql],
)
def test_plans_stay_in_the_jvm_without_pair_loops(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_trip_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(trips.run_trip_range_query(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("fare_amount" not in line and "vendor_id" not in line for line in scan)


def test_query_bounds_reach_the_scan_of_a_typed_table(spark, sf001, scratch):
    from spacetile.operators.queries import distance_query, range_query

    out = os.path.join(scratch, "typed_points")
    landmarks.save_points(spark, sf001, out)
    typed = spark.read.parquet(out)
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        for df in (range_query(typed, "-95.0,37.0,-94.5,37.5"), distance_query(typed, -94.88, 37.22, 0.05)):
            pushed = [line.split("PushedFilters:")[1] for line in _plan(df).splitlines() if "PushedFilters" in line]
            assert pushed
            for bound in ("GreaterThanOrEqual(x,", "LessThanOrEqual(x,", "GreaterThanOrEqual(y,", "LessThanOrEqual(y,"):
                assert bound in pushed[0]
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
