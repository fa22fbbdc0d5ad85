"""Jobs over the landmark point table and the postal-area rectangles.

Each ``run_*`` function takes a session and the folder holding the raw tables
and returns a lazy DataFrame; nothing is collected.  The ``*_SQL`` constants
state the same results in DuckDB SQL, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.operators.joins import distance_join, distance_pair_count, range_counts, range_join, range_pair_count, weighted_positions
from spacetile.operators.clusters import density_clusters
from spacetile.operators.grid import salted_join
from spacetile.operators.nearest import nearest
from spacetile.operators.outlines import convex_outlines, outline_area, points_in_outlines
from spacetile.operators.queries import distance_query, range_query
from spacetile.operators.sphere import on_globe, targets_within
from spacetile.plans import duckdb_text as q
from spacetile.sources.loaders import load_points, load_rectangles
from spacetile.sources.shared import stage_table
from spacetile.sources.sinks import write_table
from spacetile.sources.tables import LANDMARKS, ZIP_AREAS, read_table

# Default query parameters: a window and a centre in south-east Kansas, and
# the distances of the join jobs, in degrees.
WINDOW = "-95.0,37.0,-94.5,37.5"
CENTRE = (-94.88, 37.22)
CENTRE_DISTANCE = 0.05
LAYER_JOIN_DISTANCE = 0.001
SELF_JOIN_DISTANCE = 0.0001
PAIR_COUNT_DISTANCE = 0.01
NEIGHBOUR_DISTANCE = 0.001
# A landmark is in the dense part of a town when this many lie within the distance.
TOWN_DISTANCE = 0.005
TOWN_POINTS = 10
WALKING_METRES = 500.0


def landmark_points(spark: SparkSession, data_dir: str, layer: str | None = None) -> DataFrame:
    """``point_id, layer, location, x, y`` for every landmark row (of one layer, if given).

    The layer filter is applied to the raw rows, so it reaches the Parquet scan
    and only that layer's text is parsed.
    """
    raw = read_table(spark, data_dir, LANDMARKS, spread=True).select("point_id", "layer", "location")
    if layer is not None:
        raw = raw.where(F.col("layer") == layer)
    return load_points(raw, "location")


def area_rectangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``area_id, boundary, x1, y1, x2, y2`` for every postal-area row."""
    raw = read_table(spark, data_dir, ZIP_AREAS).select("area_id", "boundary")
    return load_rectangles(raw, "boundary")


def run_load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return landmark_points(spark, data_dir)


LOAD_POINTS_SQL = f"WITH {q.landmark_points_cte()} SELECT point_id, layer, location, x, y FROM lm"


def run_load_rectangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_rectangles(spark, data_dir)


LOAD_RECTANGLES_SQL = f"WITH {q.zip_area_cte()} SELECT area_id, boundary, x1, y1, x2, y2 FROM za"


def run_range_query(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    return range_query(landmark_points(spark, data_dir), window)


POINTS_IN_WINDOW_SQL = f"""
WITH {q.landmark_points_cte()},
w AS (SELECT -95.0e0 AS x1, 37.0e0 AS y1, -94.5e0 AS x2, 37.5e0 AS y2)
SELECT lm.point_id, lm.layer, lm.location, lm.x, lm.y FROM lm, w WHERE {q.contains('w', 'lm')}
"""


def run_distance_query(
    spark: SparkSession, data_dir: str, centre: tuple[float, float] = CENTRE, d: float = CENTRE_DISTANCE
) -> DataFrame:
    return distance_query(landmark_points(spark, data_dir), centre[0], centre[1], d)


POINTS_NEAR_CENTRE_SQL = f"""
WITH {q.landmark_points_cte()}
SELECT point_id, layer, location, x, y FROM lm
WHERE {q.within('x', 'y', '-94.88e0', '37.22e0', '0.05e0')}
"""


def _points_for_join(spark: SparkSession, data_dir: str, id_name: str, x: str, y: str, layer: str | None = None):
    pts = landmark_points(spark, data_dir, layer)
    return pts.select(F.col("point_id").alias(id_name), F.col("x").alias(x), F.col("y").alias(y))


def run_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    rects = area_rectangles(spark, data_dir)
    pts = landmark_points(spark, data_dir).select("point_id", "location", "x", "y")
    pairs = range_join(rects, pts)
    return pairs.select("area_id", "boundary", "point_id", "location")


AREA_POINT_PAIRS_SQL = f"""
WITH {q.landmark_points_cte()}, {q.zip_area_cte()}
SELECT za.area_id, za.boundary, lm.point_id, lm.location FROM za JOIN lm ON {q.contains('za', 'lm')}
"""


def run_distance_join(
    spark: SparkSession,
    data_dir: str,
    left_layer: str = "transit_stop",
    right_layer: str = "school",
    d: float = LAYER_JOIN_DISTANCE,
) -> DataFrame:
    left = _points_for_join(spark, data_dir, "left_id", "lx", "ly", left_layer)
    right = _points_for_join(spark, data_dir, "right_id", "rx", "ry", right_layer)
    pairs = distance_join(left, right, d, left_cols=("lx", "ly"), right_cols=("rx", "ry"))
    return pairs.select("left_id", "right_id")


STOP_SCHOOL_PAIRS_SQL = f"""
WITH {q.landmark_points_cte()}
SELECT a.point_id AS left_id, b.point_id AS right_id
FROM lm a JOIN lm b ON a.layer = 'transit_stop' AND b.layer = 'school'
 AND {q.within('a.x', 'a.y', 'b.x', 'b.y', '0.001e0')}
"""


def run_distance_self_join(spark: SparkSession, data_dir: str, d: float = SELF_JOIN_DISTANCE) -> DataFrame:
    left = _points_for_join(spark, data_dir, "left_id", "lx", "ly")
    right = _points_for_join(spark, data_dir, "right_id", "rx", "ry")
    pairs = distance_join(left, right, d, left_cols=("lx", "ly"), right_cols=("rx", "ry"))
    return pairs.select("left_id", "right_id")


NEAR_POINT_PAIRS_SQL = f"""
WITH {q.landmark_points_cte()}
SELECT a.point_id AS left_id, b.point_id AS right_id
FROM lm a JOIN lm b ON {q.within('a.x', 'a.y', 'b.x', 'b.y', '0.0001e0')}
"""


def run_range_join_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return range_pair_count(area_rectangles(spark, data_dir), landmark_points(spark, data_dir))


AREA_POINT_PAIR_COUNT_SQL = f"""
WITH {q.landmark_points_cte()}, {q.zip_area_cte()}
SELECT CAST(count(*) AS BIGINT) AS pairs FROM za JOIN lm ON {q.contains('za', 'lm')}
"""


def run_distance_join_count(spark: SparkSession, data_dir: str, d: float = PAIR_COUNT_DISTANCE) -> DataFrame:
    return distance_pair_count(landmark_points(spark, data_dir), None, d)


NEAR_POINT_PAIR_COUNT_SQL = f"""
WITH {q.landmark_points_cte()}
SELECT CAST(count(*) AS BIGINT) AS pairs
FROM lm a JOIN lm b ON {q.within('a.x', 'a.y', 'b.x', 'b.y', '0.01e0')}
"""


def run_zip_area_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rects = area_rectangles(spark, data_dir)
    pts = landmark_points(spark, data_dir).select("x", "y")
    return range_counts(rects, pts, ["area_id", "boundary"])


POINTS_PER_AREA_SQL = f"""
WITH {q.landmark_points_cte()}, {q.zip_area_cte()}
SELECT za.area_id, za.boundary, CAST(count(*) AS BIGINT) AS points
FROM za JOIN lm ON {q.contains('za', 'lm')} GROUP BY za.area_id, za.boundary
"""


def run_neighbour_counts(spark: SparkSession, data_dir: str, d: float = NEIGHBOUR_DISTANCE) -> DataFrame:
    """Other landmark rows within ``d`` of each landmark row.

    Positions are collapsed first, so points stacked at one position cost one
    comparison per nearby position; each point then takes its position's
    total, less itself (point ids are unique).
    """
    pts = landmark_points(spark, data_dir).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    pos = weighted_positions(pts)
    left = pos.select(F.col("x").alias("lx"), F.col("y").alias("ly"))
    right = pos.select(F.col("x").alias("rx"), F.col("y").alias("ry"), F.col("w").alias("rw"))
    near = (
        distance_join(left, right, d, left_cols=("lx", "ly"), right_cols=("rx", "ry"), plain=True)
        .groupBy(F.col("lx").alias("x"), F.col("ly").alias("y"))
        .agg(F.sum("rw").alias("_within"))
    )
    # One position may hold a large share of all points; the salted join
    # spreads such a position's points over several tasks.
    joined = salted_join(pts.select("point_id", "x", "y"), near, ["x", "y"])
    return joined.select("point_id", (F.col("_within") - 1).cast("bigint").alias("neighbours"))


NEIGHBOURS_WITHIN_SQL = f"""
WITH {q.landmark_points_cte()}, p AS (SELECT * FROM lm WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT a.point_id, CAST(count(b.point_id) AS BIGINT) AS neighbours
FROM p a LEFT JOIN p b ON a.point_id <> b.point_id AND {q.within('a.x', 'a.y', 'b.x', 'b.y', '0.001e0')}
GROUP BY a.point_id
"""


def run_landmark_nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest transit stop of every landmark, and its distance in degrees."""
    marks = landmark_points(spark, data_dir, "landmark").select("point_id", "x", "y")
    stops = landmark_points(spark, data_dir, "transit_stop").select("x", "y", F.col("point_id").alias("target_id"))
    found = nearest(marks, stops).withColumnRenamed("target_id", "stop_id")
    return marks.join(found, ["x", "y"], "left").select("point_id", "stop_id", "distance")


NEAREST_STOP_SQL = f"""
WITH {q.landmark_points_cte()},
d AS (SELECT a.point_id, b.point_id AS stop_id, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
      FROM lm a LEFT JOIN lm b ON b.layer = 'transit_stop' AND b.x IS NOT NULL AND a.x IS NOT NULL
      WHERE a.layer = 'landmark')
SELECT point_id, stop_id, distance FROM d
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, stop_id) = 1
"""


def run_landmark_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The town each landmark belongs to, if any, and whether it is in its dense part."""
    return density_clusters(landmark_points(spark, data_dir), TOWN_DISTANCE, TOWN_POINTS)


def run_town_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outline of every town, its area, and how many landmarks it is made of and holds."""
    points = landmark_points(spark, data_dir).select("point_id", "x", "y")
    towns = stage_table(density_clusters(points, TOWN_DISTANCE, TOWN_POINTS).where("cluster_id is not null"), "towns")
    members = towns.join(points, "point_id").select(F.col("cluster_id").alias("group"), "x", "y")
    outlines = stage_table(convex_outlines(members), "outlines")
    sizes = towns.groupBy(F.col("cluster_id").alias("group")).agg(F.count("*").alias("members"))
    return outlines.join(sizes, "group").join(points_in_outlines(outlines, points), "group").select(
        F.col("group").alias("cluster_id"), "members", "outline", outline_area("outline").alias("area"), F.col("points").alias("points_inside"))


def run_stops_in_walking_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transit stops within 500 metres of every landmark and school, and how far the nearest is."""
    points = landmark_points(spark, data_dir)
    places = points.where("layer <> 'transit_stop'").select("point_id", "x", "y")
    near = targets_within(places, landmark_points(spark, data_dir, "transit_stop"), WALKING_METRES)
    known = on_globe(F.col("x"), F.col("y"))
    return places.join(near, ["x", "y"], "left").select(
        "point_id", F.when(known, F.coalesce("targets", F.lit(0))).alias("stops"), F.col("nearest").alias("nearest_metres"))


_HALF = "pow(sin(radians({0} - {1}) / 2), 2)"
WALKING_DISTANCE_SQL = f"""
WITH {q.landmark_points_cte()},
g AS (SELECT point_id, layer, CASE WHEN x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 THEN x END AS x, y FROM lm),
d AS (SELECT a.point_id, 12742000 * asin(least(1, sqrt({_HALF.format('a.y', 'b.y')}
             + cos(radians(a.y)) * cos(radians(b.y)) * {_HALF.format('a.x', 'b.x')}))) AS metres
      FROM g a JOIN g b ON a.layer <> 'transit_stop' AND b.layer = 'transit_stop' AND a.x IS NOT NULL AND b.x IS NOT NULL)
SELECT g.point_id, CASE WHEN any_value(g.x) IS NOT NULL THEN count(metres) END AS stops, min(metres) AS nearest_metres
FROM g LEFT JOIN d ON d.point_id = g.point_id AND metres <= 500 WHERE g.layer <> 'transit_stop' GROUP BY g.point_id
"""


def save_points(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed landmark point table."""
    write_table(run_load_points(spark, data_dir), out_dir)


def save_rectangles(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed postal-area rectangle table."""
    write_table(run_load_rectangles(spark, data_dir), out_dir)
