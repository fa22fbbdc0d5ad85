"""Jobs that follow taxis through time: waits for the next passenger, and taxis needed at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.functions.cells import CELL_STEP
from spacetile.operators.joins import range_join
from spacetile.operators.timelines import next_events, peak_overlap
from spacetile.plans import duckdb_text as q
from spacetile.plans.journeys import run_clean_trips, seconds_between
from spacetile.sources.loaders import load_rectangles
from spacetile.sources.shared import stage_table
from spacetile.sources.tables import TAXI_ZONES, read_table


def distinct_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone text once, with its corners: a zone that is listed twice is one zone."""
    return load_rectangles(read_table(spark, data_dir, TAXI_ZONES).select("rectangle").distinct(), "rectangle")


def _square(end: str) -> list[Column]:
    return [F.floor(F.col(f"{end}_{axis}") / F.lit(CELL_STEP)).alias(f"s{axis}") for axis in ("x", "y")]


def run_next_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every dropoff, the next pickup in the same square and how long the taxi would wait for it."""
    trips = stage_table(run_clean_trips(spark, data_dir).select(
        "trip_id", "pickup_ts", "pickup_x", "pickup_y", "dropoff_ts", "dropoff_x", "dropoff_y"), "trips")
    dropoffs = trips.select(*_square("dropoff"), F.col("trip_id").alias("id"), F.col("dropoff_ts").alias("ts"))
    pickups = trips.select(*_square("pickup"), F.col("trip_id").alias("id"), F.col("pickup_ts").alias("ts"))
    found = next_events(dropoffs, pickups, ["sx", "sy"]).withColumnRenamed("id", "trip_id")
    return trips.join(found, "trip_id").select(
        "trip_id", "dropoff_x", "dropoff_y", F.col("next_id").alias("next_trip_id"), seconds_between("dropoff_ts", "next_ts").alias("wait_seconds"))


CLEAN_TRIPS_CTE = f"""{q.trip_ends_cte()},
ct AS (SELECT DISTINCT trip_id, pickup_ts, dropoff_ts, pickup_x, pickup_y, dropoff_x, dropoff_y FROM te
       WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND pickup_x IS NOT NULL AND dropoff_x IS NOT NULL)"""
DISTINCT_ZONES_CTE = f"{q.taxi_zone_cte()}, dz AS (SELECT DISTINCT rectangle, x1, y1, x2, y2 FROM tz)"

NEXT_PICKUPS_SQL = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT a.trip_id, a.dropoff_x, a.dropoff_y, b.trip_id AS next_trip_id,
       (epoch_us(b.pickup_ts) - epoch_us(a.dropoff_ts)) / 1e6 AS wait_seconds
FROM ct a LEFT JOIN ct b
  ON floor(a.dropoff_x / 0.01e0) = floor(b.pickup_x / 0.01e0) AND floor(a.dropoff_y / 0.01e0) = floor(b.pickup_y / 0.01e0)
 AND b.pickup_ts >= a.dropoff_ts AND a.trip_id <> b.trip_id
QUALIFY row_number() OVER (PARTITION BY a.trip_id ORDER BY b.pickup_ts, b.trip_id) = 1
"""


def run_zone_peak_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips from each zone that are under way at once, and when that was first so."""
    trips = run_clean_trips(spark, data_dir).select(
        F.col("pickup_x").alias("x"), F.col("pickup_y").alias("y"), F.col("pickup_ts").alias("starts"), F.col("dropoff_ts").alias("ends"))
    spans = range_join(distinct_zones(spark, data_dir), trips).select("rectangle", "starts", "ends")
    return peak_overlap(spans, "rectangle").select("rectangle", F.col("peak").alias("peak_trips"), "peak_start")


ZONE_PEAK_TRIPS_SQL = f"""
WITH {CLEAN_TRIPS_CTE}, {DISTINCT_ZONES_CTE},
p AS (SELECT pickup_x AS x, pickup_y AS y, pickup_ts, dropoff_ts FROM ct WHERE dropoff_ts > pickup_ts),
s AS (SELECT dz.rectangle, pickup_ts, dropoff_ts FROM dz JOIN p ON {q.contains('dz', 'p')}),
e AS (SELECT rectangle, pickup_ts AS ts, 1 AS step FROM s UNION ALL SELECT rectangle, dropoff_ts, -1 FROM s),
r AS (SELECT rectangle, ts, sum(step) OVER (PARTITION BY rectangle ORDER BY ts RANGE UNBOUNDED PRECEDING) AS n FROM e)
SELECT rectangle, CAST(n AS BIGINT) AS peak_trips, ts AS peak_start FROM r
QUALIFY row_number() OVER (PARTITION BY rectangle ORDER BY n DESC, ts) = 1
"""

# What the stream of complete hours has published when every hour is closed.
HOURLY_PICKUPS_SQL = f"""
WITH {q.trip_ends_cte()}, {DISTINCT_ZONES_CTE},
p AS (SELECT DISTINCT trip_id, pickup_x AS x, pickup_y AS y, date_trunc('hour', pickup_ts) AS hour_start FROM te
      WHERE CAST(received_at AS TIMESTAMP) <= date_trunc('hour', pickup_ts) + INTERVAL 25 HOUR)
SELECT rectangle, hour_start, count(*) AS pickups FROM dz JOIN p ON {q.contains('dz', 'p')} GROUP BY rectangle, hour_start
"""
