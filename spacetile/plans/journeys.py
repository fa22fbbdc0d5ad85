"""Jobs that use both ends of a trip: clean trips, zone activity and flows, cell balance.

Zone rectangles are a bounded list, so their tiles are broadcast after a size
check and every trip task joins and pre-counts its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.functions.cells import NYC_CUBE
from spacetile.functions.parsing import with_pickup_time, with_trip_point
from spacetile.functions.sql import register_spatial_sql
from spacetile.operators.joins import range_join
from spacetile.plans import duckdb_text as q
from spacetile.plans.trips import raw_trips
from spacetile.plans.zones import zone_rectangles
from spacetile.sources.loaders import load_rectangles
from spacetile.sources.shared import stage_table
from spacetile.sources.sinks import write_table

CLEAN_TRIP_COLUMNS = [
    "trip_id", "vendor_id", "pickup_ts", "dropoff_ts", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y",
    "passenger_count", "trip_distance", "fare_amount", "payment_type", "received_at",
]


def with_trip_ends(trips: DataFrame, times: bool = True) -> DataFrame:
    """Add the typed position, and the time if wanted, of a trip's start and end."""
    if times:
        trips = with_pickup_time(trips, "pickup_datetime", "pickup_ts")
        trips = with_pickup_time(trips, "dropoff_datetime", "dropoff_ts")
    trips = with_trip_point(trips, "pickup_point", "pickup_x", "pickup_y")
    return with_trip_point(trips, "dropoff_point", "dropoff_x", "dropoff_y")


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip once, with its raw and typed values and the ``reason`` it is unusable.

    Copies of a record are told by ``trip_id``; the earliest delivery counts, so
    delivering a record again changes nothing.  ``reason`` is null for usable trips.
    """
    raw = raw_trips(spark, data_dir)
    rest = [c for c in raw.columns if c not in ("trip_id", "received_at")]
    once = raw.groupBy("trip_id").agg(F.min(F.struct("received_at", *rest)).alias("r")).select("trip_id", "r.*")
    typed = with_trip_ends(once).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    return typed.withColumn(
        "reason",
        F.when(F.col("pickup_ts").isNull(), "bad_pickup_time")
        .when(F.col("dropoff_ts").isNull(), "bad_dropoff_time")
        .when(F.col("pickup_x").isNull(), "bad_pickup_point")
        .when(F.col("dropoff_x").isNull(), "bad_dropoff_point"),
    )


def run_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per trip whose two times and two points are usable."""
    return typed_records(spark, data_dir).where(F.col("reason").isNull()).select(*CLEAN_TRIP_COLUMNS)


def save_clean_trips(spark: SparkSession, data_dir: str, out_dir: str, aside_dir: str) -> None:
    """Write the clean trips, and the records set aside with their raw values and reason."""
    records = stage_table(typed_records(spark, data_dir), "trips")
    write_table(records.where(F.col("reason").isNull()).select(*CLEAN_TRIP_COLUMNS), out_dir)
    raw = raw_trips(spark, data_dir).columns
    write_table(records.where(F.col("reason").isNotNull()).select(*raw, "reason"), aside_dir)


CLEAN_TRIPS_SQL = f"""
WITH {q.trip_ends_cte()}
SELECT DISTINCT trip_id, vendor_id, pickup_ts, dropoff_ts, pickup_x, pickup_y, dropoff_x, dropoff_y,
       passenger_count, trip_distance, fare_amount, payment_type, CAST(received_at AS TIMESTAMP) AS received_at
FROM te WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND pickup_x IS NOT NULL AND dropoff_x IS NOT NULL
"""


def seconds_between(start: str, end: str) -> Column:
    """Wall-clock seconds from one ``timestamp_ntz`` to another, with fractions."""
    gap = F.col(end) - F.col(start)
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return sum((F.extract(F.lit(p), gap) * n for p, n in parts.items()), F.lit(0)).cast("double")


def run_zone_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, dropoffs and median duration of the trips that start in each zone.

    Both ends go through one join.  Trips are counted per zone and duration
    first, so the exact median holds a zone's distinct durations, not its trips.
    """
    raw = raw_trips(spark, data_dir).select("pickup_datetime", "dropoff_datetime", "pickup_point", "dropoff_point")
    trips = with_trip_ends(raw).withColumn("seconds", seconds_between("pickup_ts", "dropoff_ts"))
    start = F.struct(F.col("pickup_x").alias("x"), F.col("pickup_y").alias("y"), "seconds", F.lit(1).alias("starts"))
    end = F.struct(F.col("dropoff_x").alias("x"), F.col("dropoff_y").alias("y"),
                   F.lit(None).cast("double").alias("seconds"), F.lit(0).alias("starts"))
    ends = trips.select(F.inline(F.array(start, end)))
    zones = zone_rectangles(spark, data_dir).drop("zone_id")
    counted = range_join(zones, ends).groupBy("rectangle", "starts", "seconds").agg(F.count("*").alias("n"))
    return counted.groupBy("rectangle").agg(
        F.sum(F.col("n") * F.col("starts")).alias("pickups"),
        F.sum(F.col("n") * (1 - F.col("starts"))).alias("dropoffs"),
        F.percentile("seconds", F.lit(0.5), F.col("n")).alias("median_seconds"),
    )


ZONE_DWELL_TIMES_SQL = f"""
WITH {q.trip_ends_cte()}, {q.taxi_zone_cte()},
e AS (SELECT pickup_x AS x, pickup_y AS y, 1 AS starts,
             (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6 AS seconds FROM te
      UNION ALL SELECT dropoff_x, dropoff_y, 0, NULL FROM te)
SELECT tz.rectangle, CAST(sum(starts) AS BIGINT) AS pickups, CAST(sum(1 - starts) AS BIGINT) AS dropoffs,
       median(seconds) AS median_seconds
FROM tz JOIN e ON {q.contains('tz', 'e')} GROUP BY tz.rectangle
"""


def run_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips from each zone to each other zone, the origin-destination table.

    Equal zone texts enter once with their number as weight.
    """
    raw = raw_trips(spark, data_dir).select("pickup_point", "dropoff_point")
    trips = with_trip_ends(raw, times=False).select("pickup_x", "pickup_y", "dropoff_x", "dropoff_y")
    listed = zone_rectangles(spark, data_dir).groupBy("rectangle").agg(F.count("*").alias("listed"))
    zones = load_rectangles(listed, "rectangle")
    origins = zones.withColumnsRenamed({"rectangle": "pickup_rectangle", "listed": "pickup_listed"})
    targets = zones.withColumnsRenamed({"rectangle": "dropoff_rectangle", "listed": "dropoff_listed"})
    left = range_join(origins, trips, point_cols=("pickup_x", "pickup_y")).select(
        "pickup_rectangle", "pickup_listed", "dropoff_x", "dropoff_y")
    return (
        range_join(targets, left, point_cols=("dropoff_x", "dropoff_y"))
        .groupBy("pickup_rectangle", "dropoff_rectangle")
        .agg(F.sum(F.col("pickup_listed") * F.col("dropoff_listed")).alias("trips"))
    )


ZONE_FLOWS_SQL = f"""
WITH {q.trip_ends_cte()}, {q.taxi_zone_cte()},
a AS (SELECT pickup_x AS x, pickup_y AS y, dropoff_x, dropoff_y FROM te),
b AS (SELECT tz.rectangle AS pickup_rectangle, dropoff_x AS x, dropoff_y AS y FROM tz JOIN a ON {q.contains('tz', 'a')})
SELECT pickup_rectangle, tz.rectangle AS dropoff_rectangle, CAST(count(*) AS BIGINT) AS trips
FROM tz JOIN b ON {q.contains('tz', 'b')} GROUP BY pickup_rectangle, tz.rectangle
"""

# Arrivals and departures per cell, written as a user of the SQL functions would.
CELL_BALANCE_QUERY = f"""
WITH ends AS (
  SELECT CalculateX(pickup_point) AS px, CalculateY(pickup_point) AS py, CalculateZ(pickup_datetime) AS pz,
         CalculateX(dropoff_point) AS dx, CalculateY(dropoff_point) AS dy, CalculateZ(dropoff_datetime) AS dz
  FROM {{trips}}),
events AS (SELECT stack(2, px, py, pz, 1, dx, dy, dz, 0) AS (cell_x, cell_y, cell_z, leaves) FROM ends)
SELECT cell_x, cell_y, cell_z, sum(leaves) AS pickups, sum(1 - leaves) AS dropoffs, sum(1 - 2 * leaves) AS balance
FROM events
WHERE cell_x BETWEEN {NYC_CUBE.x_lo} AND {NYC_CUBE.x_hi} AND cell_y BETWEEN {NYC_CUBE.y_lo} AND {NYC_CUBE.y_hi}
  AND cell_z BETWEEN {NYC_CUBE.z_lo} AND {NYC_CUBE.z_hi}
GROUP BY cell_x, cell_y, cell_z
"""


def run_cell_balance_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, dropoffs and their difference per space-time cell, in SQL on the raw text."""
    register_spatial_sql(spark)
    return spark.sql(CELL_BALANCE_QUERY, trips=raw_trips(spark, data_dir))


CELL_BALANCE_SQL = f"""
WITH {q.trip_ends_cte()},
e AS (SELECT pickup_x AS x, pickup_y AS y, day(pickup_ts) AS z, 1 AS leaves FROM te
      UNION ALL SELECT dropoff_x, dropoff_y, day(dropoff_ts), 0 FROM te),
c AS (SELECT TRY_CAST(floor(x / 0.01e0) AS INTEGER) AS cell_x, TRY_CAST(floor(y / 0.01e0) AS INTEGER) AS cell_y,
             CAST(z AS INTEGER) AS cell_z, leaves FROM e)
SELECT cell_x, cell_y, cell_z, CAST(sum(leaves) AS BIGINT) AS pickups, CAST(sum(1 - leaves) AS BIGINT) AS dropoffs,
       CAST(sum(1 - 2 * leaves) AS BIGINT) AS balance
FROM c WHERE cell_x BETWEEN -7450 AND -7370 AND cell_y BETWEEN 4050 AND 4090 AND cell_z BETWEEN 1 AND 31
GROUP BY cell_x, cell_y, cell_z
"""
