"""Jobs that draw maps of the trips: dense areas, through traffic, and typical durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.functions.predicates import contains
from spacetile.operators.heatmap import adaptive_squares
from spacetile.operators.lines import TOUCH, line_crossings
from spacetile.operators.placement import write_by_place
from spacetile.operators.summaries import merged_quantiles, summarize
from spacetile.plans import duckdb_text as q
from spacetile.plans.journeys import run_clean_trips, seconds_between, with_trip_ends
from spacetile.plans.trips import pickup_points, raw_trips, run_load_trips
from spacetile.plans.waiting import DISTINCT_ZONES_CTE, distinct_zones
from spacetile.sources.shared import new_shared_path, stage_table

PERIODS = ("day", "week", "month")
# Files of the trip table stored by place, and how far a usual window reaches around a trip.
TRIP_FILES = 64
WINDOW_REACH = 0.005
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def run_pickup_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares of at most 100 pickups each, small in busy places and large elsewhere."""
    return adaptive_squares(pickup_points(spark, data_dir)).withColumnRenamed("points", "pickups")


_LEVELS = "(SELECT unnest(range(0, 21)) AS level)"
PICKUP_HEAT_MAP_SQL = f"""
WITH {q.trip_points_cte()},
c AS (SELECT level, floor((x + 256) * 2 ** level / 512) AS i, floor((y + 256) * 2 ** level / 512) AS j, count(*) AS n
      FROM tp, {_LEVELS} WHERE x >= -256 AND x < 256 AND y >= -256 AND y < 256 GROUP BY ALL)
SELECT CAST(c.level AS INTEGER) AS level, c.i * 512 / 2 ** c.level - 256 AS x, c.j * 512 / 2 ** c.level - 256 AS y,
       512 / 2 ** c.level AS side, c.n AS pickups
FROM c LEFT JOIN c p ON p.level = c.level - 1 AND p.i = floor(c.i / 2) AND p.j = floor(c.j / 2)
WHERE (c.n <= 100 OR c.level = 20) AND (c.level = 0 OR p.n > 100)
"""


def run_zone_through_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose straight way leads through a zone in which they neither start nor end."""
    once = raw_trips(spark, data_dir).select("trip_id", "pickup_point", "dropoff_point").dropDuplicates(["trip_id"])
    ways = with_trip_ends(once, times=False).select(
        F.col("pickup_x").alias("ax"), F.col("pickup_y").alias("ay"), F.col("dropoff_x").alias("bx"), F.col("dropoff_y").alias("by"))
    ends_inside = contains("x1", "y1", "x2", "y2", "ax", "ay") | contains("x1", "y1", "x2", "y2", "bx", "by")
    return line_crossings(ways, distinct_zones(spark, data_dir)).where(~ends_inside).groupBy("rectangle").agg(
        F.count("*").alias("through_trips"))


_SIDES = [f"((bx - ax) * ({cy} - ay) - (by_ - ay) * ({cx} - ax))" for cx in ("x1", "x2") for cy in ("y1", "y2")]
ZONE_THROUGH_TRIPS_SQL = f"""
WITH {q.trip_ends_cte()}, {DISTINCT_ZONES_CTE},
w AS (SELECT DISTINCT trip_id, pickup_x AS ax, pickup_y AS ay, dropoff_x AS bx, dropoff_y AS by_ FROM te
      WHERE pickup_x IS NOT NULL AND dropoff_x IS NOT NULL)
SELECT rectangle, count(*) AS through_trips FROM dz JOIN w
  ON ((x1 <= x2 AND y1 <= y2) OR (x2 <= x1 AND y2 <= y1))
 AND least(ax, bx) <= greatest(x1, x2) AND greatest(ax, bx) >= least(x1, x2)
 AND least(ay, by_) <= greatest(y1, y2) AND greatest(ay, by_) >= least(y1, y2)
 AND least({', '.join(_SIDES)}) <= (abs(bx - ax) + abs(by_ - ay)) * {TOUCH}
 AND greatest({', '.join(_SIDES)}) >= -(abs(bx - ax) + abs(by_ - ay)) * {TOUCH}
WHERE NOT (ax BETWEEN least(x1, x2) AND greatest(x1, x2) AND ay BETWEEN least(y1, y2) AND greatest(y1, y2))
  AND NOT (bx BETWEEN least(x1, x2) AND greatest(x1, x2) AND by_ BETWEEN least(y1, y2) AND greatest(y1, y2))
GROUP BY rectangle
"""


def daily_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, n, points``: a summary of trip durations in seconds for each day of pickup, to be stored."""
    trips = run_clean_trips(spark, data_dir).select(
        F.to_date("pickup_ts").alias("day"), seconds_between("pickup_ts", "dropoff_ts").alias("seconds"))
    return summarize(trips, ["day"], "seconds")


def durations_by_period(summaries: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Trip count and typical durations of every day, week (from Monday) and month, from daily summaries alone."""
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start") if p != "day"
                                          else F.col("day").alias("period_start")) for p in periods]))
    dated = summaries.withColumn("p", starts).select("p.period", "p.period_start", "n", "points")
    return merged_quantiles(dated, ["period", "period_start"], QUANTILES).withColumnRenamed("n", "trips")


def run_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and extreme trip durations per day, week and month."""
    return durations_by_period(stage_table(daily_durations(spark, data_dir), "durations"))


def save_trips_by_place(spark: SparkSession, data_dir: str, out_dir: str, files: int = TRIP_FILES) -> None:
    """Write the typed trip table so that trips picked up near each other share files."""
    write_by_place(stage_table(run_load_trips(spark, data_dir), "trips"), out_dir, files, WINDOW_REACH)


def run_trips_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed trips as stored by place, with the number of the file that holds each."""
    path = new_shared_path(spark, "trips-by-place")
    save_trips_by_place(spark, data_dir, path)
    return spark.read.parquet(f"{path}/rows")
