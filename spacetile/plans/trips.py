"""Jobs over the raw taxi trip feed: typing, quality, space-time cells and Gi*.

Every job reads only the trip columns it needs (Spark prunes the Parquet
scan) and keeps re-delivered copies, as the feed delivers them.  Hot-cell
jobs aggregate trips to at most one row per cube cell in their first shuffle;
everything after that is bounded by the cube, not by the trip count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.functions.cells import NYC_CUBE, NYC_DAY_OF_YEAR_CUBE, Cube
from spacetile.operators.estimates import distinct_squares_estimate, pair_count_estimate
from spacetile.operators.hotcells import (
    CELL_COLS,
    assign_cells,
    cell_counts,
    clip_to_cube,
    cube_stats,
    getis_ord,
    hot_cells,
    materialize_counts,
    neighborhood_sums,
)
from spacetile.operators.joins import distance_pair_count
from spacetile.operators.quality import defect_summary
from spacetile.operators.queries import distance_query, range_query
from spacetile.operators.regions import hot_regions
from spacetile.plans import duckdb_text as q
from spacetile.sources.loaders import load_trips
from spacetile.sources.sinks import write_ordered_csv, write_table
from spacetile.sources.tables import TAXI_TRIPS, read_table

# Default parameters: a Manhattan window, a Midtown centre and distance, the
# pickup pair distance, and the number of hot cells reported.
TRIP_WINDOW = "-74.0,40.7,-73.9,40.8"
MIDTOWN = (-73.985, 40.75)
MIDTOWN_DISTANCE = 0.01
PICKUP_PAIR_DISTANCE = 0.0001
TOP_CELLS = 50


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TAXI_TRIPS, spread=True)


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_id, pickup_ts, x, y, received_at``, one row per delivered record."""
    raw = raw_trips(spark, data_dir).select("trip_id", "pickup_datetime", "pickup_point", "received_at")
    return load_trips(raw).select(
        "trip_id", "pickup_ts", "x", "y", F.col("received_at").cast("timestamp_ntz").alias("received_at")
    )


def pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_id, pickup_point, x, y``: trips with the parsed pickup point only."""
    raw = raw_trips(spark, data_dir).select("trip_id", "pickup_point")
    return load_trips(raw, time_col=None).select("trip_id", "pickup_point", "x", "y")


def trip_cells(spark: SparkSession, data_dir: str, axis: str = "day_of_month") -> DataFrame:
    raw = raw_trips(spark, data_dir).select("trip_id", "pickup_datetime", "pickup_point")
    return assign_cells(load_trips(raw), axis=axis)


def run_load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_trips(spark, data_dir)


TYPED_TRIPS_SQL = f"WITH {q.trips_cte()} SELECT trip_id, pickup_ts, x, y, received_at FROM tr"


def run_trip_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return defect_summary(trip_cells(spark, data_dir))


TRIP_DEFECT_COUNTS_SQL = f"""
WITH {q.trips_cte()}, {q.cells_cte()},
r AS (SELECT CASE WHEN x IS NULL OR y IS NULL THEN 'bad_point'
                  WHEN pickup_ts IS NULL THEN 'bad_time'
                  WHEN NOT coalesce(cell_x BETWEEN -7450 AND -7370 AND cell_y BETWEEN 4050 AND 4090
                                    AND cell_z BETWEEN 1 AND 31, false) THEN 'outside_cube'
                  ELSE 'ok' END AS reason FROM tc),
l AS (SELECT * FROM (VALUES ('bad_point'), ('bad_time'), ('outside_cube'), ('ok')) t(reason))
SELECT l.reason, CAST(count(r.reason) AS BIGINT) AS rows FROM l LEFT JOIN r ON l.reason = r.reason GROUP BY l.reason
"""


def run_assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_cells(spark, data_dir).select("trip_id", *CELL_COLS)


TRIP_CELLS_SQL = f"WITH {q.trips_cte()}, {q.cells_cte()} SELECT trip_id, cell_x, cell_y, cell_z FROM tc"


def run_assign_cells_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_cells(spark, data_dir, axis="day_of_year").select("trip_id", *CELL_COLS)


TRIP_CELLS_DAY_OF_YEAR_SQL = (
    f"WITH {q.trips_cte()}, {q.cells_cte('dayofyear')} SELECT trip_id, cell_x, cell_y, cell_z FROM tc"
)


def run_clip_to_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return clip_to_cube(trip_cells(spark, data_dir)).select("trip_id", *CELL_COLS)


_IN_CUBE = "cell_x BETWEEN -7450 AND -7370 AND cell_y BETWEEN 4050 AND 4090 AND cell_z BETWEEN 1 AND 31"

CUBE_TRIP_CELLS_SQL = f"""
WITH {q.trips_cte()}, {q.cells_cte()}
SELECT trip_id, cell_x, cell_y, cell_z FROM tc WHERE {_IN_CUBE}
"""


def run_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_counts(trip_cells(spark, data_dir))


PICKUPS_PER_CELL_SQL = f"""
WITH {q.trips_cte()}, {q.cells_cte()}
SELECT cell_x, cell_y, cell_z, CAST(count(*) AS BIGINT) AS pickups FROM tc WHERE {_IN_CUBE}
GROUP BY cell_x, cell_y, cell_z
"""


def run_cube_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube_stats(cell_counts(trip_cells(spark, data_dir)))


CUBE_STATS_SQL = f"""
WITH {q.trips_cte()}, {q.cells_cte()},
c AS (SELECT count(*) AS v FROM tc WHERE {_IN_CUBE} GROUP BY cell_x, cell_y, cell_z),
s AS (SELECT CAST(coalesce(sum(v), 0) AS BIGINT) AS total, CAST(coalesce(sum(v * v), 0) AS BIGINT) AS sumsq FROM c)
SELECT CAST(102951 AS BIGINT) AS n_cells, total,
       CAST(total AS DOUBLE) / 102951e0 AS mean,
       sqrt(greatest(CAST(sumsq AS DOUBLE) / 102951e0
            - (CAST(total AS DOUBLE) / 102951e0) * (CAST(total AS DOUBLE) / 102951e0), 0e0)) AS std
FROM s
"""


def run_neighborhood_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighborhood_sums(cell_counts(trip_cells(spark, data_dir)))


def _gi_sql(z_hi: int, axis: str, with_rank: int | None, scored: bool = True) -> str:
    """DuckDB Gi* over the cube (x -7450..-7370, y 4050..4090, z 1..z_hi)."""
    n = 81 * 41 * z_hi
    cube = f"cell_x BETWEEN -7450 AND -7370 AND cell_y BETWEEN 4050 AND 4090 AND cell_z BETWEEN 1 AND {z_hi}"
    body = f"""
WITH {q.trips_cte()}, {q.cells_cte(axis)},
c AS (SELECT cell_x, cell_y, cell_z, count(*) AS v FROM tc WHERE x IS NOT NULL AND pickup_ts IS NOT NULL AND {cube}
      GROUP BY cell_x, cell_y, cell_z),
s AS (SELECT CAST(coalesce(sum(v), 0) AS DOUBLE) / {n}e0 AS mean,
             sqrt(greatest(CAST(coalesce(sum(v * v), 0) AS DOUBLE) / {n}e0
                  - (CAST(coalesce(sum(v), 0) AS DOUBLE) / {n}e0) * (CAST(coalesce(sum(v), 0) AS DOUBLE) / {n}e0), 0e0)) AS std
      FROM c),
g AS (SELECT CAST(a.x AS INTEGER) AS cell_x, CAST(b.y AS INTEGER) AS cell_y, CAST(d.z AS INTEGER) AS cell_z
      FROM range(-7450, -7369) a(x), range(4050, 4091) b(y), range(1, {z_hi + 1}) d(z)),
off AS (SELECT a.d AS dx, b.d AS dy, e.d AS dz FROM range(-1, 2) a(d), range(-1, 2) b(d), range(-1, 2) e(d)),
sp AS (SELECT c.cell_x + dx AS cell_x, c.cell_y + dy AS cell_y, c.cell_z + dz AS cell_z, c.v FROM c, off),
ns AS (SELECT g.cell_x, g.cell_y, g.cell_z, coalesce(sum(sp.v), 0) AS nsum,
              (least(g.cell_x + 1, -7370) - greatest(g.cell_x - 1, -7450) + 1)
              * (least(g.cell_y + 1, 4090) - greatest(g.cell_y - 1, 4050) + 1)
              * (least(g.cell_z + 1, {z_hi}) - greatest(g.cell_z - 1, 1) + 1) AS w
       FROM g LEFT JOIN sp ON sp.cell_x = g.cell_x AND sp.cell_y = g.cell_y AND sp.cell_z = g.cell_z
       GROUP BY g.cell_x, g.cell_y, g.cell_z),
sc AS (SELECT ns.cell_x, ns.cell_y, ns.cell_z, ns.nsum, CAST(ns.w AS INTEGER) AS weight,
              CASE WHEN s.std > 0 AND ({n}e0 * ns.w - ns.w * ns.w) / {n - 1}e0 > 0 THEN
                (CAST(ns.nsum AS DOUBLE) - s.mean * ns.w)
                / (s.std * sqrt(({n}e0 * ns.w - CAST(ns.w AS DOUBLE) * ns.w) / {n - 1}e0)) END AS g_score
       FROM ns, s)
"""
    if with_rank is None:
        return body
    cols = "rank, cell_x, cell_y, cell_z" + (", g_score" if scored else "")
    return body + f"""
SELECT {cols} FROM (
  SELECT CAST(row_number() OVER (ORDER BY g_score DESC, cell_x, cell_y, cell_z) AS INTEGER) AS rank,
         cell_x, cell_y, cell_z, g_score FROM sc WHERE g_score IS NOT NULL) t
WHERE rank <= {with_rank}
"""


NEIGHBOURHOOD_SUMS_SQL = _gi_sql(31, "day", None) + (
    "SELECT cell_x, cell_y, cell_z, CAST(nsum AS BIGINT) AS neighbourhood_sum, weight FROM sc"
)


def run_getis_ord(spark: SparkSession, data_dir: str) -> DataFrame:
    return getis_ord(cell_counts(trip_cells(spark, data_dir)))


GI_STAR_SCORES_SQL = _gi_sql(31, "day", None) + "SELECT cell_x, cell_y, cell_z, g_score FROM sc"


def scored_hot_cells(spark: SparkSession, data_dir: str, k: int = TOP_CELLS) -> DataFrame:
    """``rank, cell_x, cell_y, cell_z, g_score`` of the ``k`` hottest cells."""
    return hot_cells(getis_ord(cell_counts(trip_cells(spark, data_dir))), k)


def run_hot_cell_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_hot_cells(spark, data_dir).select("rank", *CELL_COLS)


HOT_CELLS_SQL = _gi_sql(31, "day", TOP_CELLS, scored=False)


def run_hot_cell_analysis_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_hot_cells(spark, data_dir)


SCORED_HOT_CELLS_SQL = _gi_sql(31, "day", TOP_CELLS)


def run_hot_cells_day_of_year(spark: SparkSession, data_dir: str, k: int = TOP_CELLS) -> DataFrame:
    cube = NYC_DAY_OF_YEAR_CUBE
    counts = cell_counts(trip_cells(spark, data_dir, axis="day_of_year"), cube)
    return hot_cells(getis_ord(counts, cube), k)


HOT_CELLS_DAY_OF_YEAR_SQL = _gi_sql(366, "dayofyear", TOP_CELLS)


def run_hot_cells_by_month(spark: SparkSession, data_dir: str, k: int = TOP_CELLS) -> DataFrame:
    """Top ``k`` cells per calendar month of pickup, each month scored on its own."""
    by = ["year", "month"]
    cells = trip_cells(spark, data_dir).withColumns(
        {"year": F.year("pickup_ts"), "month": F.month("pickup_ts")}
    )
    counts = cell_counts(cells, NYC_CUBE, by)
    return hot_cells(getis_ord(counts, NYC_CUBE, by), k, by)


def run_hot_cells_rolling_week(spark: SparkSession, data_dir: str, k: int = TOP_CELLS, days: int = 7) -> DataFrame:
    """Top ``k`` cells of every window of ``days`` days within the year, each scored on its own.

    Trips are counted per cell once; each count then joins the windows that
    cover its day, as a step from the window's first day.
    """
    last_start = NYC_DAY_OF_YEAR_CUBE.z_hi - days + 1
    day = F.col("cell_z")
    counts = materialize_counts(cell_counts(trip_cells(spark, data_dir, axis="day_of_year"), NYC_DAY_OF_YEAR_CUBE))
    windows = counts.withColumn(
        "first_day", F.explode(F.sequence(F.greatest(day - days + 1, F.lit(1)), F.least(day, F.lit(last_start))))
    ).withColumn("cell_z", day - F.col("first_day"))
    top = hot_cells(getis_ord(windows, Cube(z_lo=0, z_hi=days - 1), ["first_day"]), k, ["first_day"])
    return top.withColumn("cell_z", F.col("cell_z") + F.col("first_day"))


def run_hot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contiguous regions of significantly hot cells, each reported once."""
    counts = materialize_counts(cell_counts(trip_cells(spark, data_dir)))
    return hot_regions(getis_ord(counts, materialize=False), counts)


def run_trip_range_query(spark: SparkSession, data_dir: str, window: str = TRIP_WINDOW) -> DataFrame:
    return range_query(pickup_points(spark, data_dir), window)


TRIPS_IN_WINDOW_SQL = f"""
WITH {q.trip_points_cte()},
w AS (SELECT -74.0e0 AS x1, 40.7e0 AS y1, -73.9e0 AS x2, 40.8e0 AS y2)
SELECT tp.trip_id, tp.pickup_point, tp.x, tp.y FROM tp, w WHERE {q.contains('w', 'tp')}
"""


def run_trip_distance_query(
    spark: SparkSession, data_dir: str, centre: tuple[float, float] = MIDTOWN, d: float = MIDTOWN_DISTANCE
) -> DataFrame:
    return distance_query(pickup_points(spark, data_dir), centre[0], centre[1], d)


TRIPS_NEAR_MIDTOWN_SQL = f"""
WITH {q.trip_points_cte()}
SELECT trip_id, pickup_point, x, y FROM tp WHERE {q.within('x', 'y', '-73.985e0', '40.75e0', '0.01e0')}
"""


def run_trip_pair_count(spark: SparkSession, data_dir: str, d: float = PICKUP_PAIR_DISTANCE) -> DataFrame:
    return distance_pair_count(pickup_points(spark, data_dir), None, d)


PICKUP_PAIR_COUNT_SQL = f"""
WITH {q.trip_points_cte()},
pw AS (SELECT x, y, count(*) AS w FROM tp WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y)
SELECT CAST(coalesce(sum(a.w * b.w), 0) AS BIGINT) AS pairs
FROM pw a JOIN pw b ON b.x BETWEEN a.x - 0.001e0 AND a.x + 0.001e0
 AND {q.within('a.x', 'a.y', 'b.x', 'b.y', '0.0001e0')}
"""


def run_trip_pair_count_estimate(spark: SparkSession, data_dir: str, d: float = PICKUP_PAIR_DISTANCE) -> DataFrame:
    return pair_count_estimate(pickup_points(spark, data_dir), d)


def run_occupied_cells_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_squares_estimate(clip_to_cube(trip_cells(spark, data_dir)))


def save_trips(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed trip table."""
    write_table(run_load_trips(spark, data_dir), out_dir)


def save_hot_cells(spark: SparkSession, data_dir: str, out_dir: str, scored: bool = False) -> None:
    """Write the hot cells as one headerless CSV in rank order, with or without the score."""
    cols = ["cell_x", "cell_y", "cell_z"] + (["g_score"] if scored else [])
    write_ordered_csv(scored_hot_cells(spark, data_dir), out_dir, ["rank"], cols)


MONTHLY_HOT_CELLS_SQL = f"""
WITH {q.trips_cte()}, {q.cells_cte()},
c AS (SELECT CAST(year(pickup_ts) AS INTEGER) AS yr, CAST(month(pickup_ts) AS INTEGER) AS mo,
             cell_x, cell_y, cell_z, count(*) AS v
      FROM tc WHERE {_IN_CUBE} GROUP BY ALL),
s AS (SELECT yr, mo, CAST(sum(v) AS DOUBLE) / 102951e0 AS mean,
             sqrt(greatest(CAST(sum(v * v) AS DOUBLE) / 102951e0
                  - (CAST(sum(v) AS DOUBLE) / 102951e0) * (CAST(sum(v) AS DOUBLE) / 102951e0), 0e0)) AS std
      FROM c GROUP BY yr, mo),
g AS (SELECT s.yr, s.mo, CAST(a.x AS INTEGER) AS cell_x, CAST(b.y AS INTEGER) AS cell_y, CAST(d.z AS INTEGER) AS cell_z
      FROM s, range(-7450, -7369) a(x), range(4050, 4091) b(y), range(1, 32) d(z)),
off AS (SELECT a.d AS dx, b.d AS dy, e.d AS dz FROM range(-1, 2) a(d), range(-1, 2) b(d), range(-1, 2) e(d)),
sp AS (SELECT c.yr, c.mo, c.cell_x + dx AS cell_x, c.cell_y + dy AS cell_y, c.cell_z + dz AS cell_z, c.v FROM c, off),
ns AS (SELECT g.yr, g.mo, g.cell_x, g.cell_y, g.cell_z, coalesce(sum(sp.v), 0) AS nsum,
              (least(g.cell_x + 1, -7370) - greatest(g.cell_x - 1, -7450) + 1)
              * (least(g.cell_y + 1, 4090) - greatest(g.cell_y - 1, 4050) + 1)
              * (least(g.cell_z + 1, 31) - greatest(g.cell_z - 1, 1) + 1) AS w
       FROM g LEFT JOIN sp ON sp.yr = g.yr AND sp.mo = g.mo AND sp.cell_x = g.cell_x
                          AND sp.cell_y = g.cell_y AND sp.cell_z = g.cell_z
       GROUP BY g.yr, g.mo, g.cell_x, g.cell_y, g.cell_z),
sc AS (SELECT ns.yr, ns.mo, ns.cell_x, ns.cell_y, ns.cell_z,
              CASE WHEN s.std > 0 AND (102951e0 * ns.w - ns.w * ns.w) / 102950e0 > 0 THEN
                (CAST(ns.nsum AS DOUBLE) - s.mean * ns.w)
                / (s.std * sqrt((102951e0 * ns.w - CAST(ns.w AS DOUBLE) * ns.w) / 102950e0)) END AS g_score
       FROM ns JOIN s ON ns.yr = s.yr AND ns.mo = s.mo)
SELECT yr AS year, mo AS month, rank, cell_x, cell_y, cell_z, g_score FROM (
  SELECT yr, mo, CAST(row_number() OVER (PARTITION BY yr, mo ORDER BY g_score DESC, cell_x, cell_y, cell_z) AS INTEGER)
         AS rank, cell_x, cell_y, cell_z, g_score FROM sc WHERE g_score IS NOT NULL) t
WHERE rank <= {TOP_CELLS}
"""
