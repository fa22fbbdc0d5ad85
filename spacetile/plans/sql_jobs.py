"""The four spatial query shapes answered through the SQL functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.functions.sql import SPATIAL_SQL_QUERIES, register_spatial_sql
from spacetile.plans import duckdb_text as q
from spacetile.sources.tables import LANDMARKS, ZIP_AREAS, read_table


def run_spatial_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_name, count`` for the range, range-join, distance and distance-join SQL.

    Registers the spatial SQL functions, then runs each statement over the two
    tables; the session's own views stay as they are.  Every count is a lazy
    one-row DataFrame, and the four are unioned.
    """
    register_spatial_sql(spark)
    tables = {
        "landmarks": read_table(spark, data_dir, LANDMARKS, spread=True),
        "zip_areas": read_table(spark, data_dir, ZIP_AREAS),
    }
    parts = [
        spark.sql(sql, **tables).toDF("count").select(F.lit(name).alias("query_name"), F.col("count").cast("bigint"))
        for name, sql in SPATIAL_SQL_QUERIES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


SPATIAL_COUNTS_SQL = f"""
WITH {q.landmark_points_cte()}, {q.zip_area_cte()},
w AS (SELECT -95.0e0 AS x1, 37.0e0 AS y1, -94.5e0 AS x2, 37.5e0 AS y2)
SELECT 'range' AS query_name, CAST((SELECT count(*) FROM lm, w WHERE {q.contains('w', 'lm')}) AS BIGINT) AS count
UNION ALL SELECT 'range_join', CAST((SELECT count(*) FROM za JOIN lm ON {q.contains('za', 'lm')}) AS BIGINT)
UNION ALL SELECT 'distance', CAST((SELECT count(*) FROM lm WHERE {q.within('x', 'y', '-94.88e0', '37.22e0', '0.05e0')}) AS BIGINT)
UNION ALL SELECT 'distance_join', CAST((SELECT count(*) FROM lm a JOIN lm b
                                        ON {q.within('a.x', 'a.y', 'b.x', 'b.y', '0.01e0')}) AS BIGINT)
"""
