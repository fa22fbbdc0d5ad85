"""Reading the raw input tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# The raw tables a data folder holds, one Parquet file or folder each.
TAXI_TRIPS = "taxi_trips"
TAXI_ZONES = "taxi_zones"
LANDMARKS = "landmarks"
ZIP_AREAS = "zip_areas"
QUERY_REQUESTS = "query_requests"


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


# Most partitions a small fact table is spread over before parsing.
MAX_SPREAD_PARTITIONS = 200


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one raw table; Spark prunes columns and pushes filters into the scan.

    Parsing geometry text is the costliest per-row step of most jobs.  With
    ``spread=True`` (for the fact tables: trips and landmarks), a table that
    scans as fewer tasks than there are cores, such as one stored as a single
    row group, is first spread evenly over up to ``MAX_SPREAD_PARTITIONS``
    partitions.  A large table scans as far more splits than cores and is read
    as it is, with no shuffle; small dimension tables are never spread.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        target = min(spark.sparkContext.defaultParallelism, MAX_SPREAD_PARTITIONS)
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate once to the session's checkpoint folder and read it back.

    Used for results that several later steps read (per-cell counts, parsed
    request batches): the work behind them then runs once, and the lineage is
    cut, so a lost executor never forces it to rerun.  Without a checkpoint
    folder, or for a stream, the plan is returned as it is.
    """
    if df.isStreaming or df.sparkSession.sparkContext.getCheckpointDir() is None:
        return df
    return df.checkpoint(eager=True)
