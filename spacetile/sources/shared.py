"""Intermediate tables on storage that every executor can reach.

Jobs that read an intermediate result several times, or that must not change
when a lost executor reruns its tasks, write it once as a table below the
session's checkpoint folder and go on from there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, from ``spark.checkpoint.dir``.

    A session in one local process may leave it unset and gets a temporary
    folder; on a cluster a missing setting is an error, because a folder on
    one machine is invisible to the others.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured is None:
            if not (context.master == "local" or context.master.startswith("local[")):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            configured = tempfile.mkdtemp(prefix="spacetile-")
        context.setCheckpointDir(configured)
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stage_table(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The work behind it then runs once, later steps see one fixed set of rows
    whatever is rerun, and the planner knows the table's size, so that a join
    with it is a broadcast join only if it is small.
    """
    path = new_shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
