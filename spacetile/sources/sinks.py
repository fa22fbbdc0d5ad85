"""Writing results as small headerless CSV files.

Results written here are already aggregated (a count, the zones with pickups,
the top cells), so gathering them into one ordered file costs one small task.
Every writer overwrites its output folder, so a rerun after a failure leaves
the same files as a clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_counts(spark: SparkSession, path: str, query_name: str, count: int | None) -> None:
    """Save a query's name and its count as a one-column CSV of two rows."""
    rows = [(0, query_name), (1, "" if count is None else str(count))]
    df = spark.createDataFrame(rows, "line int, value string")
    (
        df.repartition(1)
        .sortWithinPartitions("line")
        .select("value")
        .write.mode("overwrite")
        .csv(path)
    )


def write_ordered_csv(df: DataFrame, path: str, order_by: list[str], columns: list[str]) -> None:
    """Save ``columns`` of ``df`` as one headerless CSV file, rows in ``order_by`` order."""
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .select(*columns)
        .write.mode("overwrite")
        .option("header", "false")
        .csv(path)
    )


def write_zone_counts(df: DataFrame, path: str) -> None:
    """Save ``(rectangle, count)`` rows as ``"rectangle",count`` lines, by rectangle text.

    The rectangle is always double-quoted (inner quotes doubled), the count
    never is; rows follow the binary order of the rectangle text.
    """
    quoted = F.concat(
        F.lit('"'), F.replace(F.col("rectangle"), F.lit('"'), F.lit('""')), F.lit('",'),
        F.col("count").cast("string"),
    )
    (
        df.repartition(1)
        .sortWithinPartitions("rectangle")
        .select(quoted.alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Save a typed table as Parquet, replacing any earlier output at ``path``."""
    df.write.mode("overwrite").parquet(path)
