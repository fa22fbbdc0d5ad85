"""Small stored summaries of a number's distribution that can be merged later.

A summary is a row count and ``POINTS`` values at evenly spaced ranks.  Merging takes every
value with its summary's count as weight.  The share of rows up to a returned quantile is off by
at most half the spacing plus the error of the ranks, 0.0026 in all, however
many summaries are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINTS = 200
# Spark finds each rank within the row count divided by this.
ACCURACY = 10_000


def summarize(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``*keys, n, points``: one summary of the non-null ``value`` for each group."""
    ranks = [(i + 0.5) / POINTS for i in range(POINTS)]
    return rows.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("n"), F.percentile_approx(value, ranks, ACCURACY).alias("points"))


def merged_quantiles(summaries: DataFrame, keys: list[str | Column], shares: dict[str, float]) -> DataFrame:
    """``*keys, n`` and one column for each of ``shares``, from the summaries of each group alone."""
    # Every summary has equally many points, so its count is the weight of each.
    points = summaries.select(*keys, "n", F.posexplode("points").alias("i", "value"))
    names = [c for c in points.columns if c not in ("n", "i", "value")]
    return points.groupBy(*names).agg(
        F.sum(F.when(F.col("i") == 0, F.col("n"))).alias("n"),
        F.percentile("value", list(shares.values()), F.col("n")).alias("found"),
    ).select(*names, "n", *[F.get("found", F.lit(i)).alias(name) for i, name in enumerate(shares)])
