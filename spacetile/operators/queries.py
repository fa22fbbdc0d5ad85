"""Single-geometry queries: points inside one window, points near one centre.

The query geometry is a literal, resolved once on the driver, so the row
predicate is a plain conjunction of comparisons that Spark evaluates in
generated code and, for typed point tables, pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.functions.parsing import parse_literal_fields
from spacetile.functions.predicates import within_distance
from spacetile.operators.joins import PAD_ABS, PAD_REL

Window = tuple[float, float, float, float]


def window_bounds(window: Window | str | None) -> tuple[float, float, float, float] | None:
    """``(xlo, xhi, ylo, yhi)`` of the points a window contains, or None if none.

    A window contains ``(x, y)`` when ``x1 <= x <= x2 and y1 <= y <= y2`` or
    ``x2 <= x <= x1 and y2 <= y <= y1``.  For a usable window that is one box;
    a window reversed on one axis only, with extent on both, contains nothing.
    """
    if isinstance(window, str) or window is None:
        window = parse_literal_fields(window, 4)
        if window is None:
            return None
    x1, y1, x2, y2 = window
    if (x1 <= x2 and y1 <= y2) or (x2 <= x1 and y2 <= y1):
        return min(x1, x2), max(x1, x2), min(y1, y2), max(y1, y2)
    return None


def range_query(points: DataFrame, window: Window | str, x: str = "x", y: str = "y") -> DataFrame:
    """Rows of ``points`` inside ``window``, boundary included; other columns kept."""
    b = window_bounds(window)
    if b is None:
        return points.where(F.lit(False))
    xlo, xhi, ylo, yhi = b
    return points.where(
        (F.col(x) >= F.lit(xlo)) & (F.col(x) <= F.lit(xhi)) & (F.col(y) >= F.lit(ylo)) & (F.col(y) <= F.lit(yhi))
    )


def distance_query(
    points: DataFrame, cx: float, cy: float, d: float, x: str = "x", y: str = "y"
) -> DataFrame:
    """Rows of ``points`` within planar distance ``d`` of ``(cx, cy)``.

    A padded bounding box is tested first; Spark can push it into the scan,
    while the exact square-root test runs only on the rows that pass it.
    """
    if d is None or not (d >= 0) or d == float("inf"):
        return points.where(F.lit(False))
    pad = d * (1.0 + PAD_REL) + PAD_ABS
    box = (
        (F.col(x) >= F.lit(cx - pad)) & (F.col(x) <= F.lit(cx + pad))
        & (F.col(y) >= F.lit(cy - pad)) & (F.col(y) <= F.lit(cy + pad))
    )
    return points.where(box & within_distance(F.col(x), F.col(y), float(cx), float(cy), float(d)))


def query_counts(results: dict[str, DataFrame]) -> DataFrame:
    """``(query, count)``: one row per named result, each counted by its own aggregate.

    Every count is a lazy one-row aggregate, combined map-side; the union runs
    them as one job and nothing but the counts reaches the driver.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("query"), "count")
             for name, df in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
