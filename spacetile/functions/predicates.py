"""Exact spatial predicates as native Column expressions.

Containment: a point ``(x, y)`` lies in rectangle ``(x1, y1, x2, y2)`` when
``x1 <= x <= x2 and y1 <= y <= y2`` or ``x2 <= x <= x1 and y2 <= y <= y1``.
Edges and corners are inside, a rectangle given with both corners swapped
works, and a rectangle reversed on one axis only contains nothing unless it
has zero extent on that axis.

Distance: ``sqrt((x1 - x2)^2 + (y1 - y2)^2) <= d`` in double precision.
The square root is kept on purpose: comparing squared values rounds
differently on the boundary.  Null coordinates never match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v: Column | str | float) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(float(v))


def contains(x1, y1, x2, y2, x, y) -> Column:
    """True when the rectangle contains the point; false/null otherwise."""
    x1, y1, x2, y2, x, y = (_lit(v) for v in (x1, y1, x2, y2, x, y))
    forward = (x1 <= x) & (x <= x2) & (y1 <= y) & (y <= y2)
    backward = (x2 <= x) & (x <= x1) & (y2 <= y) & (y <= y1)
    return F.coalesce(forward | backward, F.lit(False))


def can_contain(x1, y1, x2, y2) -> Column:
    """False for rectangles that can hold no point (null, or reversed on one axis only)."""
    x1, y1, x2, y2 = (_lit(v) for v in (x1, y1, x2, y2))
    ok = ((x1 <= x2) & (y1 <= y2)) | ((x2 <= x1) & (y2 <= y1))
    return F.coalesce(ok, F.lit(False))


def distance(x1, y1, x2, y2) -> Column:
    """Planar Euclidean distance in coordinate units."""
    x1, y1, x2, y2 = (_lit(v) for v in (x1, y1, x2, y2))
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def within_distance(x1, y1, x2, y2, d) -> Column:
    """True when the two points are at most ``d`` apart."""
    return F.coalesce(distance(x1, y1, x2, y2) <= _lit(d), F.lit(False))
