"""Turning geometry and time text into typed values with native Spark expressions.

Everything here runs inside whole-stage code generation and never calls back
into Python.  The rules:

* A number is a plain decimal: optional sign, digits with an optional
  fraction, optional exponent.  Surrounding white space is ignored.  Text
  such as ``NaN``, ``Infinity``, ``1d`` or hex floats is rejected, and so is
  any value that overflows to infinity.  Accepted text is converted to the
  nearest double.
* Geometry text is split on ``','``; only the leading fields are used and
  any further fields are ignored.  If any needed field is unusable, every
  coordinate of that geometry is null.
* A pickup time must read ``YYYY-MM-DD HH:MM:SS`` in 24-hour form, with an
  optional fraction; anything else, or an impossible date, is null.

The ``with_*`` functions parse in stages (trim, convert, check) as separate
projections, so each field is converted once per row.  The last stage also
carries a trivially true partition-id test.  Catalyst pushes filters below
deterministic projections by substituting the projected expressions into the
filter, with no regard to their cost; a spatial predicate that names ``x``
and ``y`` a dozen times would then re-run the whole parse a dozen times per
row and grow generated code past the JVM's method size limit.  The
partition-id test is non-deterministic to the optimizer, so predicates on
parsed columns stay above the parse and read its output.  Filters on raw
columns should therefore be applied before parsing.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# The characters a plain decimal may contain.  Text made only of these is a
# plain decimal exactly when the strict cast to double accepts it, which is
# cheaper to test than the pattern above.
DECIMAL_CHARS = "0123456789+-.eE"
# White space removed around fields: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"
# A wall-clock timestamp in 24-hour form, optionally with fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def decimal_of_trimmed(s: Column) -> Column:
    """Trimmed text to a double when it is a plain decimal, else null (may be infinite)."""
    return F.when(F.translate(s, DECIMAL_CHARS, "") == F.lit(""), s.try_cast("double"))


def parse_decimal(c: Column | str) -> Column:
    """Parse one decimal field; null when empty, malformed or not finite."""
    d = decimal_of_trimmed(strip_space(c))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def field(text: Column | str, i: int) -> Column:
    """The i-th (0-based) comma-separated field of ``text``, or null."""
    return F.get(F.split(_col(text), ",", -1), i)


def _finite(c: Column) -> Column:
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))


def parse_barrier() -> Column:
    """Always true, but opaque to the optimizer; see the module notes."""
    return F.spark_partition_id() >= 0


def with_fields(df: DataFrame, text: Column | str, names: list[str]) -> DataFrame:
    """Add one double column per name from the leading comma fields of ``text``.

    All of them are null when any one is missing, malformed or not finite.
    """
    tmp_t = [f"_t_{n}" for n in names]
    tmp_d = [f"_d_{n}" for n in names]
    parts = F.split(_col(text), ",", -1)
    staged = df.withColumns({t: strip_space(F.get(parts, i)) for i, t in enumerate(tmp_t)})
    staged = staged.withColumns({d: decimal_of_trimmed(F.col(t)) for d, t in zip(tmp_d, tmp_t)})
    ok = _finite(F.col(tmp_d[0]))
    for d in tmp_d[1:]:
        ok = ok & _finite(F.col(d))
    staged = staged.withColumn("_ok", ok & parse_barrier())
    out = staged.withColumns({n: F.when(F.col("_ok"), F.col(d)) for n, d in zip(names, tmp_d)})
    return out.drop(*tmp_t, *tmp_d, "_ok")


def with_point(df: DataFrame, text: Column | str, x: str = "x", y: str = "y") -> DataFrame:
    """Add ``x, y`` parsed from ``"x,y"`` text; parentheses are not allowed."""
    return with_fields(df, text, [x, y])


def with_trip_point(df: DataFrame, text: Column | str, x: str = "x", y: str = "y") -> DataFrame:
    """Add ``x, y`` from ``"(x,y)"`` trip text: every parenthesis is removed first."""
    return with_fields(df, F.translate(_col(text), "()", ""), [x, y])


def with_rectangle(df: DataFrame, text: Column | str, names=("x1", "y1", "x2", "y2")) -> DataFrame:
    """Add four corner doubles from ``"x1,y1,x2,y2"`` text, corners in the given order."""
    return with_fields(df, text, list(names))


def parse_pickup_time(text: Column | str) -> Column:
    """Strict ``YYYY-MM-DD HH:MM:SS[.f]`` to ``timestamp_ntz``; otherwise null."""
    s = strip_space(text)
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def with_pickup_time(df: DataFrame, text: Column | str, name: str = "pickup_ts") -> DataFrame:
    staged = df.withColumn("_t_time", strip_space(text))
    s = F.col("_t_time")
    ok = s.rlike(TIMESTAMP_PATTERN) & parse_barrier()
    return staged.withColumn(name, F.when(ok, s.try_cast("timestamp_ntz"))).drop("_t_time")


def parse_literal_fields(text: str | None, n: int) -> tuple[float, ...] | None:
    """Parse a parameter string such as a query window by the same rules, in Python.

    Used only for literal query parameters, which are resolved once on the
    driver instead of once per row.  Python's ``float`` gives the double
    nearest the decimal text, as Spark's cast does.
    """
    if text is None:
        return None
    parts = text.split(",")
    if len(parts) < n:
        return None
    out = []
    for p in parts[:n]:
        s = p.strip()
        if not re.fullmatch(DECIMAL_PATTERN[1:-1], s):
            return None
        v = float(s)
        if not math.isfinite(v):
            return None
        out.append(v)
    return tuple(out)
