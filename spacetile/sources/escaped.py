"""Headerless tab-separated files that keep any text exactly.

One row is one line, so files of any size are read in pieces.  Inside a field a tab, line
feed, carriage return and backslash are written ``\\\\t``, ``\\\\n``, ``\\\\r`` and
``\\\\\\\\``; null is ``\\\\N``.  Quotes and white space mean nothing special.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.sources.loaders import load_points, load_rectangles

NULL = "\\N"
# Characters with a meaning of their own and the letter that stands for each after a backslash.
ESCAPES = {"\t": "t", "\n": "n", "\r": "r"}


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, letter in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(f"\\{letter}"))
    return F.coalesce(text, F.lit(NULL))


def unescaped(field: Column) -> Column:
    def plain(part: Column) -> Column:
        for char, letter in ESCAPES.items():
            part = F.replace(part, F.lit(f"\\{letter}"), F.lit(char))
        return part

    # Escaped backslashes are set apart first: what stands between them holds only the other escapes.
    parts = F.transform(F.split(field, r"\\\\", -1), plain)
    return F.when(field != NULL, F.array_join(parts, "\\"))


def write_escaped_text(df: DataFrame, path: str) -> None:
    """Write all columns, as text, in order; the folder must not exist."""
    df.select(F.concat_ws("\t", *[escaped(F.col(f"`{c}`").cast("string")) for c in df.columns])).write.text(path)


def read_escaped_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read fields as text under the given names; ``further`` holds those beyond them, missing ones are null."""
    fields = F.split("value", "\t", -1)
    split = spark.read.text(path, lineSep="\n").select(fields.alias("fields"))
    named = [unescaped(F.get("fields", F.lit(i))).alias(name) for i, name in enumerate(columns)]
    return split.select(*named, F.transform(F.slice("fields", len(columns) + 1, 1_000_000_000), unescaped).alias("further"))


def read_point_files(spark: SparkSession, path: str, columns: Sequence[str] = (), *, strict: bool = False) -> DataFrame:
    """Points from files whose first field is ``"x,y"``: ``location, x, y``, the named further columns, and ``further``.

    Unusable geometry gives a null point, or fails the job if ``strict``.
    """
    raw = read_escaped_text(spark, path, ["location", *columns])
    return load_points(raw, "location", strict=strict).select("location", "x", "y", *columns, "further")


def read_rectangle_files(spark: SparkSession, path: str, columns: Sequence[str] = (), *, strict: bool = False) -> DataFrame:
    """Rectangles from files whose first field is ``"x1,y1,x2,y2"``, as for points."""
    raw = read_escaped_text(spark, path, ["rectangle", *columns])
    return load_rectangles(raw, "rectangle", strict=strict).select("rectangle", "x1", "y1", "x2", "y2", *columns, "further")
