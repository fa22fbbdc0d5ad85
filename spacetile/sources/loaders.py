"""Turning raw text columns into typed point, rectangle and trip tables.

Each loader is a projection: one output row per input row, nothing dropped,
other columns passed through.  Unusable geometry or time becomes null rather
than failing the job, so one bad record never aborts a large run; callers that
want the bad rows can select them by their null columns.

The ``read_*_text`` functions read the headerless delimited text files that
older batch tools produce (tab-separated geometry, ``;``-separated trips) with
a declared schema, so no schema inference pass is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.functions.parsing import with_pickup_time, with_point, with_rectangle, with_trip_point


def _or_fail(df: DataFrame, text_col: str, parsed: list[str]) -> DataFrame:
    """Fail the job when a parsed column is read where its text is present but unusable."""
    failure = F.raise_error(F.concat(F.lit(f"unusable {text_col}: "), F.col(text_col)))
    unusable = F.col(text_col).isNotNull()
    return df.withColumns({c: F.when(unusable & F.col(c).isNull(), failure).otherwise(F.col(c)) for c in parsed})


def load_points(
    df: DataFrame, text_col: str = "location", x: str = "x", y: str = "y", *, strict: bool = False
) -> DataFrame:
    """Add ``x`` and ``y`` doubles parsed from ``"x,y"`` text; keep every row.

    With ``strict``, here and in the other loaders, unusable text fails the job.
    """
    points = with_point(df, text_col, x, y)
    return _or_fail(points, text_col, [x, y]) if strict else points


def load_rectangles(df: DataFrame, text_col: str = "boundary", *, strict: bool = False) -> DataFrame:
    """Add ``x1, y1, x2, y2`` parsed from ``"x1,y1,x2,y2"`` text; corners are never swapped."""
    rectangles = with_rectangle(df, text_col)
    return _or_fail(rectangles, text_col, ["x1", "y1", "x2", "y2"]) if strict else rectangles


def load_trips(
    df: DataFrame,
    time_col: str | None = "pickup_datetime",
    point_col: str = "pickup_point",
    *,
    strict: bool = False,
) -> DataFrame:
    """Add ``pickup_ts`` (timestamp_ntz) and ``x``, ``y`` from raw trip text; keep every row.

    With ``time_col=None`` only the point is parsed.
    """
    if time_col is not None:
        df = with_pickup_time(df, time_col)
        df = _or_fail(df, time_col, ["pickup_ts"]) if strict else df
    trips = with_trip_point(df, point_col)
    return _or_fail(trips, point_col, ["x", "y"]) if strict else trips


def _read_tab_separated(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.csv(path, sep="\t", schema=", ".join(f"`{c}` string" for c in columns))


def read_points_text(
    spark: SparkSession, path: str, other_columns: Sequence[str] = (), *, strict: bool = False
) -> DataFrame:
    """Headerless tab-separated files whose first column is ``"x,y"``.

    ``other_columns`` names the columns after it that are kept, as text.
    """
    return load_points(_read_tab_separated(spark, path, ["location", *other_columns]), strict=strict)


def read_rectangles_text(
    spark: SparkSession, path: str, other_columns: Sequence[str] = (), *, strict: bool = False
) -> DataFrame:
    """Headerless tab-separated files whose first column is ``"x1,y1,x2,y2"``, as for points."""
    return load_rectangles(_read_tab_separated(spark, path, ["rectangle", *other_columns]), "rectangle", strict=strict)


# Column layout of ';'-separated trip text: the second field is the pickup
# time and the sixth the pickup point; the others are not used.
TRIP_TEXT_SCHEMA = (
    "vendor string, pickup_datetime string, dropoff_datetime string, "
    "passengers string, distance string, pickup_point string"
)


def read_trips_text(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``;``-separated trip files: ``pickup_ts``, ``x``, ``y`` per row."""
    raw = spark.read.csv(path, sep=";", schema=TRIP_TEXT_SCHEMA)
    return load_trips(raw).select("pickup_ts", "x", "y")
