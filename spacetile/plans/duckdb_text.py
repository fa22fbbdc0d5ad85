"""Building blocks for the DuckDB reference SQL kept beside each job.

Each job that can state its result in plain SQL carries that SQL as a
constant; tests run it in DuckDB over the same tables and compare.  The SQL
is written independently of the Spark plan: joins are plain all-pairs
predicates, with no tiles.  These helpers spell the shared parsing rules in
DuckDB's dialect, mirroring :mod:`spacetile.functions.parsing`.
"""

from __future__ import annotations

from spacetile.functions.parsing import DECIMAL_PATTERN, TIMESTAMP_PATTERN


def trimmed(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def decimal(expr: str) -> str:
    """A plain decimal field as DOUBLE; NULL when malformed or not finite."""
    t = trimmed(expr)
    return (
        f"(CASE WHEN regexp_matches({t}, '{DECIMAL_PATTERN}') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def field(text: str, i: int) -> str:
    """Field ``i`` (0-based) of comma-separated text."""
    return f"string_split({text}, ',')[{i + 1}]"


def point_fields(text: str) -> tuple[str, str]:
    """``x, y`` from ``"x,y"`` text; both NULL when either is unusable."""
    fx, fy = decimal(field(text, 0)), decimal(field(text, 1))
    ok = f"({fx} IS NOT NULL AND {fy} IS NOT NULL)"
    return f"CASE WHEN {ok} THEN {fx} END", f"CASE WHEN {ok} THEN {fy} END"


def rectangle_fields(text: str) -> tuple[str, str, str, str]:
    """``x1, y1, x2, y2``; all NULL when any of the four is unusable."""
    fs = [decimal(field(text, i)) for i in range(4)]
    ok = "(" + " AND ".join(f"{f} IS NOT NULL" for f in fs) + ")"
    return tuple(f"CASE WHEN {ok} THEN {f} END" for f in fs)


def pickup_time(text: str) -> str:
    t = trimmed(text)
    return f"(CASE WHEN regexp_matches({t}, '{TIMESTAMP_PATTERN}') THEN TRY_CAST({t} AS TIMESTAMP) END)"


def contains(r: str, p: str) -> str:
    """Containment of point alias ``p`` (x, y) in rectangle alias ``r`` (x1..y2)."""
    return (
        f"(({r}.x1 <= {p}.x AND {p}.x <= {r}.x2 AND {r}.y1 <= {p}.y AND {p}.y <= {r}.y2) OR "
        f"({r}.x2 <= {p}.x AND {p}.x <= {r}.x1 AND {r}.y2 <= {p}.y AND {p}.y <= {r}.y1))"
    )


def within(ax: str, ay: str, bx: str, by: str, d: str) -> str:
    return f"(sqrt(({ax} - {bx}) * ({ax} - {bx}) + ({ay} - {by}) * ({ay} - {by})) <= {d})"


def landmark_points_cte() -> str:
    x, y = point_fields("location")
    return f"lm AS (SELECT point_id, layer, location, {x} AS x, {y} AS y FROM landmarks)"


def zip_area_cte() -> str:
    x1, y1, x2, y2 = rectangle_fields("boundary")
    return f"za AS (SELECT area_id, boundary, {x1} AS x1, {y1} AS y1, {x2} AS x2, {y2} AS y2 FROM zip_areas)"


def taxi_zone_cte() -> str:
    x1, y1, x2, y2 = rectangle_fields("rectangle")
    return f"tz AS (SELECT zone_id, rectangle, {x1} AS x1, {y1} AS y1, {x2} AS x2, {y2} AS y2 FROM taxi_zones)"


def trips_cte() -> str:
    x, y = point_fields("replace(replace(pickup_point, '(', ''), ')', '')")
    return (
        f"tr AS (SELECT trip_id, {pickup_time('pickup_datetime')} AS pickup_ts, {x} AS x, {y} AS y, "
        f"CAST(received_at AS TIMESTAMP) AS received_at FROM taxi_trips)"
    )


def trip_ends_cte() -> str:
    """Trips with the typed time and position of both ends beside their raw columns."""
    columns = []
    for end in ("pickup", "dropoff"):
        x, y = point_fields(f"replace(replace({end}_point, '(', ''), ')', '')")
        columns.append(f"{pickup_time(f'{end}_datetime')} AS {end}_ts, {x} AS {end}_x, {y} AS {end}_y")
    return f"te AS (SELECT *, {', '.join(columns)} FROM taxi_trips)"


def trip_points_cte() -> str:
    x, y = point_fields("replace(replace(pickup_point, '(', ''), ')', '')")
    return f"tp AS (SELECT trip_id, pickup_point, {x} AS x, {y} AS y FROM taxi_trips)"


def cells_cte(axis: str = "day") -> str:
    """Trips with ``cell_x, cell_y, cell_z`` (day of month or ``dayofyear``)."""
    return (
        "tc AS (SELECT trip_id, pickup_ts, x, y, "
        "TRY_CAST(floor(x / 0.01e0) AS INTEGER) AS cell_x, "
        "TRY_CAST(floor(y / 0.01e0) AS INTEGER) AS cell_y, "
        f"CAST({axis}(pickup_ts) AS INTEGER) AS cell_z FROM tr)"
    )
