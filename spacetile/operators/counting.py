"""Counting the points near other points, or inside rectangles, without listing pairs.

Both sides of a count meet in tiles, as in the joins.  There the points of a tile are
put in an order that answers "how many lie in between" for whole stretches of points at
once, so the work follows the rows that meet and hardly the number of pairs.  Counts of
parts add up, so the rows of a crowded tile are dealt over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.operators.grid import COORD_LIMIT

# Rows of one side that meet in one task at once, at most about.
PART_ROWS = 250_000
# Comparisons made at once, and up to which all pairs are simply compared.
COMPARED, FEW_PAIRS = 1 << 20, 1 << 14
# Cells to a distance, per axis, at most.
MOST_CELLS = 512


def weight_inside(points: np.ndarray, weights: np.ndarray, rects: np.ndarray) -> np.ndarray:
    """Weight of the points (rows x, y) in each rectangle (rows x1, y1, x2, y2, lower corner first), edges included."""
    (x, y), (x1, y1, x2, y2) = points, rects
    if len(x) * len(x1) <= FEW_PAIRS:
        inside = (x1[:, None] <= x) & (x <= x2[:, None]) & (y1[:, None] <= y) & (y <= y2[:, None])
        return inside @ weights
    order = np.argsort(x)
    x, y, weights = x[order], y[order], weights[order]
    by_y = np.argsort(y)
    rank = np.empty(len(y), np.int64)
    rank[by_y] = np.arange(len(y))
    y = y[by_y]
    first, last = np.searchsorted(x, x1), np.searchsorted(x, x2, "right")
    return (_lower(rank, weights, first, last, np.searchsorted(y, y2, "right"))
            - _lower(rank, weights, first, last, np.searchsorted(y, y1)))


def _lower(rank: np.ndarray, weights: np.ndarray, first: np.ndarray, last: np.ndarray, top: np.ndarray) -> np.ndarray:
    """Weight of those of ``rank[first:last]`` below ``top``, bit by bit from the highest; ranks are 0 to n - 1."""
    found = np.zeros(len(first), np.int64)
    for bit in range(len(rank).bit_length() - 1, -1, -1):
        high = (rank >> bit & 1).astype(bool)
        lows = np.concatenate([[0], np.cumsum(~high)])
        low_weight = np.concatenate([[0], np.cumsum(np.where(high, 0, weights))])
        first_low, last_low = lows[first], lows[last]
        up = (top >> bit & 1).astype(bool)
        found += np.where(up, low_weight[last] - low_weight[first], 0)
        first = np.where(up, lows[-1] + first - first_low, first_low)
        last = np.where(up, lows[-1] + last - last_low, last_low)
        rank, weights = (np.concatenate([c[~high], c[high]]) for c in (rank, weights))
    return found


def pairs_within(left: np.ndarray, right: np.ndarray, d: float) -> int:
    """Weighted pairs of positions at most ``d`` apart; both sides have rows x, y and weight.

    The right positions are sorted into small square cells, row by row.  In each row of cells, those that
    lie within ``d`` of a left position's whole cell are one stretch, whose weight is looked up.  Only the
    positions in cells at the rim are compared.
    """
    (lx, ly, lw), (rx, ry, rw) = left, right
    lw, rw = lw.astype(np.int64), rw.astype(np.int64)
    low, size = right[:2].min(1), float(np.ptp(right[:2], axis=1).max())
    # Beyond this limit, positions in one tile can be any distance apart.
    if len(lx) * len(rx) <= FEW_PAIRS or max(np.abs(left[:2]).max(), np.abs(right[:2]).max()) > COORD_LIMIT:
        return _compared(left, right, d, np.zeros(len(lx), np.int64), np.full(len(lx), len(rx)))
    # About two positions to a cell.
    side = max(size / np.sqrt(len(rx) / 2), d / MOST_CELLS, size / (4 * MOST_CELLS)) or 1.0
    many = int(size / side) + 1
    column, row = (np.clip(((right[:2] - low[:, None]) / side).astype(np.int64), 0, many - 1))
    order = np.argsort(row * many + column, kind="stable")
    right = right[:, order]
    begins = np.concatenate([[0], np.cumsum(np.bincount(row * many + column, minlength=many * many))])
    weight = np.concatenate([[0], np.cumsum(rw[order])])
    # Left positions may lie outside the cells, by any distance.
    reach = int(d / side) + 2
    own = np.floor((left[:2] - low[:, None]) / side)
    near = ((own >= -reach) & (own <= many + reach)).all(0)
    left, lw, (column, row) = left[:, near], lw[near], own[:, near].astype(np.int64)
    if not len(row):
        return 0
    total = 0
    for step in range(max(-reach, -int(row.max())), min(reach, many - 1 - int(row.min())) + 1):
        at = row + step
        met = np.flatnonzero((at >= 0) & (at < many))
        if not len(met):
            continue
        base, x = at[met] * many, column[met]
        # Columns on either side that surely lie within the distance, and those that may; rounding moves no cell by more than 1e-6.
        rest = (d * (1 - 1e-9)) ** 2 - ((abs(step) + 1 + 1e-6) * side) ** 2
        inner = int(np.floor(np.sqrt(rest) / side - 1 - 1e-6)) if rest > 0 else -1
        rest = (d * (1 + 1e-9)) ** 2 - (max(abs(step) - 1 - 1e-6, 0) * side) ** 2
        if rest < 0:
            continue
        outer = int(np.floor(np.sqrt(rest) / side + 1 + 1e-6))

        def border(columns: np.ndarray) -> np.ndarray:
            return begins[base + np.clip(columns, 0, many)]

        start, end = border(x - outer), border(x + outer + 1)
        if inner >= 0:
            sure, until = border(x - inner), border(x + inner + 1)
            total += int((lw[met] * (weight[until] - weight[sure])).sum())
            total += _compared(left[:, met], right, d, start, sure) + _compared(left[:, met], right, d, until, end)
        else:
            total += _compared(left[:, met], right, d, start, end)
    return total


def _compared(left: np.ndarray, right: np.ndarray, d: float, start: np.ndarray, end: np.ndarray) -> int:
    """Weighted pairs within ``d`` of each left position and the right ones from its ``start`` to its ``end``."""
    some = np.flatnonzero(end > start)
    left, start, many = left[:, some], start[some], (end - start)[some]
    ends = np.cumsum(many)
    total, at = 0, 0
    while at < len(many):
        done = ends[at] - many[at]
        to = max(at + 1, int(np.searchsorted(ends, done + COMPARED, "right")))
        count = many[at:to]
        other = np.repeat(start[at:to] - (ends[at:to] - count - done), count) + np.arange(ends[to - 1] - done)
        x, y, w = np.repeat(left[:, at:to], count, axis=1)
        with np.errstate(over="ignore"):
            near = np.sqrt((x - right[0, other]) ** 2 + (y - right[1, other]) ** 2) <= d
        total += int((w[near].astype(np.int64) * right[2, other[near]].astype(np.int64)).sum())
        at = to
    return total


def meet(
    left: DataFrame, right: DataFrame, keys: list[str], count: Callable[[pa.Table, pa.Table], pa.RecordBatch], schema: str,
    *, part_rows: int = PART_ROWS,
) -> DataFrame:
    """What ``count`` returns for the left and right rows of each key, in parts of about ``part_rows`` rows.

    Every left row meets every right row of its key in exactly one part.  Columns of
    the two sides must not share names apart from ``keys``.
    """
    left, right = left.dropna(subset=keys), right.dropna(subset=keys)
    sizes = left.groupBy(*keys).agg(F.count("*").alias("_l")).join(right.groupBy(*keys).agg(F.count("*").alias("_r")), keys)
    # Crowded keys are few, as each has many rows.
    crowded = F.broadcast(sizes.where((F.col("_l") > part_rows) | (F.col("_r") > part_rows)).select(
        *keys, *[F.ceil(F.col(c) / part_rows).cast("int").alias(c) for c in ("_l", "_r")]))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        parts = F.coalesce(F.col(own), F.lit(1))
        copies = F.explode(F.sequence(F.lit(0), F.coalesce(F.col(other), F.lit(1)) - 1))
        # Equal rows stay together, so callers give them as one row with a weight.
        return (side.join(crowded, keys, "left").withColumn(f"{own}_part", F.pmod(F.xxhash64(*side.columns), parts).cast("int"))
                .withColumn(f"{other}_part", copies).drop("_l", "_r").withColumn("_right", F.lit(own == "_r")))

    groups = [*keys, "_l_part", "_r_part"]
    both = dealt(left, "_l", "_r").unionByName(dealt(right, "_r", "_l"), allowMissingColumns=True)
    # Few bytes can stand for much work here, so tasks are dealt by number and not by size.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, groups):
            rights = table["_right"].to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(_changes(table, groups)) + 1, [len(table)]])
            sides = np.concatenate([[0], np.cumsum(rights)])
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                middle = end - int(sides[end] - sides[start])
                if start < middle < end:
                    yield count(table.slice(start, middle - start), table.slice(middle, end - middle))

    return both.repartition(tasks, *groups).sortWithinPartitions(*groups, "_right").mapInArrow(counted, schema)


def _changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Whether each row but the first differs from the one before in any key; keys are never null."""
    differs = np.zeros(max(len(table) - 1, 0), bool)
    for key in keys:
        column = table[key].combine_chunks()
        differs |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return differs


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted batches put together so that no group is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        if held:
            border = pa.Table.from_batches([held[-1].slice(len(held[-1]) - 1), batch])
            cuts = np.flatnonzero(_changes(border, keys))
            if len(cuts):
                first = int(cuts[0])
                yield pa.Table.from_batches([*held, batch.slice(0, first)]).combine_chunks()
                held, batch = [], batch.slice(first)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def columns_of(table: pa.Table, *names: str) -> np.ndarray:
    return np.stack([table[n].to_numpy() for n in names]).astype(np.float64)

