"""Space-time cell indices and the study cube.

A cell is ``(floor(x / step), floor(y / step), time step)``.  The division is
done in double precision on purpose: ``-74.04 / 0.01`` is slightly below
``-7404`` and lands in cell ``-7405``, and ``40.73 / 0.01`` lands in ``4072``.
Decimal arithmetic, truncation or multiplying by 100 all give other cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell side in degrees and the New York study cube, bounds inclusive:
# x from -7450 to -7370, y from 4050 to 4090, day of month from 1 to 31.
CELL_STEP = 0.01
NYC_X_RANGE = (-7450, -7370)
NYC_Y_RANGE = (4050, 4090)
DAY_OF_MONTH_RANGE = (1, 31)
DAY_OF_YEAR_RANGE = (1, 366)


@dataclass(frozen=True)
class Cube:
    """An inclusive box of cell indices; ``n`` is the number of cells in it."""

    x_lo: int = NYC_X_RANGE[0]
    x_hi: int = NYC_X_RANGE[1]
    y_lo: int = NYC_Y_RANGE[0]
    y_hi: int = NYC_Y_RANGE[1]
    z_lo: int = DAY_OF_MONTH_RANGE[0]
    z_hi: int = DAY_OF_MONTH_RANGE[1]
    step: float = CELL_STEP

    @property
    def nx(self) -> int:
        return self.x_hi - self.x_lo + 1

    @property
    def ny(self) -> int:
        return self.y_hi - self.y_lo + 1

    @property
    def nz(self) -> int:
        return self.z_hi - self.z_lo + 1

    @property
    def n(self) -> int:
        return self.nx * self.ny * self.nz

    def contains(self, cx: Column, cy: Column, cz: Column) -> Column:
        """True when a cell lies inside the cube; null cells are outside."""
        inside = (
            cx.between(self.x_lo, self.x_hi)
            & cy.between(self.y_lo, self.y_hi)
            & cz.between(self.z_lo, self.z_hi)
        )
        return F.coalesce(inside, F.lit(False))


NYC_CUBE = Cube()
NYC_DAY_OF_YEAR_CUBE = Cube(z_lo=DAY_OF_YEAR_RANGE[0], z_hi=DAY_OF_YEAR_RANGE[1])


def exact_product(a: Column, b: Column) -> Column:
    """Product of two counts as a decimal, exact where a bigint would overflow."""
    return a.cast("decimal(19,0)") * b.cast("decimal(18,0)")


def cell_index(coord: Column | str, step: float = CELL_STEP) -> Column:
    """``floor(coord / step)`` in double arithmetic, as an int."""
    c = F.col(coord) if isinstance(coord, str) else coord
    # try_cast: a finite but absurd coordinate (say 1e300) has no int cell.
    return F.floor(c / F.lit(float(step))).try_cast("int")


def time_step(ts: Column | str, axis: str = "day_of_month") -> Column:
    """The time index of a timestamp: day of month (1-31) or day of year (1-366)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    if axis == "day_of_month":
        return F.dayofmonth(t)
    if axis == "day_of_year":
        return F.dayofyear(t)
    raise ValueError(f"unknown time axis: {axis!r}")
