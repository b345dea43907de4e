"""Numeric column helpers that keep NULL semantics explicit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days of each month, January first; February is always 28 in the sales calendar.
DAYS_IN_MONTH = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def clip(c: Column, lo: float, hi: float) -> Column:
    """Bound ``c`` to [lo, hi]; NULL stays NULL (unlike least/greatest)."""
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def band(c: Column, rules: list[tuple[int, int, int]], default: int | None = None) -> Column:
    """Map ``c`` to the value of the first inclusive range [lo, hi] containing it."""
    out = None
    for lo, hi, value in rules:
        cond = c.between(lo, hi)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(F.lit(default)) if default is not None else out


def relative_delta(x: Column, base: Column) -> Column:
    """(x - base) / base; NULL when either side is NULL or base is 0."""
    return F.try_divide(x - base, base)


def first_non_null(cols: list[Column], default: float = 0.0) -> Column:
    """First present value in column order, else ``default``."""
    return F.coalesce(*cols, F.lit(default))


def round_half_even(c: Column) -> Column:
    """Round to whole units with halves going to the even neighbour."""
    return F.bround(c, 0)


def boxcox1p(c: Column, lam: float) -> Column:
    """Box-Cox transform of 1 + c; NULL below -1."""
    if lam == 0:
        return F.when(c >= -1, F.log1p(c))
    return F.when(c >= -1, (F.pow(c + 1.0, lam) - 1.0) / lam)


def month_of_period(period: Column, base: int = 0) -> Column:
    """Month of year of a monthly period number (period 0 is January)."""
    return F.pmod(period, F.lit(12)) + F.lit(base)


def days_in_month(month0: Column) -> Column:
    """Days in a 0-based month (fixed table, no leap years)."""
    return F.element_at(F.array(*[F.lit(d) for d in DAYS_IN_MONTH]), month0 + 1)
