"""Exact half-even rounding of ratios.

Rates are ratios of sums. Rounding a binary float quotient sends decimal
ties either way, so these helpers divide exact decimal values with integer
arithmetic and round half to even on the exact quotient. Everything stays a
built-in expression, so it compiles into whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"
# Fractional inputs (durations read back from text) are scaled to integers
# at this many decimal places before dividing.
_FRACTION_DIGITS = 6


def _as_integer(c: Column, scale: int) -> Column:
    if scale == 0:
        return c.cast(_INT)
    return (c.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast(_INT)


def ratio(num: Column, den: Column, digits: int, *, scale_by: int = 1,
          fractional: bool = False) -> Column:
    """``scale_by * num / den`` rounded half-even to ``digits`` decimals, as double.

    A zero or null denominator gives 0. Set ``fractional`` when ``num`` or
    ``den`` may hold fractions (up to six decimals are kept).
    """
    s = _FRACTION_DIGITS if fractional else 0
    n = _as_integer(num, s) * F.lit(scale_by * 10**digits).cast(_INT)
    d = _as_integer(den, s)
    n, d = F.when(d < 0, -n).otherwise(n), F.when(d != 0, F.abs(d))
    # Without its remainder the division is exact, and rounds down. No step hangs on a
    # condition, so that generated code computes each once and stays short enough to be compiled.
    r = F.pmod(n, d)
    q = ((n - r) / d).cast(_INT)
    q = q + (r + r + F.abs(q % 2) > d).cast(_INT)
    return F.coalesce(q.cast("double") / F.lit(float(10**digits)), F.lit(0.0))


def pct(num: Column, den: Column, digits: int = 2, **kw) -> Column:
    """Percentage ``100 * num / den`` rounded half-even, 0 on a zero denominator."""
    return ratio(num, den, digits, scale_by=100, **kw)


def capped(c: Column, cap: float = 100.0) -> Column:
    """``least(c, cap)`` with null treated as 0 first (least skips nulls)."""
    return F.least(F.coalesce(c, F.lit(0.0)), F.lit(cap))


def round_money(c: Column, digits: int = 2) -> Column:
    """Round an exact decimal amount half-even and return it as double."""
    return F.bround(c, digits).cast("double")
