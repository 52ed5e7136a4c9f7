"""Numeric bands, ratios and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.text import _col


def bin_numeric(c, bands) -> Column:
    """Label a value by the first matching band; out of range or NULL is NULL.

    ``bands`` is a list of ``(label, low, high, low_closed, high_closed)``;
    ``None`` bounds are open-ended.
    """
    col = _col(c)
    out = None
    for label, lo, hi, lo_closed, hi_closed in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & ((col >= lo) if lo_closed else (col > lo))
        if hi is not None:
            cond = cond & ((col <= hi) if hi_closed else (col < hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def coarsen_rank(c, from_n: int = 10, to_n: int = 5) -> Column:
    """Decile to quintile style coarsening; anything outside 1..from_n is NULL."""
    col = _col(c)
    width = from_n // to_n
    return F.when(col.between(1, from_n), F.ceil(col / F.lit(width)).cast("int"))


def percent_of_baseline(value, *baselines) -> Column:
    """``100 * value / first present baseline``; NULL when missing or zero."""
    base = F.coalesce(*[_col(b) for b in baselines])
    return F.try_divide(F.lit(100.0) * _col(value).cast("double"),
                        F.nullif(base, F.lit(0)).cast("double"))


def floor_at(c, minimum=0) -> Column:
    """Raise values below ``minimum`` to it; NULL stays NULL."""
    col = _col(c)
    return F.when(col < minimum, F.lit(minimum)).otherwise(col)


def rounded_percent(n, denominator, digits: int = 1) -> Column:
    """``100 n / d`` rounded half to even at ``digits`` decimals, from integers.

    Working on the integer quotient and remainder avoids binary floating
    point ties (6.25 rounds to 6.2).  NULL when the denominator is 0 or NULL.
    """
    scale = 10 ** digits
    num = _col(n).cast("long") * (100 * scale)
    den = F.nullif(_col(denominator).cast("long"), F.lit(0))
    r = num % den
    q = ((num - r) / den).cast("long")
    up = (F.lit(2) * r > den) | ((F.lit(2) * r == den) & (q % 2 == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    if digits == 0:
        return rounded.cast("int")
    return rounded.cast("double") / F.lit(float(scale))
