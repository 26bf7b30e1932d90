"""Numeric expressions: clamping, guarded ceilings, ratios and missing-value fills."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ceil9(c: str | Column) -> Column:
    """Ceiling after rounding to nine decimals, so last-bit noise on an exact integer does not
    move the result up by one."""
    return F.ceil(F.round(_col(c), 9))


def clamp_ceil(x: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """``ceil(min(max(x, lo), hi))``; a null bound leaves that side open and a null ``x`` stays
    null (``least`` and ``greatest`` skip nulls, so ``x`` is guarded)."""
    xv = _col(x)
    return F.when(xv.isNull(), F.lit(None).cast("long")).otherwise(
        F.ceil(F.least(F.greatest(xv.cast("double"), _col(lo)), _col(hi))).cast("long")
    )


def smoothed_ratio(a: str | Column, b: str | Column, eps: float = 0.0) -> Column:
    """``a / (b + eps)``; null where either side is null or the divisor is zero."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double") + F.lit(eps))


def fill_missing(c: str | Column, value: float) -> Column:
    """Replace null and NaN by a constant."""
    col = _col(c)
    return F.coalesce(F.nanvl(col.cast("double"), F.lit(value).cast("double")), F.lit(value).cast("double"))


def cast_int(c: str | Column) -> Column:
    """Truncating cast to a 64-bit integer."""
    return _col(c).cast("long")
