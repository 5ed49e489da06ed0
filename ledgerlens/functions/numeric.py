"""Numeric expressions that keep NULL semantics explicit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def clip(c: Column | str, lo: Column | float | None, hi: Column | float | None) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (unlike greatest/least, which skip NULL)."""
    col = _c(c).cast("double")
    out = col
    if lo is not None:
        lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
        out = F.when(col < lo_c, lo_c).otherwise(out)
    if hi is not None:
        hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
        out = F.when(col > hi_c, hi_c).otherwise(out)
    return F.when(col.isNotNull(), out)


def equal_width_bin(c: Column | str, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of equal width between lo and hi; hi itself falls in the last bin."""
    col = _c(c).cast("double")
    width = (hi - lo) / F.lit(bins)
    raw = F.floor((col - lo) / width).cast("int") + 1
    return F.when(col.isNotNull(), F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
