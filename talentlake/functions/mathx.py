"""Numeric helpers with explicit null and zero handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentlake.functions.text import col_of


def safe_div(num, den) -> Column:
    """num / den, null when den is null or 0 (ANSI mode would raise)."""
    num, den = col_of(num), col_of(den)
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num.cast("double") / den)


def clamp(c, lo: float, hi: float) -> Column:
    """Bound to [lo, hi]; null stays null (``least``/``greatest`` would skip it)."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def round_half_up(c, scale: int = 0) -> Column:
    """Round half away from zero (Spark ``round`` is HALF_UP on the decimal value)."""
    return F.round(col_of(c), scale)


def growth_pct(curr, prev) -> Column:
    """(curr - prev) / prev * 100 when prev > 0, else null."""
    curr, prev = col_of(curr), col_of(prev)
    return F.when(prev > 0, (curr - prev).cast("double") / prev * 100.0)
