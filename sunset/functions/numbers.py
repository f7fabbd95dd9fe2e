"""Shares and formatted counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(part: str | Column, whole: str | Column) -> Column:
    """``round(part * 100 / whole, 2)`` as a double, NULL when ``whole`` is 0 or NULL.

    Counts are integers, so the half-up rounding is done exactly in integer
    arithmetic: floor((200 * 100 * part + whole) / (2 * whole)) hundredths.
    That gives the same answer as decimal arithmetic at any table size and
    never divides by zero (ANSI mode would raise).
    """
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    hundredths = F.floor((p * F.lit(20000) + w) / (w * F.lit(2)))
    return F.when(w != 0, hundredths / F.lit(100.0)).cast("double")


def thousands(count: str | Column) -> Column:
    """An integer count written with a comma every three digits, e.g. ``1,234,567``."""
    return F.format_number(_col(count).cast("long"), 0)
