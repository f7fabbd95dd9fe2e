"""Cutting a table into ranges of an integer key that hold similar numbers of rows.

Ranges of equal width are uneven wherever keys have gaps or crowd together.  Here the limits come
from quantiles of the keys, and a key with very many rows gets limits on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits looked at for each range that is wanted: the more, the more even the ranges.
LIMITS_PER_RANGE = 4


class KeyRange(NamedTuple):
    """Keys from ``low`` up to, but not including, ``high``; None leaves that end open.  The first range also takes rows without a key."""

    low: int | None
    high: int | None
    rows: int

    def sql(self, key: str) -> str:
        """The range as a condition, for Spark or a database."""
        if self.low is None:
            return "1 = 1" if self.high is None else f"({key} < {self.high} OR {key} IS NULL)"
        return f"{key} >= {self.low}" + ("" if self.high is None else f" AND {key} < {self.high}")


def range_number(key: Column, starts: Sequence[int], first: int = 0) -> Column:
    """How many of the ascending ``starts`` are at or below the key, plus ``first``; found by halving."""
    if not starts:
        return F.lit(first)
    middle = len(starts) // 2
    return F.when(key >= starts[middle], range_number(key, starts[middle + 1 :], first + middle + 1)).otherwise(
        range_number(key, starts[:middle], first))


def _joined(sizes: Sequence[int], capacity: int) -> list[int]:
    """Join neighbours while they fit into ``capacity``; returns where each group starts."""
    starts, held = [0], 0
    for n, size in enumerate(sizes):
        if held and held + size > capacity:
            starts.append(n)
            held = 0
        held += size
    return starts


def balanced_ranges(table: DataFrame, key: str, count: int) -> list[KeyRange]:
    """At most ``count`` ranges of an integer key, in ascending order and none of them empty.

    No range has more than twice the mean (rows / ``count``, rounded up) unless all its rows share one key.
    Two passes read the key column only; what reaches the driver is a few limits for each range.  An empty
    table has one range without rows.
    """
    if count < 1:
        raise ValueError("at least one range is needed")
    limits = LIMITS_PER_RANGE * count
    found = table.agg(F.percentile_approx(key, [n / limits for n in range(1, limits)] or [0.5], 20 * limits)).first()[0] or []
    # a key that several quantiles fall on has many rows: the next key starts a new stretch
    starts = sorted({*found, *(a + 1 for a, b in zip(found, found[1:]) if a == b)})
    sizes = dict(table.groupBy(range_number(F.col(key), starts).alias("stretch")).agg(F.count(F.lit(1))).collect())
    filled = sorted(sizes)
    rows = [sizes[n] for n in filled]
    if not rows:
        return [KeyRange(None, None, 0)]
    low, high = max(*rows, -(-sum(rows) // count)), sum(rows)
    while low < high:  # the smallest capacity that needs no more than ``count`` ranges
        middle = (low + high) // 2
        low, high = (low, middle) if len(_joined(rows, middle)) <= count else (middle + 1, high)
    mean = -(-sum(rows) // count)
    # One key above that capacity's bound must not draw others to it, so the bound also holds beside it.
    groups = _joined(rows, min(low, 2 * mean))
    edges = [None, *(starts[filled[g] - 1] for g in groups[1:]), None]
    ends = [*groups[1:], len(rows)]
    return [KeyRange(edges[n], edges[n + 1], sum(rows[g:end])) for n, (g, end) in enumerate(zip(groups, ends, strict=True))]
