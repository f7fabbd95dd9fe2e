"""Eligibility: which rows have expired, and which of them something protects.

Everything here is a filter, a semi join or an anti join.  Two habits keep
the plans cheap and exact at any size:

* Guards are reduced to distinct keys before they meet the candidates, so
  the shuffle moves one row per protecting key, not one per protecting row,
  and several guards become one union and one anti join.
* NULL join keys never match.  ``unmatched`` replaces a NULL key by a hash
  of its row and excludes it from matching, so a column that is NULL in a
  third of the rows cannot pile those rows onto one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunset.functions.dates import ts


class Guard(NamedTuple):
    """Rows of ``df`` satisfying ``predicate`` protect the entity named in ``key``."""

    df: DataFrame
    key: str
    predicate: Column | None = None


def owner_guard(df: DataFrame, owner_type: int, date_col: str, limit: datetime,
                key: str = "object_id", type_col: str = "object_type_id") -> Guard:
    """Rows of one owner type dated on or after ``limit`` protect their owner.

    A NULL date is not recent, so it protects nothing.
    """
    return Guard(df, key, (F.col(type_col) == owner_type) & (F.col(date_col) >= ts(limit)))


def older_than(df: DataFrame, date: str | Column, limit: datetime) -> DataFrame:
    """Rows whose date is before ``limit``; a NULL date is never old."""
    c = F.col(date) if isinstance(date, str) else date
    return df.where(c < ts(limit))


def guard_keys(guards: Iterable[Guard], name: str = "key") -> DataFrame:
    """The distinct keys protected by any guard, as one column ``name``."""
    parts = []
    for g in guards:
        rows = g.df if g.predicate is None else g.df.where(g.predicate)
        parts.append(rows.select(F.col(g.key).alias(name)).where(F.col(name).isNotNull()))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.distinct()


def without_guards(df: DataFrame, key: str, guards: Sequence[Guard]) -> DataFrame:
    """Rows of ``df`` whose ``key`` no guard protects."""
    if not guards:
        return df
    keys = guard_keys(guards, "__guard_key")
    return df.join(keys, df[key] == keys["__guard_key"], "left_anti")


def with_guards(df: DataFrame, key: str, guards: Sequence[Guard]) -> DataFrame:
    """Rows of ``df`` whose ``key`` some guard protects."""
    keys = guard_keys(guards, "__guard_key")
    return df.join(keys, df[key] == keys["__guard_key"], "left_semi")


def unmatched(df: DataFrame, other: DataFrame, on: str | Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of ``df`` that match no row of ``other``, one rule per pair of columns.

    ``on`` is a column name shared by both sides, or ``[(left_col, right_col), ...]``;
    a row is dropped when any one pair matches.  Equality is exact and NULL
    matches nothing, so rows whose key is NULL are kept.  The right side is
    reduced to distinct non-NULL values first.

    NULL keys would all hash to one shuffle partition, so a column that is
    NULL in a third of the rows would pile that third onto one task.  Each
    NULL is therefore replaced by a salt and the join key carries a "was
    NULL" flag that the right side never has: those rows spread over all
    partitions, can never match, and the input is read once.  The salt hashes
    the input partition's number with the join columns, which are read
    anyway, so column pruning still reaches the scan and a retried task
    computes the same salt.
    """
    pairs = [(on, on)] if isinstance(on, str) else list(on)
    result = df
    row_hash = F.xxhash64(F.spark_partition_id(), *[F.col(left) for left, _ in pairs])
    for left_col, right_col in pairs:
        key_type = df.schema[left_col].dataType
        values = (
            other.select(F.col(right_col).alias("__match")).where(F.col("__match").isNotNull()).distinct()
            .withColumn("__null", F.lit(False))
        )
        spread = F.coalesce(F.col(left_col), row_hash.cast(key_type))
        keyed = result.withColumn("__key", spread).withColumn("__isnull", F.col(left_col).isNull())
        kept = keyed.join(
            values, (keyed["__key"] == values["__match"]) & (keyed["__isnull"] == values["__null"]), "left_anti"
        )
        result = kept.drop("__key", "__isnull")
    return result


def not_in_fail_safe(df: DataFrame, col: str, holds: DataFrame, hold_col: str) -> DataFrame:
    """SQL ``col NOT IN (SELECT hold_col FROM holds)``, NULL-aware.

    When the hold list contains a NULL, ``NOT IN`` is never true and nothing
    is selected: a broken hold list fails safe.  A plain anti join would
    instead select everything not explicitly held.

    Written as an equi anti join plus a one-row summary of the hold list
    (its size and whether it holds a NULL), so no nested-loop join appears.
    """
    summary = holds.agg(
        F.count(F.lit(1)).alias("__holds"),
        F.count_if(F.col(hold_col).isNull()).alias("__null_holds"),
    )
    kept = unmatched(df, holds, [(col, hold_col)])
    return (
        kept.crossJoin(F.broadcast(summary))
        .where((F.col("__holds") == 0) | ((F.col("__null_holds") == 0) & F.col(col).isNotNull()))
        .drop("__holds", "__null_holds")
    )
