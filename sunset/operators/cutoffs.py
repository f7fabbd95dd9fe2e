"""ID cutoffs and their safety checks.

An ascending key stands in for time: everything at or below a cutoff is
taken to be old.  Keys do not follow time exactly, so every cutoff comes
with a check that counts the rows the cutoff would wrongly cover.

Each cutoff is one global aggregate (partial aggregates on every task, a
single-row final), and a check against a cutoff joins the table to that
one-row result by broadcast, which is safe at any size because the
broadcast side is always exactly one row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunset.functions.dates import ts


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_expired(df: DataFrame, id_col: str, date: str | Column, limit: datetime) -> DataFrame:
    """Highest ID of an old row (inclusive cutoff, 0 when none) and the number of old rows.

    Columns: cutoff_id, inclusive, cutoff_date, candidates.
    """
    old = _c(date) < ts(limit)
    return df.agg(
        F.coalesce(F.max(F.when(old, F.col(id_col))), F.lit(0)).cast("long").alias("cutoff_id"),
        F.count_if(old).cast("long").alias("candidates"),
    ).select(
        "cutoff_id",
        F.lit(True).alias("inclusive"),
        ts(limit).alias("cutoff_date"),
        "candidates",
    )


def first_retained(df: DataFrame, id_col: str, date: str | Column, limit: datetime) -> DataFrame:
    """Lowest ID of a recent row as an exclusive cutoff, with the rows below it.

    With no recent row the cutoff is ``max(id) + 1`` (1 for an empty table),
    which would cover every row, so ``deletes_nothing`` is set and ``below``
    is 0: a purge must then delete nothing.
    Columns: cutoff_id, inclusive, cutoff_date, below, total, deletes_nothing.
    """
    recent = _c(date) >= ts(limit)
    bounds = df.agg(
        F.min(F.when(recent, F.col(id_col))).alias("__first"),
        F.max(F.col(id_col)).alias("__max"),
    ).select(
        F.coalesce("__first", F.coalesce("__max", F.lit(0)) + 1).cast("long").alias("cutoff_id"),
        F.col("__first").isNull().alias("deletes_nothing"),
    )
    counts = df.join(F.broadcast(bounds), how="cross").agg(
        F.count_if(F.col(id_col) < F.col("cutoff_id")).alias("__below"),
        F.count(F.lit(1)).alias("total"),
    )
    return bounds.crossJoin(counts).select(
        "cutoff_id",
        F.lit(False).alias("inclusive"),
        ts(limit).alias("cutoff_date"),
        F.when(F.col("deletes_nothing"), F.lit(0)).otherwise(F.col("__below")).cast("long").alias("below"),
        F.col("total").cast("long").alias("total"),
        "deletes_nothing",
    )


def max_key(df: DataFrame, id_col: str, name: str = "cutoff_id") -> DataFrame:
    """Highest key of a candidate set as an inclusive cutoff (0 when empty), and its size."""
    return df.agg(
        F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias(name),
        F.count(F.lit(1)).cast("long").alias("candidates"),
    )


def count_at_or_below(df: DataFrame, id_col: str, cutoff: DataFrame, predicate: Column | None = None,
                      cutoff_col: str = "cutoff_id", name: str = "violations") -> DataFrame:
    """Rows with ``id <= cutoff`` (and ``predicate``): the rows a cutoff would wrongly cover.

    Returns the cutoff row with one more column, ``name``.
    """
    cond = F.col(id_col) <= F.col(cutoff_col)
    if predicate is not None:
        cond = cond & predicate
    hits = df.join(F.broadcast(cutoff.select(cutoff_col)), how="cross").agg(
        F.count_if(cond).cast("long").alias(name)
    )
    return cutoff.crossJoin(hits)


def verdict(count_col: str, safe: str = "SAFE", unsafe: str = "DANGER") -> Column:
    return F.when(F.col(count_col) == 0, F.lit(safe)).otherwise(F.lit(unsafe))
