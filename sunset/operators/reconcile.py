"""Reconciling a table with a backup copy of it.

The questions are set operations on a key: rows in both, rows only in the
backup (what dropping it would lose), rows only in the main table, and
whether matched rows still agree.  Keys may repeat on either side, so
overlap counts *pairs* of matching rows.  Each side is first reduced to one
row per key with its multiplicity, and the two reduced sides meet in one
full outer join, co-partitioned on the key: a key repeated a million times
is still one row in the join, and ``both`` is the sum of the products.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def overlap_counts(main: DataFrame, backup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``both`` (matching pairs), ``backup_only``, ``main_only``, ``backup_rows``, ``main_rows``.

    A row with a NULL in any key part matches nothing and counts as
    ``*_only`` on its side.
    """
    keys = list(keys)

    def side(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        keyed = df.where(~_any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
        nulls = df.agg(F.count_if(_any_null(keys)).alias(f"{name}_null"))
        return keyed, nulls

    m, m_null = side(main, "nm")
    b, b_null = side(backup, "nb")
    joined = m.join(b, keys, "full_outer")
    agg = joined.agg(
        F.coalesce(F.sum(F.col("nm") * F.col("nb")), F.lit(0)).alias("__both"),
        F.coalesce(F.sum(F.when(F.col("nm").isNull(), F.col("nb"))), F.lit(0)).alias("__b_only"),
        F.coalesce(F.sum(F.when(F.col("nb").isNull(), F.col("nm"))), F.lit(0)).alias("__m_only"),
        F.coalesce(F.sum("nb"), F.lit(0)).alias("__b_rows"),
        F.coalesce(F.sum("nm"), F.lit(0)).alias("__m_rows"),
    )
    return agg.crossJoin(m_null).crossJoin(b_null).select(
        F.col("__both").cast("long").alias("both"),
        (F.col("__b_only") + F.col("nb_null")).cast("long").alias("backup_only"),
        (F.col("__m_only") + F.col("nm_null")).cast("long").alias("main_only"),
        (F.col("__b_rows") + F.col("nb_null")).cast("long").alias("backup_rows"),
        (F.col("__m_rows") + F.col("nm_null")).cast("long").alias("main_rows"),
    )


def only_in(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` (repeats kept) whose ``key`` does not occur in ``other``."""
    ids = other.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull())
    return df.join(ids, df[key] == ids["__k"], "left_anti")


def content_status(main: DataFrame, backup: DataFrame, key: str, exact: Sequence[str],
                   defaults: Mapping[str, Column]) -> DataFrame:
    """Every (main, backup) pair with equal ``key``, labelled by content.

    ``exact`` columns must be equal (a NULL makes the answer unknown);
    ``defaults`` columns are compared after replacing NULL by the default.
    The label is ``identical`` when the test is true, ``different`` when it is
    false and ``undetermined`` when it is unknown.
    """
    cols = list(exact) + list(defaults)
    m = main.select(F.col(key).alias("__k"), *[F.col(c).alias(f"m_{c}") for c in cols])
    b = backup.select(F.col(key).alias("__k"), *[F.col(c).alias(f"b_{c}") for c in cols])
    test = F.lit(True)
    for c in exact:
        test = test & (F.col(f"m_{c}") == F.col(f"b_{c}"))
    for c, d in defaults.items():
        test = test & (F.coalesce(F.col(f"m_{c}"), d) == F.coalesce(F.col(f"b_{c}"), d))
    return m.join(b, "__k").select(
        F.col("__k").alias(key),
        F.when(test, F.lit("identical")).when(~test, F.lit("different")).otherwise(F.lit("undetermined"))
        .alias("content_status"),
    )
