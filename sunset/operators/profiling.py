"""Age profiles: how rows spread over time, and what an age limit would remove.

A row's *own date* is the first non-NULL of its date columns.  All
profiles are grouped aggregates with partial aggregation on every task, so
a hot year or month costs one partial row per task, not a hot shuffle key.
Shares of the whole are taken against a one-row total that is broadcast
back, never a window over the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunset.functions.dates import days_until, ts, years_before
from sunset.functions.numbers import pct


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(amount: str | Column) -> Column:
    """Sum of a ``decimal(18,2)`` column, rounded to cents, NULL when every value is NULL."""
    return F.round(F.sum(_c(amount)), 2).cast("decimal(28,2)")


def by_period(df: DataFrame, date: Column, period: Column, name: str, amount: str | None = None,
              share: bool = False, descending: bool = True) -> DataFrame:
    """Rows (and summed amount) per period of ``date``; optional share of all rows."""
    aggs = [F.count(F.lit(1)).cast("long").alias("records")]
    if amount is not None:
        aggs.append(money_sum(amount).alias("total_amount"))
    grouped = df.groupBy(period.alias(name)).agg(*aggs)
    if share:
        # The grouped result has one row per period, so this window is tiny.
        total = F.sum("records").over(Window.partitionBy())
        grouped = grouped.withColumn("percentage", pct(F.col("records"), total))
        cols = [name, "records", "percentage"] + (["total_amount"] if amount is not None else [])
        grouped = grouped.select(*cols)
    order = F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_first()
    return grouped.orderBy(order)


def deletable_at(df: DataFrame, date: Column, horizons: Sequence[int], as_of: datetime) -> DataFrame:
    """For each horizon n, rows whose date is older than ``as_of`` minus n years, plus the total.

    One pass of conditional counts: columns ``total`` and ``d<n>`` per horizon.
    """
    aggs = [F.count(F.lit(1)).alias("total")]
    for n in horizons:
        aggs.append(F.count_if(date < ts(years_before(as_of, n))).alias(f"d{n}"))
    return df.agg(*aggs)


def freshness(df: DataFrame, date: Column, as_of: datetime) -> DataFrame:
    """Rows, oldest and newest date, and whole days from the newest to ``as_of``."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.min(date).alias("oldest"),
        F.max(date).alias("newest"),
    ).withColumn("days_since_newest", days_until("newest", as_of))


def tiers(date: Column, as_of: datetime, keep_years: int, delete_years: int) -> Column:
    """keep / archive / delete by age, ``undated`` when there is no date."""
    return (
        F.when(date.isNull(), F.lit("undated"))
        .when(date >= ts(years_before(as_of, keep_years)), F.lit("keep"))
        .when(date >= ts(years_before(as_of, delete_years)), F.lit("archive"))
        .otherwise(F.lit("delete"))
    )


def key_cardinality(df: DataFrame, keys: Sequence[str], id_col: str | None = None) -> DataFrame:
    """Rows, distinct non-NULL values of each key column, and the ID range, in one pass."""
    aggs = [F.count(F.lit(1)).cast("long").alias("rows")]
    aggs += [F.count_distinct(k).cast("long").alias(k) for k in keys]
    if id_col is not None:
        aggs += [F.min(id_col).alias("min_id"), F.max(id_col).alias("max_id")]
    return df.agg(*aggs)
