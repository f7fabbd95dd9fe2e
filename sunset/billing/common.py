"""Shared pieces of the billing preset: loading the tables and the policy limits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunset.billing.schema import (
    AS_OF,
    CONTACT_TYPES,
    TABLES,
)
from sunset.functions.dates import years_before
from sunset.sources.tables import TableSet


def billing_tables(spark: SparkSession, base: str) -> TableSet:
    """The billing tables stored as ``<base>/<name>.parquet``."""
    return TableSet(spark, base, TABLES)


def limit(years: int, as_of: datetime = AS_OF) -> datetime:
    return years_before(as_of, years)


def contact_types(spark: SparkSession) -> DataFrame:
    """The contact type list, a three-row lookup (always broadcast)."""
    return F.broadcast(spark.createDataFrame(list(CONTACT_TYPES), "contact_type_id int, contact_type string"))


def contact_type_name(col: str | Column) -> Column:
    """Type name for a known contact type id, NULL otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(None).cast("string")
    for type_id, name in reversed(CONTACT_TYPES):
        expr = F.when(c == type_id, F.lit(name)).otherwise(expr)
    return expr


def one_row(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def scalar(df: DataFrame, col: str):
    """A single value of a one-row result, for sizing driver-side loops only."""
    return df.select(col).first()[0]
