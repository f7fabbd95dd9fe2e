"""An archive tier for invoice lines: live lines, a yearly archive, and lines to delete once that is approved."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunset.billing.common import limit
from sunset.billing.lines import own_date
from sunset.billing.schema import AS_OF
from sunset.billing.units import UNIT, held_units
from sunset.functions.dates import is_zero_date, ts
from sunset.sources.tables import TableSet
from sunset.sources.workdir import new_run_dir

#: Lines stay live for so many years and in the archive until they are so old.
LIVE_YEARS, ARCHIVE_YEARS = 3, 7

#: Subscription lines are moved before the invoice lines that they belong to.
ARCHIVED_TABLES = ("subscription_invoice_detail", "invoice_detail")


class LinesLost(RuntimeError):
    """The written lines aren't those of the input."""


def held_invoices(t: TableSet) -> DataFrame:
    """Distinct invoices with a bill for a metering unit under legal hold."""
    return t["sm_bill"].join(held_units(t["community_logical_unit_attribute"]), UNIT, "left_semi").select("invoice_id").distinct()


def tiered_lines(t: TableSet, as_of: datetime = AS_OF) -> dict[str, DataFrame]:
    """Both line tables with ``tier`` (keep, archive or delete) and ``year`` of the line's own date.

    Undated and zero-dated lines and those of held invoices are kept.  A subscription line follows its invoice line.
    """
    lines, held = t["invoice_detail"], held_invoices(t).select(F.col("invoice_id").alias("__held"))
    date = own_date()
    dated = F.when(~is_zero_date(date), date)
    tier = (F.when(F.col("__held").isNotNull() | dated.isNull() | (dated >= ts(limit(LIVE_YEARS, as_of))), "keep")
            .when(dated >= ts(limit(ARCHIVE_YEARS, as_of)), "archive").otherwise("delete"))
    joined = lines.join(held, lines["invoice_id"] == held["__held"], "left")
    tiered = joined.select(*lines.columns, tier.alias("tier"), F.year(dated).alias("year"))

    subscriptions = t["subscription_invoice_detail"]
    parents = tiered.where(F.col("invoice_detail_id").isNotNull()).groupBy(F.col("invoice_detail_id").alias("__line")).agg(
        F.max(F.struct(F.col("tier") == "keep", F.col("tier") == "archive", "tier", "year")).alias("__parent"))
    followed = subscriptions.join(parents, subscriptions["invoice_detail_id"] == parents["__line"], "left").select(
        *subscriptions.columns, F.coalesce("__parent.tier", F.lit("keep")).alias("tier"), F.col("__parent.year").alias("year"))
    return {"subscription_invoice_detail": followed, "invoice_detail": tiered}


def archive_lines(spark: SparkSession, t: TableSet, as_of: datetime = AS_OF, approved: bool = False, run_id: str | None = None) -> tuple[str, DataFrame]:
    """Write every line to its place; returns the folder and the counts per table, tier and year.

    Each table is split in one pass into ``<table>/place=live``, ``place=archive`` (a folder for each year) and, only if the
    run is ``approved``, ``place=deleted``, which holds what the live table then lacks.  Without approval lines
    to delete stay live.  The written rows are counted against the input.
    """
    _, folder = new_run_dir(spark, "line_archive", run_id)
    place = F.when(F.col("tier") == "archive", "archive").when((F.col("tier") == "delete") & F.lit(approved), "deleted").otherwise("live")
    tiered, counts = tiered_lines(t, as_of), None
    for name in ARCHIVED_TABLES:
        target = f"{folder}/{name}"
        split = tiered[name].withColumn("place", place).withColumn("archive_year", F.when(F.col("place") == "archive", F.col("year")))
        split.write.mode("overwrite").partitionBy("place", "archive_year").parquet(target)
        written = split.sparkSession.read.schema(split.schema).parquet(target)
        found = written.groupBy("tier", "year").agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
        found = spark.createDataFrame(found.collect(), found.schema)  # one row for each year and tier
        if (found.agg(F.sum("rows")).first()[0] or 0) != t[name].count():
            raise LinesLost(f"{target} doesn't hold each line of {name} once")
        found = found.select(F.lit(name).alias("table_name"), "tier", "year", "rows", "amount")
        counts = found if counts is None else counts.unionByName(found)
    return folder, counts


def invoice_line_archive_job(spark: SparkSession, base: str, as_of: datetime = AS_OF, approved: bool = False, run_id: str | None = None) -> DataFrame:
    """Split invoice lines and their subscription lines into live, archived and deletable ones; count them per year."""
    return archive_lines(spark, TableSet(spark, base), as_of, approved, run_id)[1]
