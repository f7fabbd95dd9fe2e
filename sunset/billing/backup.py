"""The subscription-line backup: may it be dropped?

``subscription_invoice_detail_1`` is an old copy of
``subscription_invoice_detail``.  The main table's key is unique; the copy
repeats some.  These reports say how the two overlap, what money only the
copy still holds, whether shared rows still agree, and what dropping the
copy would free.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunset.billing.common import billing_tables
from sunset.functions.dates import first_date, ts
from sunset.functions.numbers import pct
from sunset.functions.rows import labelled_rows
from sunset.operators import reconcile
from sunset.sources.tables import TableSet

MAIN = "subscription_invoice_detail"
BACKUP = "subscription_invoice_detail_1"
KEY = "subscription_invoice_detail_id"
COLUMNS = [KEY, "subscription_id", "invoice_detail_id", "amount", "created_on", "updated_on"]


def _overlap_rows(counts: DataFrame) -> DataFrame:
    return labelled_rows(
        counts,
        [("relationship", "string"), ("record_count", "long"), ("pct_of_backup", "double")],
        [
            ["both", F.col("both"), pct("both", "backup_rows")],
            ["backup_only", F.col("backup_only"), pct("backup_only", "backup_rows")],
            ["main_only", F.col("main_only"), None],
        ],
    )


def key_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Rows in both tables (matching pairs), only in the backup, and only in the main table."""
    t = billing_tables(spark, base)
    return _overlap_rows(reconcile.overlap_counts(t[MAIN], t[BACKUP], [KEY]))


def composite_key_overlap(spark: SparkSession, base: str) -> DataFrame:
    """The same overlap on the non-unique pair (subscription_id, invoice_id)."""
    t = billing_tables(spark, base)
    return _overlap_rows(reconcile.overlap_counts(t[MAIN], t[BACKUP], ["subscription_id", "invoice_id"]))


def _status(t: TableSet) -> DataFrame:
    return reconcile.content_status(
        t[MAIN], t[BACKUP], KEY, ["subscription_id", "invoice_detail_id"],
        {"amount": F.lit(0).cast("decimal(18,2)"), "created_on": ts(datetime(1900, 1, 1))},
    )


def content_match(spark: SparkSession, base: str) -> DataFrame:
    """Among key-matched pairs: identical, different and undetermined content."""
    t = billing_tables(spark, base)
    agg = _status(t).agg(
        F.count(F.lit(1)).alias("all"),
        *[F.count_if(F.col("content_status") == s).alias(s) for s in ("identical", "different", "undetermined")],
    )
    return labelled_rows(agg, [("content_status", "string"), ("record_count", "long"), ("percentage", "double")],
                         [[s, F.col(s), pct(s, "all")] for s in ("identical", "different", "undetermined")])


def backup_only_rows(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows only the backup holds, for review."""
    t = billing_tables(spark, base)
    return reconcile.only_in(t[BACKUP], t[MAIN], KEY).select(*COLUMNS).orderBy(
        F.col(KEY).asc_nulls_first(), F.col("amount").asc_nulls_first(), F.col("updated_on").asc_nulls_first()
    ).limit(n)


def backup_only_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Backup-only rows per year of their own date, with the date range in each year."""
    t = billing_tables(spark, base)
    d = first_date("created_on", "updated_on")
    rows = reconcile.only_in(t[BACKUP], t[MAIN], KEY)
    return rows.groupBy(F.year(d).alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("record_count"), F.min(d).alias("earliest"), F.max(d).alias("latest")
    ).orderBy(F.col("year").desc_nulls_last())


def _impact(t: TableSet) -> DataFrame:
    rows = reconcile.only_in(t[BACKUP], t[MAIN], KEY)
    return rows.agg(
        F.count(F.lit(1)).cast("long").alias("unique_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        F.coalesce(F.avg("amount"), F.lit(0)).cast("decimal(22,6)").alias("average_amount"),
        F.coalesce(F.max("amount"), F.lit(0)).cast("decimal(18,2)").alias("max_amount"),
    )


def backup_only_impact(spark: SparkSession, base: str) -> DataFrame:
    """Money only the backup holds: count, sum, mean and maximum amount, and a risk tier."""
    t = billing_tables(spark, base)
    total = F.col("total_amount")
    risk = (
        F.when(F.col("unique_count") == 0, F.lit("NONE"))
        .when(total > 100_000, F.lit("HIGH"))
        .when(total > 10_000, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
    return _impact(t).withColumn("risk", risk)


def backup_drop_decision(spark: SparkSession, base: str) -> DataFrame:
    """Whether the backup may be dropped, from the count and value of rows only it holds."""
    t = billing_tables(spark, base)
    different = _status(t).agg(F.count_if(F.col("content_status") == "different").cast("long").alias("different_count"))
    impact = _impact(t).crossJoin(different)
    total = F.col("total_amount")
    rec = (
        F.when(F.col("unique_count") == 0, F.lit("SAFE TO DELETE"))
        .when(total > 50_000, F.lit("DO NOT DELETE"))
        .when(total > 1_000, F.lit("INVESTIGATE FURTHER"))
        .otherwise(F.lit("MIGRATE FIRST"))
    )
    why = F.concat(
        F.col("unique_count").cast("string"), F.lit(" rows exist only in the backup, holding "),
        total.cast("string"), F.lit(" in amounts; "), F.col("different_count").cast("string"),
        F.lit(" shared rows differ in content"),
    )
    return impact.select(rec.alias("recommendation"), "unique_count", "total_amount", "different_count",
                         why.alias("justification"))


def comparison_summary(spark: SparkSession, base: str) -> DataFrame:
    """Metric rows comparing the main table and the backup, values as text."""
    t = billing_tables(spark, base)
    counts = reconcile.overlap_counts(t[MAIN], t[BACKUP], [KEY])
    d = first_date("created_on", "updated_on")
    ranges = t[MAIN].agg(F.min(d).alias("mo"), F.max(d).alias("mn")).crossJoin(
        t[BACKUP].agg(F.min(d).alias("bo"), F.max(d).alias("bn"))
    )

    def fmt(c: str):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")

    return labelled_rows(
        counts.crossJoin(ranges),
        [("metric", "string"), ("value", "string")],
        [
            ["main_rows", F.col("main_rows")],
            ["backup_rows", F.col("backup_rows")],
            ["both", F.col("both")],
            ["backup_only", F.col("backup_only")],
            ["main_only", F.col("main_only")],
            ["main_oldest", fmt("mo")],
            ["main_newest", fmt("mn")],
            ["backup_oldest", fmt("bo")],
            ["backup_newest", fmt("bn")],
            ["safe_to_drop", F.when(F.col("backup_only") == 0, F.lit("YES")).otherwise(F.lit("NO"))],
        ],
    )


def backup_storage_impact(spark: SparkSession, base: str, backup_mb: float = 11_737.0) -> DataFrame:
    """What dropping the backup frees: its size, and whether the saving is full or partial."""
    t = billing_tables(spark, base)
    rows = t[BACKUP].agg(F.count(F.lit(1)).cast("long").alias("backup_rows"))
    unique = reconcile.only_in(t[BACKUP], t[MAIN], KEY).agg(F.count(F.lit(1)).cast("long").alias("unique_rows"))
    full = F.col("unique_rows") == 0
    savable = F.when(full, F.lit(backup_mb)).otherwise(
        F.round(F.lit(backup_mb) * (F.col("backup_rows") - F.col("unique_rows")) / F.col("backup_rows"), 2)
    )
    return rows.crossJoin(unique).select(
        "backup_rows", "unique_rows", F.lit(backup_mb).cast("double").alias("backup_mb"),
        F.when(full, F.lit("FULL")).otherwise(F.lit("PARTIAL")).alias("savings"),
        savable.cast("double").alias("savable_mb"),
    )


def backup_repeated_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys that the backup holds with different content: how many versions, and the first and last side by side.

    Versions are ordered by their last update, then by the other columns; equal rows are one version.
    """
    order = ("updated_on", "amount", "created_on", "subscription_id", "invoice_detail_id", "invoice_id")
    version = F.struct(*order)  # structs compare column by column, NULLs first
    found = billing_tables(spark, base)["subscription_invoice_detail_1"].select(KEY, *order).distinct().groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"), F.min(version).alias("first"), F.max(version).alias("last")).where("versions > 1")
    shown = ("subscription_id", "invoice_detail_id", "invoice_id", "amount", "created_on", "updated_on")
    return found.select(KEY, "versions", *(F.col(f"{end}.{name}").alias(f"{end}_{name}") for name in shown for end in ("first", "last")))
