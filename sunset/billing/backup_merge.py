"""Moving what only the backup copy of the subscription lines holds into the main table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunset.sources.tables import read_table
from sunset.sources.workdir import new_run_dir

LINE = "subscription_invoice_detail_id"


class IncompleteMerge(RuntimeError):
    """A backup key is neither in the merged table nor in quarantine, or a main row is missing."""


def missing_versions(main: DataFrame, backup: DataFrame, key: str) -> DataFrame:
    """Backup keys that ``main`` lacks: ``first`` and ``last`` of their different rows, equal if there is one.

    Comparing the least and the greatest whole row tells whether all rows of a key are equal, NULLs included,
    in one aggregation, however often a key is repeated.
    """
    known = main.select(F.col(key).alias("__known"))
    missing = backup.join(known, backup[key] == known["__known"], "left_anti")
    row = F.struct(*backup.columns)
    return missing.groupBy(F.col(key).alias("key")).agg(F.min(row).alias("first"), F.max(row).alias("last"))


def merge_backup(spark: SparkSession, main: DataFrame, backup: DataFrame, key: str, run_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Add to ``main`` each backup row whose key it lacks; returns the merged table and the quarantine.

    The merged table has the columns of ``main`` and ``origin`` (``main`` or ``backup``).  Keys that main has keep
    main's row.  A missing key with contradictory rows isn't added: all its different
    rows go to quarantine.  Both results are written to new places and checked before they are returned.
    """
    _, folder = new_run_dir(spark, "backup_merge", run_id)
    missing_versions(main, backup, key).write.mode("overwrite").parquet(f"{folder}/missing")
    missing = spark.read.parquet(f"{folder}/missing")
    clear = F.col("first").eqNullSafe(F.col("last"))

    contradictory = missing.where(~clear).select(F.col("key").alias("__key"))
    backup.join(contradictory, backup[key] == contradictory["__key"], "left_semi").distinct().write.mode("overwrite").parquet(f"{folder}/quarantine")
    added = missing.where(clear).select("first.*").select(*main.columns, F.lit("backup").alias("origin"))
    main.withColumn("origin", F.lit("main")).unionByName(added).write.mode("overwrite").parquet(f"{folder}/merged")

    merged, quarantine = spark.read.parquet(f"{folder}/merged"), spark.read.parquet(f"{folder}/quarantine")
    placed = merged.select(F.col(key).alias("__placed")).unionByName(quarantine.select(F.col(key).alias("__placed")))
    lost = backup.where(F.col(key).isNotNull()).join(placed, backup[key] == placed["__placed"], "left_anti")
    if not lost.isEmpty() or merged.where("origin = 'main'").count() != main.count():
        raise IncompleteMerge(f"the merge in {folder} lost rows; main and backup are unchanged")
    return merged, quarantine


def backup_merge_job(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """The subscription lines with those that only the backup held, so that the backup can be dropped."""
    main, backup = (read_table(spark, base, name) for name in ("subscription_invoice_detail", "subscription_invoice_detail_1"))
    return merge_backup(spark, main, backup, LINE, run_id)[0]
