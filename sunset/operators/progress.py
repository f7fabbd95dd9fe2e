"""Reading a deletion log: where to resume, how far a purge has come, and how
long it still needs.

The log is append-only with one row per processed key range:
``run_id, table_name, batch_start, batch_end, records_deleted, deleted_at,
execution_time_ms``.  Resume points are scoped to a run, so rows another
run wrote never move this run's position.  Everything here is a grouped
aggregate per table (or per run); the one window function is partitioned
by table, so no task ever holds more than one table's recent rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resume_point(log: DataFrame, table: str, run_ids: Sequence[str]) -> DataFrame:
    """Per run id: the highest range end it logged for ``table`` (0 if none) and the next ID to process."""
    runs = log.sparkSession.createDataFrame([(r,) for r in run_ids], "run_id string")
    ends = log.where(F.col("table_name") == table).groupBy("run_id").agg(F.max("batch_end").alias("__last"))
    return runs.join(ends, "run_id", "left").select(
        "run_id",
        F.coalesce("__last", F.lit(0)).cast("long").alias("last_id"),
        (F.coalesce("__last", F.lit(0)) + 1).cast("long").alias("next_id"),
    )


def progress_report(log: DataFrame) -> DataFrame:
    """Per table: batches, rows deleted, highest ID reached, first and last time, mean duration."""
    return log.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("long").alias("batches"),
        F.sum("records_deleted").cast("long").alias("rows_deleted"),
        F.max("batch_end").cast("long").alias("max_id"),
        F.min("deleted_at").alias("first_at"),
        F.max("deleted_at").alias("last_at"),
        F.avg("execution_time_ms").cast("double").alias("avg_ms"),
    )


def completion_estimate(log: DataFrame, cutoffs: DataFrame, window_seconds: int = 3600,
                        range_width: int = 10_000) -> DataFrame:
    """Seconds left per table from the pace of the last ``window_seconds`` of logged batches.

    ``cutoffs`` has ``(table_name, cutoff)``.  Two estimates: the distance
    to the cutoff over mean rows per batch, times the mean gap between
    batches (NULL when no rows were deleted, no gap exists or nothing is
    recent); and the same distance measured in ranges of ``range_width``.
    """
    now = log.agg(F.max("deleted_at").alias("__now"))
    recent = log.crossJoin(F.broadcast(now)).where(
        F.col("deleted_at") >= F.col("__now") - F.expr(f"INTERVAL {int(window_seconds)} SECONDS")
    )
    w = Window.partitionBy("table_name").orderBy("deleted_at", "batch_end")
    gaps = recent.withColumn(
        "__gap",
        F.unix_timestamp(F.col("deleted_at").cast("timestamp")) -
        F.unix_timestamp(F.lag("deleted_at").over(w).cast("timestamp")),
    )
    pace = gaps.groupBy("table_name").agg(
        F.max("batch_end").cast("long").alias("progress"),
        F.avg("records_deleted").cast("double").alias("avg_rows"),
        F.avg("__gap").cast("double").alias("gap"),
    )
    left = F.col("cutoff") - F.col("progress")
    return pace.join(cutoffs, "table_name").select(
        "table_name", "progress", "avg_rows", "gap",
        F.when((F.col("avg_rows") != 0) & F.col("gap").isNotNull(), left / F.col("avg_rows") * F.col("gap"))
        .cast("double").alias("est_seconds"),
        (left / F.lit(float(range_width)) * F.col("gap")).cast("double").alias("est_seconds_by_range"),
    )
