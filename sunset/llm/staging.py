"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunset.sources.workdir import new_run_dir

#: Spark's setting to remove a query's shuffle files at its end, instead of when their plan is garbage-collected.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet once and read it back.

    Later steps then start from the written table: they don't repeat the work
    behind it, and neither does a task that runs again after an executor is lost.
    The shuffle files behind the table are of no more use then, and are removed.
    """
    _, folder = new_run_dir(frame.sparkSession, f"llm/{name}")
    settings = frame.sparkSession.conf
    before = settings.get(FREE_SHUFFLES, None)
    settings.set(FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(folder)
    finally:
        settings.unset(FREE_SHUFFLES) if before is None else settings.set(FREE_SHUFFLES, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``frame`` has."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
