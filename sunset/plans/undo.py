"""Undoing one earlier purge from its archive, by its run id alone.

A purge keeps the rows it deleted in its run folder.  Undoing it puts them back
beside the rows that are there now, so purges that ran later stand.  The result
goes to a new location; the archive and the current tables stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunset.plans.engine import logged_parts, read_half, read_log
from sunset.sources.workdir import job_names, new_run_dir


class UnknownRun(LookupError):
    """No purge, or more than one, has the run id."""


class IncompleteArchive(RuntimeError):
    """An archive does not hold all rows that its run logged as deleted."""


def run_folder(spark: SparkSession, run_id: str) -> str:
    """The folder of the one purge with this run id, whichever job it was."""
    folders = [new_run_dir(spark, job, run_id)[1] for job in job_names(spark)]
    found = [folder for folder in folders if logged_parts(spark, folder)]
    if len(found) != 1:
        raise UnknownRun(f"{len(found)} purges have the run id {run_id!r}")
    return found[0]


def undo_run(spark: SparkSession, run_id: str, current: Mapping[str, DataFrame], keys: Mapping[str, str]) -> dict[str, DataFrame]:
    """Put back what run ``run_id`` deleted; returns every table of ``current`` as it is then.

    ``keys`` names each table's key column.  Archived rows whose key is present
    are not added again, so undoing a run twice changes nothing.  All archives are
    checked against the run's log before anything is written.
    """
    folder = run_folder(spark, run_id)
    logged = read_log(spark, folder).groupBy("table_name").agg(F.sum("records_deleted").alias("deleted")).collect()
    archives = {}
    for table, deleted in logged:
        if table not in current:
            raise KeyError(f"run {run_id} deleted from {table}, which is not among the current tables")
        if not deleted:
            continue
        archives[table] = read_half(spark, folder, "archive", table, current[table].schema)
        held = archives[table].count()
        if held != deleted:
            raise IncompleteArchive(f"the archive of {table} in run {run_id} holds {held} of {deleted} rows")
    _, target = new_run_dir(spark, "undo")
    restored = dict(current)
    for table, archive in archives.items():
        present = current[table].select(F.col(keys[table]).alias("__present"))
        back = archive.join(present, archive[keys[table]] == present["__present"], "left_anti")
        current[table].unionByName(back).write.parquet(f"{target}/{table}")
        restored[table] = spark.read.parquet(f"{target}/{table}")
    return restored
