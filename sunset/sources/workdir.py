"""Where jobs write.

Jobs write their frozen keys, archives, survivors and logs under the shared
folder the session names in ``spark.checkpoint.dir``.  That folder must be
visible to every executor and survive the loss of any of them.  The setting is
read as it stands, without the random subfolder that Spark adds to it in each
session, so a later application with the same setting finds the runs of an earlier
one.  The first job of an application settles the folder for all its sessions.  Only a local-mode session with no setting gets a fresh private folder; on
a cluster an unset folder is an error, never a silent machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SETTING = "spark.checkpoint.dir"

_settled: dict[str, str] = {}  # by application id


def work_root(spark: SparkSession) -> str:
    """The shared working folder, the same for every session of an application."""
    context = spark.sparkContext
    if context.applicationId in _settled:
        return _settled[context.applicationId]
    root = spark.conf.get(SETTING, None)
    if not root and not context.master.startswith("local"):
        raise RuntimeError(f"{SETTING} is not set: jobs need a shared folder that every executor can reach")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="sunset-work-"))
    return _settled.setdefault(context.applicationId, (root or context.getCheckpointDir()).rstrip("/"))


def new_run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> tuple[str, str]:
    """``(run_id, folder)`` for one run of ``job``; a new run id when none is given."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return run_id, f"{work_root(spark)}/sunset/{job}/{run_id}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads; other errors are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` was finished; a folder left by a stopped write doesn't count."""
    return exists(spark, f"{path}/_SUCCESS")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is there and is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return exists(spark, path) and place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder, none if it isn't there."""
    if not exists(spark, folder):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return sorted(entry.getPath().getName() for entry in place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place))


def job_names(spark: SparkSession) -> list[str]:
    """The jobs that have run folders here."""
    return children(spark, f"{work_root(spark)}/sunset")
