"""The complete backup that precedes a cleanup."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sunset.billing.schema import TABLES
from sunset.plans.snapshot import Backup
from sunset.sources.tables import TableSet

BACKED_UP = (*TABLES, "email_attachment", "contact_batch", "community_logical_unit", "community_logical_unit_attribute")

#: Restored after every backup to prove that it can be: a table that stays small.
REHEARSED = "contact_batch"


def full_backup_job(spark: SparkSession, base: str, parts: int = 16, run_id: str | None = None) -> DataFrame:
    """Copy and verify all sixteen tables, rehearse a restore, and return each table's parts with their keys and rows."""
    tables = TableSet(spark, base, BACKED_UP)
    backup = Backup(spark, run_id)
    found = backup.take(tables, parts)
    backup.restore(REHEARSED, tables[REHEARSED].schema, f"{backup.folder}/rehearsal/{uuid4().hex[:12]}")
    return found
