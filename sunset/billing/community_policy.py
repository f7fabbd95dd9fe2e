"""The full policy for retired communities: tenancy, batch and legal-hold guards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunset.billing.common import limit
from sunset.billing.purges import COMMUNITY_LINKS, about, protecting_tenancies, retired_communities
from sunset.billing.schema import AS_OF, CONTACT_YEARS, KEY
from sunset.functions.dates import ts
from sunset.plans.cascade import cascade, deletion_stages
from sunset.plans.engine import PurgeRun
from sunset.sources.links import Link
from sunset.sources.tables import TableSet
from sunset.sources.workdir import committed

POLICY_TABLES = ("contact", "tenant", "contact_batch", "community_logical_unit_attribute", "note", "email", "email_attachment")
POLICY_KEYS = KEY | {"contact_batch": "contact_batch_id", "email_attachment": "email_attachment_id"}
POLICY_LINKS = (
    *COMMUNITY_LINKS,
    Link("contact_batch", "contact_id", "contact", "contact_id"),
    Link("email_attachment", "email_id", "email", "email_id"),
)


def guarded_communities(t: TableSet, candidates: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """``(guard, contact_id)`` for every candidate and each guard that keeps it."""
    batch = t["contact_batch"].where(F.col("batch_created_date") >= ts(limit(CONTACT_YEARS, as_of)))
    held = t["community_logical_unit_attribute"].where(
        (F.lower("logical_unit_attribute_type") == "legal hold") & (F.col("val_integer") == 1))
    guards = (
        ("tenancy", "contact_id", protecting_tenancies(t, as_of).select(F.col("object_id").alias("__kept"))),
        ("recent batch", "contact_id", batch.select(F.col("contact_id").alias("__kept"))),
        ("legal hold", "object_id", held.select(F.col("logical_unit_id").alias("__kept"))),
    )
    kept = None
    for name, column, keys in guards:
        rows = candidates.join(keys, F.col(column) == F.col("__kept"), "left_semi").select(F.lit(name).alias("guard"), "contact_id")
        kept = rows if kept is None else kept.unionByName(rows)
    return kept


def kept_by_guard(run: PurgeRun) -> DataFrame:
    """How many communities each guard kept in a run; one that several guards keep counts for each."""
    return run.spark.read.parquet(run.path("guarded")).groupBy("guard").agg(F.count_distinct("contact_id").alias("communities_kept"))


def community_policy_run(spark: SparkSession, t: TableSet, as_of: datetime = AS_OF,
                         run_id: str | None = None) -> tuple[PurgeRun, DataFrame]:
    """Run the full community policy; returns the run and its counts per table."""
    run = PurgeRun(spark, "community_policy", t, deletion_stages(POLICY_LINKS, POLICY_TABLES), run_id, max_pct=None, about=about(t, as_of) if isinstance(t, TableSet) else None)
    candidates = retired_communities(t, as_of)
    if not committed(spark, run.path("guarded")):
        guarded_communities(t, candidates, as_of).write.mode("overwrite").parquet(run.path("guarded"))
    kept = spark.read.parquet(run.path("guarded")).select("contact_id").distinct()
    roots = {"contact": candidates.join(kept, "contact_id", "left_anti")}
    counts, _ = run.execute(cascade(t, POLICY_KEYS, roots, POLICY_LINKS, run.freezer("communities")), POLICY_TABLES)
    return run, counts


def community_policy_purge(spark: SparkSession, base: str, as_of: datetime = AS_OF, run_id: str | None = None) -> DataFrame:
    """Delete retired communities that no tenancy, recent batch or legal hold keeps, with everything they own."""
    return community_policy_run(spark, TableSet(spark, base, POLICY_TABLES), as_of, run_id)[1]
