"""What purges leave behind: rows that lost their parent, and undoing a run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunset.billing.common import billing_tables
from sunset.billing.purges import ALL_TABLES, COMMUNITY_TABLES, DELETE_ORDER, combined_plan, community_plan, orphan_plan
from sunset.billing.schema import AS_OF, INVOICE, KEY
from sunset.plans.engine import Plan, PurgeRun, flag_deleted
from sunset.plans.undo import undo_run
from sunset.sources.tables import TableSet

_OF_INVOICE, _OF_CONTACT = f"object_type_id = {INVOICE}", f"object_type_id <> {INVOICE}"

#: Every link that a purge can break: child table and column, parent table and column, and the rows that it holds for.
AUDITED_LINKS: tuple[tuple[str, str, str, str, str], ...] = (
    ("tenant", "contact_id", "contact", "contact_id", "true"),
    *((child, "object_id", "contact", "contact_id", _OF_CONTACT)
      for child in ("tenant", "invoice", "journal_entry", "note", "email", "invoice_detail")),
    ("invoice_detail", "object_id", "invoice", "invoice_id", _OF_INVOICE),
    *((child, "invoice_id", "invoice", "invoice_id", "true") for child in ("invoice_detail", "sm_bill", "subscription_invoice_detail")),
    ("invoice", "journal_entry_id", "journal_entry", "journal_entry_id", "true"),
    ("sm_bill", "tenant_id", "tenant", "tenant_id", "true"),
    ("subscription_invoice_detail", "invoice_detail_id", "invoice_detail", "invoice_detail_id", "true"),
    ("sm_usage", "reading_id", "reading", "reading_id", "true"),
    ("sm_usage", "guid", "reading", "guid", "true"),
)

#: Rows of a large table that one task audits.  Spark sizes tasks by compressed bytes, and in those ids take very few.
TASK_ROWS = 500_000

AUDIT_DDL = "child_table string, child_column string, parent_table string, orphans_before long, orphans_after long, new_orphans long"


def orphan_audit(t: TableSet, plan: Plan, lost_path: str, parallel: int = 4) -> DataFrame:
    """Per link, the rows without a parent before and after ``plan``, and those that lose theirs by it.

    The keys of the latter are written to ``lost_path``, partitioned by link.  Children are
    counted per link value before they meet their parents, so a parent with very many
    children is one row.  Each link has jobs of its own: in one union of all links,
    Spark may give a whole link to one task.
    """
    sizes = {name: t[name].count() for name in plan.tables}

    def flagged(table: str) -> DataFrame:
        if table not in plan.tables:
            return t[table].withColumn("deleted", F.lit(False))
        rows, planned, tasks = t[table], plan.tables[table], sizes[table] // TASK_ROWS
        if tasks > t.spark.sparkContext.defaultParallelism:
            # of two sides of a join, the one with more partitions sets the number for both
            rows = rows.repartition(max(tasks, int(t.spark.conf.get("spark.sql.shuffle.partitions"))), planned.key)
        return flag_deleted(rows, planned)

    def audit(link: tuple[str, str, str, str, str]) -> tuple:
        child, column, parent, key, holds = link
        rows = flagged(child).where(holds).where(F.col(column).isNotNull())
        rows = rows.select(F.col(KEY[child]).alias("child_key"), F.col(column).alias("value"), "deleted")
        parents = flagged(parent).where(F.col(key).isNotNull()).groupBy(F.col(key).alias("value")).agg(F.bool_or(~F.col("deleted")).alias("stays"))
        per_value = rows.groupBy("value").agg(F.count("*").alias("before"), F.count_if(~F.col("deleted")).alias("after"))
        missing, gone = F.col("stays").isNull(), ~F.col("stays")
        found = per_value.join(parents, "value", "left").agg(*(
            F.coalesce(F.sum(F.when(when, F.col(number))), F.lit(0)).cast("long") for when, number in (
                (missing, "before"), (missing | gone, "after"), (gone, "after")))).first()
        left = rows.where(~F.col("deleted")).join(parents.where(gone), "value", "left_semi").select("child_key")
        left.write.mode("overwrite").parquet(f"{lost_path}/child_table={child}/child_column={column}/parent_table={parent}")
        return child, column, parent, *found

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        counts = list(pool.map(audit, AUDITED_LINKS))
    return t.spark.createDataFrame(counts, AUDIT_DDL)


def purge_orphan_audit(spark: SparkSession, base: str, as_of: datetime = AS_OF, run_id: str | None = None) -> DataFrame:
    """For each link between the tables, how many rows a full cleanup leaves without their parent."""
    t = billing_tables(spark, base)
    run = PurgeRun(spark, "orphan_audit", {name: t[name] for name in ALL_TABLES}, DELETE_ORDER, run_id, max_pct=None)
    plan = run.freeze(combined_plan(t, "all", as_of, run))
    return orphan_audit(t, plan, run.path("new_orphans"))


def undo_purge_run(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Purge retired communities, then orphans; undo the first purge in a later session while the second stands."""
    t = billing_tables(spark, base)
    first = PurgeRun(spark, "community_purge", t, DELETE_ORDER, max_pct=None)
    by_first, _ = first.execute(community_plan(t, as_of, first.freezer("communities")), COMMUNITY_TABLES)
    left = {name: first.survivors(name) for name in COMMUNITY_TABLES}
    second = PurgeRun(spark, "orphan_purge", left, DELETE_ORDER, max_pct=None)
    by_second, _ = second.execute(orphan_plan(left), ["email", "note"])

    later = spark.newSession()
    before = PurgeRun(later, "community_purge", billing_tables(later, base), DELETE_ORDER, first.run_id)
    after = PurgeRun(later, "orphan_purge", {name: before.survivors(name) for name in COMMUNITY_TABLES}, DELETE_ORDER, second.run_id)
    current = {name: after.survivors(name) for name in COMMUNITY_TABLES}
    restored = undo_run(later, first.run_id, current, KEY)

    second_deleted = {r.table_name: r.rows_deleted for r in by_second.collect()}
    rows = []
    for r in by_first.collect():
        final = restored[r.table_name].count()
        rows.append((r.table_name, r.rows_before, r.rows_deleted, second_deleted.get(r.table_name, 0),
                     final - current[r.table_name].count(), final))
    return spark.createDataFrame(
        rows, "table_name string, rows_before long, deleted_by_a long, deleted_by_b long, rows_restored long, rows_after long")
