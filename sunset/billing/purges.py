"""Purge rules and jobs for the billing tables.

Each rule builds a ``Plan`` (keys per table) from the unchanged input; the
jobs hand plans to ``PurgeRun``, which freezes, caps, archives, rewrites,
verifies and logs.  Rules never see each other's deletions: when several
run together their plans are merged and a row chosen twice is deleted once.

Rules
-----
readings     old (imported over two years ago) and billed neither by guid nor
             by reading_id.
communities  contacts of kind 49 marked Closed or named exactly ``ZY…``, not
             updated for seven years, with no open, zero-dated or recent
             tenancy; plus their tenancies, notes and emails.
accounts     contacts whose tenancies all ended (non-zero) over seven years ago
             and that show no recent activity; plus their tenancies, invoices,
             journal entries, emails, notes, and the invoices' lines, bills and
             subscription lines.
lines        invoice lines whose invoice's bills all fell due, validly, over five
             years ago, and the subscription lines of those lines.
orphans      emails and notes owned as an account by a contact that is gone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunset.billing.common import billing_tables, limit
from sunset.billing.contacts import inactive_account_set
from sunset.billing.readings import purge_keys
from sunset.billing.schema import (
    ACCOUNT,
    AS_OF,
    CLOSED,
    COMMUNITY,
    CONTACT_YEARS,
    KEY,
    LINE_YEARS,
    LINKS,
    MAX_DELETE_PCT,
    READING_YEARS,
    RETIRED_PREFIX,
    TABLES,
    TENANT_CONTACT,
    VALID_FROM,
)
from sunset.functions.dates import is_zero_date, ts
from sunset.functions.numbers import pct
from sunset.functions.text import name_starts_with
from sunset.operators import cutoffs
from sunset.operators.eligibility import Guard, without_guards
from sunset.plans.cascade import Freezer, cascade, deletion_stages
from sunset.plans.engine import CapExceeded, Plan, PurgeRun, Slices, cap_check, plan_counts
from sunset.sources.links import Link
from sunset.sources.tables import TableSet

READING_TABLES = ("reading", "sm_usage")

# What a retired community takes with it: rows it owns as a community (type 49).
COMMUNITY_LINKS = (
    Link("tenant", "object_id", "contact", "contact_id", COMMUNITY),
    Link("note", "object_id", "contact", "contact_id", COMMUNITY),
    Link("email", "object_id", "contact", "contact_id", COMMUNITY),
)

# What an inactive account takes with it.  Notes are guarded as a tenant
# contact's (type 94) but may also be owned as an account's (type 1): both go.
ACCOUNT_LINKS = (
    Link("tenant", "contact_id", "contact", "contact_id"),
    Link("invoice", "object_id", "contact", "contact_id", ACCOUNT),
    Link("journal_entry", "object_id", "contact", "contact_id", ACCOUNT),
    Link("email", "object_id", "contact", "contact_id", ACCOUNT),
    Link("note", "object_id", "contact", "contact_id", TENANT_CONTACT),
    Link("note", "object_id", "contact", "contact_id", ACCOUNT),
    Link("invoice_detail", "invoice_id", "invoice", "invoice_id"),
    Link("sm_bill", "invoice_id", "invoice", "invoice_id"),
    Link("subscription_invoice_detail", "invoice_detail_id", "invoice_detail", "invoice_detail_id"),
)
COMMUNITY_TABLES = ("contact", "tenant", "note", "email")

# Children-first stages in which tables are rewritten, from the declared links.
DELETE_ORDER = deletion_stages(LINKS, TABLES)
ACCOUNT_TABLES = ("contact", "tenant", "invoice", "journal_entry", "note", "email", "invoice_detail", "sm_bill",
                  "subscription_invoice_detail")
ALL_TABLES = ("reading", "sm_usage", "contact", "tenant", "invoice", "journal_entry", "note", "email",
              "invoice_detail", "sm_bill", "subscription_invoice_detail")


def _by_column(df: DataFrame, col: str, values: DataFrame, key: str) -> DataFrame:
    v = values.select(F.col(values.columns[0]).alias("__v"))
    return df.join(v, df[col] == v["__v"], "left_semi").select(key)


# ---------------------------------------------------------------- rules

def reading_plan(t: TableSet, as_of: datetime = AS_OF) -> Plan:
    plan = Plan()
    plan.add("reading", "reading_id", purge_keys(t["reading"], t["sm_usage"], as_of).select("reading_id"))
    return plan


def retired_communities(t: TableSet, as_of: datetime = AS_OF) -> DataFrame:
    """Communities marked Closed or named exactly ``ZY…`` that nobody updated for seven years."""
    marked = (F.col("contact_type_id") == CLOSED) | F.coalesce(
        name_starts_with("contact_name", RETIRED_PREFIX, ignore_case=False), F.lit(False)
    )
    return t["contact"].where(
        (F.col("object_type_id") == COMMUNITY) & marked & (F.col("last_updated_on") < ts(limit(CONTACT_YEARS, as_of)))
    )


def protecting_tenancies(t: TableSet, as_of: datetime = AS_OF) -> DataFrame:
    """Tenancies in a community (``object_id``) that are open, have a zero end date or ended within seven years."""
    to = F.col("to_date")
    return t["tenant"].where(
        (F.col("object_type_id") == COMMUNITY) & (to.isNull() | is_zero_date(to) | (to >= ts(limit(CONTACT_YEARS, as_of)))))


def community_keys(t: TableSet, as_of: datetime = AS_OF) -> DataFrame:
    """Retired communities no tenancy protects: ``contact_id``, ``last_updated_on``, ``contact_name``."""
    guard = Guard(protecting_tenancies(t, as_of), "object_id")
    return without_guards(retired_communities(t, as_of), "contact_id", [guard]).select("contact_id", "last_updated_on", "contact_name")


def community_plan(t: TableSet, as_of: datetime = AS_OF, freeze: Freezer | None = None) -> Plan:
    roots = {"contact": community_keys(t, as_of).select("contact_id")}
    return cascade(t, KEY, roots, COMMUNITY_LINKS, freeze)


def account_keys(t: TableSet, as_of: datetime = AS_OF) -> DataFrame:
    """Accounts eligible for deletion: the strict inactive set."""
    return inactive_account_set(t, as_of, strict=True)


def account_plan(t: TableSet, as_of: datetime = AS_OF, freeze: Freezer | None = None) -> Plan:
    roots = {"contact": account_keys(t, as_of).select("contact_id")}
    return cascade(t, KEY, roots, ACCOUNT_LINKS, freeze)


def _validly_old(as_of: datetime) -> Column:
    due = F.col("payment_due_date")
    return F.coalesce((due > ts(VALID_FROM)) & (due < ts(limit(LINE_YEARS, as_of))), F.lit(False))


def line_plan(t: TableSet, as_of: datetime = AS_OF) -> Plan:
    """Lines of invoices that exist, have bills, and whose every bill is validly old."""
    invoices = t["invoice"].select(F.col("invoice_id").alias("__inv"))
    per_invoice = t["sm_bill"].groupBy(F.col("invoice_id").alias("__binv")).agg(
        F.count_if(~_validly_old(as_of)).alias("__young")
    )
    dated = per_invoice.where(F.col("__young") == 0).join(
        invoices, F.col("__binv") == F.col("__inv"), "left_semi"
    ).select("__binv")
    lines = _by_column(t["invoice_detail"], "invoice_id", dated, "invoice_detail_id")
    plan = Plan()
    plan.add("invoice_detail", "invoice_detail_id", lines)
    plan.add("subscription_invoice_detail", "subscription_invoice_detail_id",
             _by_column(t["subscription_invoice_detail"], "invoice_detail_id", lines, "subscription_invoice_detail_id"))
    return plan


def line_cutoffs(t: TableSet, as_of: datetime = AS_OF) -> DataFrame:
    """Per line table, the highest key reached through its invoice by any validly old bill."""
    old_bills = t["sm_bill"].where(_validly_old(as_of)).select(F.col("invoice_id").alias("__binv")).distinct()
    invoices = t["invoice"].select(F.col("invoice_id").alias("__inv"))
    old_invoices = old_bills.join(invoices, F.col("__binv") == F.col("__inv"), "left_semi")
    lines = _by_column(t["invoice_detail"], "invoice_id", old_invoices, "invoice_detail_id")
    subs = _by_column(t["subscription_invoice_detail"], "invoice_detail_id", lines, "subscription_invoice_detail_id")
    return (
        cutoffs.max_key(lines, "invoice_detail_id").select(F.lit("invoice_detail").alias("table_name"), "cutoff_id")
        .unionByName(cutoffs.max_key(subs, "subscription_invoice_detail_id").select(
            F.lit("subscription_invoice_detail").alias("table_name"), "cutoff_id"))
    )


def orphan_plan(t: TableSet) -> Plan:
    ids = t["contact"].select(F.col("contact_id").alias("__cid"))
    plan = Plan()
    for table in ("email", "note"):
        rows = t[table].where(F.col("object_type_id") == ACCOUNT)
        plan.add(table, KEY[table], rows.join(ids, rows["object_id"] == ids["__cid"], "left_anti").select(KEY[table]))
    return plan


def combined_plan(t: TableSet, only: str = "all", as_of: datetime = AS_OF, run: PurgeRun | None = None) -> Plan:
    """The reading, community and account rules judged on the same input, merged.

    With ``run``, each rule's keys are frozen in the run folder as they are
    derived, so no rule is computed twice.
    """
    rules = {"readings": reading_plan, "communities": community_plan, "accounts": account_plan}
    if only != "all" and only not in rules:
        raise ValueError(f"unknown target {only!r}; expected all, readings, communities or accounts")
    plan = Plan()
    for name, rule in rules.items():
        if only in ("all", name):
            if run is not None and rule is not reading_plan:
                plan = plan.merge(rule(t, as_of, run.freezer(name)))
            else:
                plan = plan.merge(rule(t, as_of))
    return plan


# ---------------------------------------------------------------- jobs

def about(t: TableSet, as_of: datetime) -> str:
    """What a run is for: a run id can't be used again for another date or other tables."""
    return f"{as_of:%Y-%m-%d %H:%M:%S} and the tables in {t.base}"


def _reading_slices(t: TableSet, as_of: datetime, size: int = 10_000, group: str | None = None, steps: int | None = None) -> Slices:
    """ID ranges from 1 to the highest ID of an old reading."""
    cut = cutoffs.last_expired(t["reading"], "reading_id", "date_imported", limit(READING_YEARS, as_of))
    return Slices(1, int(cut.first()["cutoff_id"]), size, group, steps)


def reading_purge(spark: SparkSession, t: TableSet, as_of: datetime = AS_OF, run_id: str | None = None,
                  execute: bool = True, size: int = 10_000, group: str | None = None, steps: int | None = None) -> tuple[PurgeRun, DataFrame]:
    """Run the reading purge; returns the run and its one-row summary.

    The table is written in steps of whole ID ranges, each logged when it is finished: one row for each range of
    ``size`` IDs, or with ``group`` one for each of that column's values in a range that loses readings.  A
    restarted run continues with the first step that isn't logged.
    """
    run = PurgeRun(spark, "reading_purge", t, DELETE_ORDER, run_id, max_pct=None, about=about(t, as_of))
    slices = _reading_slices(t, as_of, size, group, steps)
    counts, _ = run.execute(reading_plan(t, as_of), ["reading"], execute, {"reading": slices})
    summary = counts.select(
        "table_name", F.lit(slices.end).cast("long").alias("cutoff_id"), "rows_before", "rows_deleted", "rows_after"
    )
    return run, summary


def reading_purge_job(spark: SparkSession, base: str, as_of: datetime = AS_OF, run_id: str | None = None,
                      execute: bool = True) -> DataFrame:
    """Delete old readings no billing usage references, with archive, range log, verification and resume."""
    _, summary = reading_purge(spark, billing_tables(spark, base), as_of, run_id, execute)
    return summary


def reading_purge_by_unit_batches(spark: SparkSession, base: str, as_of: datetime = AS_OF, run_id: str | None = None,
                                  steps: int | None = None) -> DataFrame:
    """Run the reading purge in slices of one metering unit and one ID range; returns each slice that lost readings."""
    run, _ = reading_purge(spark, billing_tables(spark, base), as_of, run_id, group="logical_unit_id", steps=steps)
    return run.log().select(F.col("group_id").alias("logical_unit_id"), "batch_start", "batch_end", F.col("records_deleted").alias("rows_deleted"))


def community_purge_job(spark: SparkSession, base: str, as_of: datetime = AS_OF, run_id: str | None = None,
                        execute: bool = True) -> DataFrame:
    """Delete retired communities no tenancy protects, with their tenancies, notes and emails."""
    t = billing_tables(spark, base)
    run = PurgeRun(spark, "community_purge", t, DELETE_ORDER, run_id, max_pct=None, about=about(t, as_of))
    plan = community_plan(t, as_of, run.freezer("communities") if execute else None)
    counts, _ = run.execute(plan, COMMUNITY_TABLES, execute)
    return counts


def account_purge_job(spark: SparkSession, base: str, as_of: datetime = AS_OF, run_id: str | None = None,
                      execute: bool = True, max_pct: float = MAX_DELETE_PCT) -> DataFrame:
    """Delete accounts inactive for seven years with everything they own, capped at ``max_pct`` per table."""
    t = billing_tables(spark, base)
    run = PurgeRun(spark, "account_purge", t, DELETE_ORDER, run_id, max_pct=max_pct, about=about(t, as_of))
    plan = account_plan(t, as_of, run.freezer("accounts") if execute else None)
    counts, refused = run.execute(plan, ACCOUNT_TABLES, execute)
    if refused:
        raise_refused(counts, max_pct)
    return counts


def raise_refused(counts: DataFrame, max_pct: float) -> None:
    over = [r.table_name for r in cap_check(counts, max_pct).where("over_cap").collect()]
    raise CapExceeded(f"plan refused: more than {max_pct}% of {', '.join(over)} would be deleted")


def invoice_line_purge_job(spark: SparkSession, base: str, as_of: datetime = AS_OF, run_id: str | None = None,
                           execute: bool = True) -> DataFrame:
    """Delete subscription lines, then invoice lines, whose invoice's bills all fell due over five years ago."""
    t = billing_tables(spark, base)
    run = PurgeRun(spark, "invoice_line_purge", t, DELETE_ORDER, run_id, max_pct=None, about=about(t, as_of))
    counts, _ = run.execute(line_plan(t, as_of), ["invoice_detail", "subscription_invoice_detail"], execute)
    return counts.join(line_cutoffs(t, as_of), "table_name").select(
        "table_name", "cutoff_id", "rows_before", "rows_deleted", "rows_after"
    )


def orphan_purge(spark: SparkSession, base: str, run_id: str | None = None, execute: bool = True) -> DataFrame:
    """Delete emails and notes owned as an account by a contact that no longer exists."""
    t = billing_tables(spark, base)
    run = PurgeRun(spark, "orphan_purge", t, DELETE_ORDER, run_id, max_pct=None)
    counts, _ = run.execute(orphan_plan(t), ["email", "note"], execute)
    return counts


def retention_dry_run(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Rows the reading, community and account purges would delete and keep per table; writes nothing."""
    t = billing_tables(spark, base)
    counts = plan_counts(t, combined_plan(t, "all", as_of), ALL_TABLES)
    return counts.select("table_name", F.col("rows_before").alias("total_rows"), "rows_deleted",
                         F.col("rows_after").alias("rows_kept"))


def cleanup_run(spark: SparkSession, base: str, only: str = "all", as_of: datetime = AS_OF,
                run_id: str | None = None, max_pct: float = MAX_DELETE_PCT) -> DataFrame:
    """Readings, then communities, then accounts as one capped, resumable run.

    All rules are judged on the unchanged input and their keys frozen first.
    The cap is checked on the merged plan before any write.  Then each phase
    applies its frozen keys to the tables as the previous phase left them,
    children first, with its own log, so a restart resumes inside the phase
    where it stopped.  A row chosen by two rules is gone when the second
    phase looks for it, so it is deleted and counted once.
    """
    t = billing_tables(spark, base)
    run = PurgeRun(spark, "cleanup", t, DELETE_ORDER, run_id, max_pct=max_pct, about=about(t, as_of))
    rules = {"readings": reading_plan, "communities": community_plan, "accounts": account_plan}
    if only != "all" and only not in rules:
        raise ValueError(f"unknown target {only!r}; expected all, readings, communities or accounts")
    plans: dict[str, Plan] = {}
    for name, rule in rules.items():
        if only in ("all", name):
            plan = rule(t, as_of) if rule is reading_plan else rule(t, as_of, run.freezer(name))
            plans[name] = run.freeze(plan) if rule is reading_plan else plan
    merged = Plan()
    for plan in plans.values():
        merged = merged.merge(plan)
    planned = run.settle(plan_counts(t, merged, ALL_TABLES))
    if run.refused(planned):
        return planned.select("table_name", "rows_deleted", F.lit(True).alias("refused"))
    current: dict[str, DataFrame] = {name: t[name] for name in ALL_TABLES}
    deleted = {name: 0 for name in ALL_TABLES}
    for name, plan in plans.items():
        phase = PurgeRun(spark, "cleanup", current, DELETE_ORDER, f"{run.run_id}/{name}", max_pct=None)
        slices = {"reading": _reading_slices(t, as_of)} if "reading" in plan.tables else None
        touched = [tbl for stage in DELETE_ORDER for tbl in stage if tbl in plan.tables]
        counts, _ = phase.execute(plan, touched, True, slices)
        for row in counts.collect():
            deleted[row.table_name] += row.rows_deleted
        written = phase.written_tables()
        current.update({tbl: phase.survivors(tbl, written) for tbl in touched})
    return spark.createDataFrame([(name, deleted[name], False) for name in ALL_TABLES],
                                 "table_name string, rows_deleted long, refused boolean")


def deletion_threshold_check(spark: SparkSession, base: str, as_of: datetime = AS_OF,
                             max_pct: float = MAX_DELETE_PCT) -> DataFrame:
    """The account purge plan against the cap, per table; ``allowed`` is false on every row if any is over."""
    t = billing_tables(spark, base)
    counts = plan_counts(t, account_plan(t, as_of), ACCOUNT_TABLES)
    return cap_check(counts, max_pct).select(
        "table_name", F.col("rows_before").alias("total_rows"), F.col("rows_deleted").alias("planned"),
        pct("rows_deleted", "rows_before").alias("pct"), "over_cap", "allowed",
    )
