"""Retention work on tables around the core billing schema.

These functions take the tables as DataFrames, because the tables they
need (metering-unit hierarchy and attributes, invoice legal holds, email
attachments and previews, tenders, bill notes, batches, audit and log
tables, and the per-contact side tables) live beside the twelve core
tables and are passed in by the caller.

* legal holds: units whose "Legal Hold" attribute equals 1
* lines expired except held: a fail-safe ``NOT IN`` against the hold list
* children of expired emails: attachments and previews go, emails stay
* direct children of deleted contacts: side tables holding a contact_id
* full account cascade: the account purge extended along more links
* unit cascade: a retired community's unit trees, kept whole if any unit is held
* age-limit purge: plain per-table age limits
* hierarchy profile, old batches and their dependents, accesses per day
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunset.billing.common import limit
from sunset.billing.lines import own_date
from sunset.billing.purges import ACCOUNT_LINKS, account_keys, community_keys
from sunset.billing.schema import ACCOUNT, AS_OF, CONTACT_YEARS, KEY, LINE_YEARS, LINKS, TABLES
from sunset.functions.dates import ts
from sunset.operators.eligibility import not_in_fail_safe, older_than
from sunset.plans.cascade import cascade, deletion_stages
from sunset.plans.engine import Plan, PurgeRun
from sunset.sources.links import Link
from sunset.sources.tables import TableSet


# ---------------------------------------------------------------- holds

def expired_lines_except_held(lines: DataFrame, holds: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Invoice lines over five years old whose invoice is not on hold.

    A NULL in the hold list selects nothing (``NOT IN`` semantics): a broken
    hold list fails safe instead of exposing every line.
    """
    d = own_date()
    old = lines.where(d < ts(limit(LINE_YEARS, as_of))).select("invoice_detail_id", "invoice_id",
                                                               d.alias("own_date"))
    return not_in_fail_safe(old, "invoice_id", holds, "invoice_id")


# ---------------------------------------------------------------- emails

class Child(NamedTuple):
    df: DataFrame
    key: str
    link: str


def email_children_of_expired(email: DataFrame, children: Mapping[str, Child], years: int,
                              as_of: datetime = AS_OF) -> DataFrame:
    """Rows of each child table whose email is older than ``years``; the emails themselves stay."""
    old = older_than(email, "email_date", limit(years, as_of)).select(F.col("email_id").alias("__email"))
    result = None
    for name, child in children.items():
        rows = child.df.join(old, child.df[child.link] == old["__email"], "left_semi").select(
            F.lit(name).alias("table_name"), F.col(child.key).cast("long").alias("child_id"),
            F.col(child.link).cast("long").alias("email_id"),
        )
        result = rows if result is None else result.unionByName(rows)
    return result


# ---------------------------------------------------------------- cascades

DIRECT_CHILD_TABLES = ("bank", "subscription", "contact_batch", "contact_logical_unit", "customer_profile")

# The account purge extended with tenders, tender details, bill notes and email attachments.
FULL_ACCOUNT_LINKS = ACCOUNT_LINKS + (
    Link("tender", "object_id", "contact", "contact_id", ACCOUNT),
    Link("tender_detail", "tender_id", "tender", "tender_id"),
    Link("sm_bill_note", "sm_bill_id", "sm_bill", "sm_bill_id"),
    Link("email_attachment", "email_id", "email", "email_id"),
)
FULL_ACCOUNT_ORDER = deletion_stages(
    LINKS + FULL_ACCOUNT_LINKS[len(ACCOUNT_LINKS):],
    TABLES + ("tender", "tender_detail", "sm_bill_note", "email_attachment"),
)
EXTRA_KEYS = {"tender": "tender_id", "tender_detail": "tender_detail_id", "sm_bill_note": "sm_bill_note_id",
              "email_attachment": "email_attachment_id"}


def _run(spark: SparkSession, job: str, tables: Mapping[str, DataFrame], plan: Plan, order, names,
         max_pct: float | None = None, run: PurgeRun | None = None) -> DataFrame:
    run = run or PurgeRun(spark, job, tables, order, max_pct=max_pct)
    counts, refused = run.execute(plan, names)
    return counts.withColumn("refused", F.lit(refused))


def direct_child_purge(spark: SparkSession, core: TableSet, side: Mapping[str, DataFrame],
                       as_of: datetime = AS_OF) -> DataFrame:
    """Delete side-table rows holding the contact_id of a contact the community or account purge deletes."""
    deleted = account_keys(core, as_of).select("contact_id").unionByName(
        community_keys(core, as_of).select("contact_id")).distinct()
    plan = Plan()
    for name in DIRECT_CHILD_TABLES:
        df = side[name]
        plan.add(name, "contact_id", df.join(deleted, "contact_id", "left_semi").select("contact_id"))
    return _run(spark, "direct_child_purge", side, plan, DIRECT_CHILD_TABLES, DIRECT_CHILD_TABLES)


def full_account_cascade(spark: SparkSession, core: TableSet, side: Mapping[str, DataFrame],
                         as_of: datetime = AS_OF) -> DataFrame:
    """The account purge plus tenders, tender details, bill notes and attachments, as one capped run."""
    tables = core.with_frames(side)
    keys = dict(KEY, **EXTRA_KEYS)
    run = PurgeRun(spark, "full_account_cascade", tables, FULL_ACCOUNT_ORDER, max_pct=50.0)
    roots = {"contact": account_keys(core, as_of).select("contact_id")}
    plan = cascade(tables, keys, roots, FULL_ACCOUNT_LINKS, run.freezer("accounts"))
    names = [t for stage in FULL_ACCOUNT_ORDER for t in stage if t in plan.tables]
    return _run(spark, "full_account_cascade", tables, plan, FULL_ACCOUNT_ORDER, names, run=run)


class AgeLimit(NamedTuple):
    df: DataFrame
    key: str
    date: str
    months: int


def age_limit_purge(spark: SparkSession, tables: Mapping[str, AgeLimit], as_of: datetime = AS_OF) -> DataFrame:
    """Delete rows older than each table's own age limit (in months), per table, as one run.

    A limit that falls on a day its month lacks is that month's last day.
    """
    plan = Plan()
    for name, spec in tables.items():
        year, month = divmod(as_of.year * 12 + as_of.month - 1 - spec.months, 12)
        lim = as_of.replace(year=year, month=month + 1, day=min(as_of.day, monthrange(year, month + 1)[1]))
        plan.add(name, spec.key, older_than(spec.df, spec.date, lim).select(spec.key))
    frames = {name: spec.df for name, spec in tables.items()}
    order = list(tables)
    return _run(spark, "age_limit_purge", frames, plan, order, order)


# ---------------------------------------------------------------- profiles

def old_batch_dependents(batch: DataFrame, batch_type: DataFrame, contact_batch: DataFrame,
                         batch_detail: DataFrame, as_of: datetime = AS_OF, n: int = 100) -> DataFrame:
    """The first ``n`` batches (by ID) of a known type created over seven years ago, with dependent counts.

    The ``n`` batches are chosen first, so the counts touch only their rows;
    the chosen IDs are broadcast, a side bounded by ``n``.
    """
    first = (older_than(batch, "created_date", limit(CONTACT_YEARS, as_of))
             .join(batch_type, "batch_type_id").select("batch_id", "created_date", "batch_type").orderBy("batch_id").limit(n))
    ids = F.broadcast(first.select("batch_id"))
    contacts = contact_batch.join(ids, "batch_id", "left_semi").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("__contacts"))
    details = batch_detail.join(ids, "batch_id", "left_semi").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("__details"))
    return (
        first.join(contacts, "batch_id", "left").join(details, "batch_id", "left")
        .select("batch_id", "created_date", "batch_type",
                F.coalesce("__contacts", F.lit(0)).cast("long").alias("contact_count"),
                F.coalesce("__details", F.lit(0)).cast("long").alias("detail_count"))
        .orderBy("batch_id")
    )


def access_by_day(audit: DataFrame, table: str, as_of: datetime = AS_OF, days: int = 30) -> DataFrame:
    """Accesses and distinct users per day for ``table`` over the ``days`` before ``as_of``."""
    since = as_of.fromordinal(as_of.toordinal() - days)
    rows = audit.where((F.col("table_name") == table) & (F.col("access_date") >= ts(since)))
    return rows.groupBy(F.to_date("access_date").alias("access_date")).agg(
        F.count(F.lit(1)).cast("long").alias("access_count"),
        F.count_distinct("user_id").cast("long").alias("unique_users"),
    ).orderBy(F.col("access_date").desc())
