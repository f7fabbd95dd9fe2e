"""Contacts: inactive accounts, retired communities, their cutoffs and checks.

Account policy: a contact whose tenancy ended over seven years ago expires
unless an invoice, journal entry or email it owns (owner type 1), or a note
owned as a tenant contact (type 94), is recent.  Community policy: a Closed
or ``ZY``-named contact untouched for seven years expires unless a tenancy in
it is open or recently ended.

Every guard is reduced to distinct owner keys and the guards are applied in
one anti join, so the cost is one shuffle of keys however many guards there
are.  Per-contact counts are aggregated per child table before they meet
``contact``, so a contact owning millions of rows contributes one row to
the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunset.billing.common import billing_tables, contact_type_name, contact_types, limit
from sunset.billing.schema import (
    ACCOUNT,
    AS_OF,
    CLOSED,
    COMMUNITY,
    CONTACT_TYPES,
    CONTACT_YEARS,
    RETIRED_PREFIX,
    TENANT_CONTACT,
)
from sunset.functions.dates import days_until, is_zero_date, ts
from sunset.functions.numbers import pct
from sunset.functions.text import name_starts_with
from sunset.operators import cutoffs
from sunset.operators.eligibility import Guard, owner_guard, with_guards, without_guards
from sunset.sources.tables import TableSet

KNOWN_TYPES = [t for t, _ in CONTACT_TYPES]

# Fragments of type names that suggest a closed or a community contact.
CLOSED_LIKE = ("clos", "inact", "term", "end", "zy", "dead", "cancel", "expir", "suspend")
COMMUNITY_LIKE = ("commun", "proper", "build", "complex", "site", "location")


# ---------------------------------------------------------------- accounts

def activity_guards(t: TableSet, lim: datetime) -> list[Guard]:
    """Recent activity that keeps an account: invoices, journal entries and emails
    owned as an account, notes owned as a tenant contact."""
    return [
        owner_guard(t["invoice"], ACCOUNT, "invoice_date", lim),
        owner_guard(t["journal_entry"], ACCOUNT, "journal_entry_date", lim),
        owner_guard(t["email"], ACCOUNT, "email_date", lim),
        owner_guard(t["note"], TENANT_CONTACT, "last_updated_on", lim),
    ]


def _moved_out(tenant: DataFrame, lim: datetime) -> Column:
    to = F.col("to_date")
    return to.isNotNull() & ~is_zero_date(to) & (to < ts(lim))


def _open_or_recent(to: Column, lim: datetime) -> Column:
    """A tenancy that protects its contact in purges: open, zero-dated or ended recently."""
    return to.isNull() | is_zero_date(to) | (to >= ts(lim))


def inactive_account_set(t: TableSet, as_of: datetime = AS_OF, strict: bool = False) -> DataFrame:
    """``(contact_id, last_move_out)`` of inactive accounts.

    ``strict`` also lets any open, zero-dated or recent tenancy protect the
    contact; purges use it, the reports do not.
    """
    lim = limit(CONTACT_YEARS, as_of)
    tenant = t["tenant"]
    movers = (
        tenant.where(_moved_out(tenant, lim))
        .groupBy("contact_id")
        .agg(F.max("to_date").alias("last_move_out"))
    )
    movers = movers.join(t["contact"].select(F.col("contact_id").alias("__cid")),
                         F.col("contact_id") == F.col("__cid"), "left_semi")
    guards = activity_guards(t, lim)
    if strict:
        guards.append(Guard(tenant, "contact_id", _open_or_recent(F.col("to_date"), lim)))
    return without_guards(movers, "contact_id", guards)


def inactive_accounts(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Contacts that moved out over seven years ago with no recent invoice, journal entry, note or email."""
    return inactive_account_set(billing_tables(spark, base), as_of)


def inactive_accounts_strict(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Inactive accounts that no open, zero-dated or recent tenancy protects: the purge's set."""
    return inactive_account_set(billing_tables(spark, base), as_of, strict=True)


def contact_guard_breakdown(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """For each moved-out contact that the account purge spares: which guard protects it, through how many rows and until when.

    A contact without a row here is one that the purge deletes.  ``last_date`` is NULL where only
    open or zero-dated tenancies protect.
    """
    t, lim = billing_tables(spark, base), limit(CONTACT_YEARS, as_of)
    tenant, to = t["tenant"], F.col("to_date")
    movers = t["contact"].select("contact_id").join(tenant.where(_moved_out(tenant, lim)).select("contact_id"), "contact_id", "left_semi")
    owned = {"invoice": (ACCOUNT, "invoice_date"), "journal_entry": (ACCOUNT, "journal_entry_date"), "email": (ACCOUNT, "email_date"),
             "note": (TENANT_CONTACT, "last_updated_on")}
    protecting = tenant.where(_open_or_recent(to, lim)).select("contact_id", F.lit("tenancy").alias("guard"), F.when(~is_zero_date(to), to).alias("date"))
    for name, (owner, date) in owned.items():
        rows = t[name].where((F.col("object_type_id") == owner) & (F.col(date) >= ts(lim)))
        protecting = protecting.unionByName(rows.select(F.col("object_id").alias("contact_id"), F.lit(name).alias("guard"), F.col(date).alias("date")))
    found = protecting.groupBy("contact_id", "guard").agg(F.count(F.lit(1)).alias("protecting_rows"), F.max("date").alias("last_date"))
    return found.join(movers, "contact_id", "left_semi")


def account_cutoff(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Highest contact ID and count of inactive accounts, the account policy's cutoff."""
    t = billing_tables(spark, base)
    return cutoffs.max_key(inactive_account_set(t, as_of), "contact_id").select(
        "cutoff_id", ts(limit(CONTACT_YEARS, as_of)).alias("cutoff_date"), "candidates"
    )


def account_cutoff_safety(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Contacts at or below the account cutoff with recent activity; any makes the cutoff unsafe."""
    t = billing_tables(spark, base)
    lim = limit(CONTACT_YEARS, as_of)
    cut = cutoffs.max_key(inactive_account_set(t, as_of), "contact_id").select("cutoff_id")
    active = with_guards(t["contact"].select("contact_id"), "contact_id", activity_guards(t, lim))
    return cutoffs.count_at_or_below(active, "contact_id", cut, name="active_below").select(
        "cutoff_id", "active_below", cutoffs.verdict("active_below").alias("safety_status")
    )


def account_last_activity(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per moved-out contact: latest move-out, journal entry (through its invoices) and note, and staleness."""
    t = billing_tables(spark, base)
    lim = limit(CONTACT_YEARS, as_of)
    movers = (
        t["tenant"].where(_moved_out(t["tenant"], as_of))
        .groupBy("contact_id")
        .agg(F.max("to_date").alias("last_move_out"))
    )
    keys = movers.select(F.col("contact_id").alias("__cid"))
    invoices = (
        t["invoice"].where((F.col("object_type_id") == ACCOUNT) & F.col("journal_entry_id").isNotNull())
        .select(F.col("object_id").alias("__owner"), F.col("journal_entry_id").alias("__je"))
    )
    invoices = invoices.join(keys, invoices["__owner"] == keys["__cid"], "left_semi")
    journal = t["journal_entry"].where(F.col("journal_entry_date").isNotNull()).select(
        F.col("journal_entry_id").alias("__je"), "journal_entry_date"
    )
    last_journal = (
        invoices.join(journal, "__je")
        .groupBy("__owner")
        .agg(F.max("journal_entry_date").alias("last_journal"))
        .withColumnRenamed("__owner", "__j_owner")
    )
    last_note = (
        t["note"].where((F.col("object_type_id") == TENANT_CONTACT) & F.col("last_updated_on").isNotNull())
        .groupBy(F.col("object_id").alias("__n_owner"))
        .agg(F.max("last_updated_on").alias("last_note"))
    )
    epoch = ts(datetime(1970, 1, 1))
    out = (
        movers.join(last_journal, F.col("contact_id") == F.col("__j_owner"), "left")
        .join(last_note, F.col("contact_id") == F.col("__n_owner"), "left")
    )
    last = F.greatest(
        F.coalesce("last_move_out", epoch), F.coalesce("last_journal", epoch), F.coalesce("last_note", epoch)
    )
    return out.select(
        "contact_id", "last_move_out", "last_journal", "last_note",
        last.alias("last_activity"), (last < ts(lim)).alias("is_stale"),
    )


# ---------------------------------------------------------------- communities

def _retired_marker(name_ignore_case: bool) -> tuple[Column, Column]:
    closed = F.col("contact_type_id") == CLOSED
    zy = F.coalesce(name_starts_with("contact_name", RETIRED_PREFIX, name_ignore_case), F.lit(False))
    return closed, zy


def closed_community_set(contact: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Known-type contacts, not updated for seven years, marked Closed or named ``ZY…`` (any case)."""
    lim = limit(CONTACT_YEARS, as_of)
    closed, zy = _retired_marker(True)
    return contact.where(
        F.col("contact_type_id").isin(KNOWN_TYPES) & (F.col("last_updated_on") < ts(lim)) & (closed | zy)
    ).withColumn(
        "marker",
        F.when(closed & zy, F.lit("BOTH")).when(closed, F.lit("CLOSED")).otherwise(F.lit("ZY")),
    )


def closed_communities(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Contacts marked Closed or named with a ZY prefix that have not been updated for seven years."""
    t = billing_tables(spark, base)
    return closed_community_set(t["contact"], as_of).select(
        "contact_id", "contact_type_id", "contact_name", "last_updated_on", "marker"
    )


def deletable_community_set(t: TableSet, as_of: datetime = AS_OF, extra_guards: Sequence[Guard] = ()) -> DataFrame:
    """Closed communities that no open or recently ended tenancy in them protects.

    ``extra_guards`` adds the full policy's other protections where their
    tables exist, such as a recent batch (through contact_batch) or a legal
    hold on the community's unit; all guards meet the candidates in one
    anti join.
    """
    lim = limit(CONTACT_YEARS, as_of)
    to = F.col("to_date")
    guard = Guard(t["tenant"], "object_id", (F.col("object_type_id") == COMMUNITY) & (to.isNull() | (to >= ts(lim))))
    return without_guards(closed_community_set(t["contact"], as_of), "contact_id", [guard, *extra_guards])


def deletable_communities(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Closed or ZY-named communities that no open or recently ended tenancy protects."""
    t = billing_tables(spark, base)
    return deletable_community_set(t, as_of).select("contact_id", "contact_name", "last_updated_on")


def community_cutoff(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Highest contact ID and count of deletable communities, the community policy's cutoff."""
    t = billing_tables(spark, base)
    return cutoffs.max_key(deletable_community_set(t, as_of), "contact_id").select(
        "cutoff_id", ts(limit(CONTACT_YEARS, as_of)).alias("cutoff_date"), "candidates"
    )


def community_marker_counts(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Old contacts marked Closed, old contacts named ZY…, and their overlap, in one pass."""
    t = billing_tables(spark, base)
    closed, zy = _retired_marker(True)
    closed = F.coalesce(closed, F.lit(False))
    agg = t["contact"].where(F.col("last_updated_on") < ts(limit(CONTACT_YEARS, as_of))).agg(
        F.count_if(closed).cast("long").alias("closed_count"),
        F.count_if(zy).cast("long").alias("zy_count"),
        F.count_if(closed & zy).cast("long").alias("both_count"),
    )
    return agg.select(
        "closed_count", "zy_count", "both_count",
        (F.col("closed_count") + F.col("zy_count")).alias("marked_sum"),
        (F.col("closed_count") + F.col("zy_count") - F.col("both_count")).alias("marked_distinct"),
    )


# ---------------------------------------------------------------- contact cutoff

def contact_cutoff_frame(t: TableSet, as_of: datetime = AS_OF) -> DataFrame:
    """The contact cutoff from Closed or ZY contacts without guards, with its estimate and check.

    One pass computes the cutoff, the double-counting estimate and the
    total; a second pass counts recently updated contacts at or below it.
    """
    lim = limit(CONTACT_YEARS, as_of)
    closed, zy = _retired_marker(True)
    closed = F.coalesce(closed, F.lit(False))
    old = F.coalesce(F.col("last_updated_on") < ts(lim), F.lit(False))
    known = F.coalesce(F.col("contact_type_id").isin(KNOWN_TYPES), F.lit(False))
    contact = t["contact"]
    head = contact.agg(
        F.coalesce(F.max(F.when(known & old & (closed | zy), F.col("contact_id"))), F.lit(0))
        .cast("long").alias("cutoff_id"),
        (F.count_if(old & closed) + F.count_if(old & zy)).cast("long").alias("estimate"),
        F.count(F.lit(1)).cast("long").alias("__total"),
    )
    checked = cutoffs.count_at_or_below(
        contact, "contact_id", head, F.col("last_updated_on") >= ts(lim), name="violators"
    )
    return checked.select(
        "cutoff_id", "estimate", pct("estimate", "__total").alias("pct"), "violators",
        ((F.col("cutoff_id") == 0) | (F.col("violators") == 0)).alias("is_safe"),
    )


def contact_cutoff(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """The contact cutoff with the double-counting estimate, its share and its safety verdict."""
    return contact_cutoff_frame(billing_tables(spark, base), as_of)


def contact_cutoff_safety(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Contacts at or below the contact cutoff updated within seven years."""
    r = contact_cutoff_frame(billing_tables(spark, base), as_of)
    return r.select("cutoff_id", F.col("violators").alias("recent_below"), "is_safe")


def contact_cutoff_violators(spark: SparkSession, base: str, as_of: datetime = AS_OF, n: int = 50) -> DataFrame:
    """The ``n`` most recently updated contacts that make the contact cutoff unsafe."""
    t = billing_tables(spark, base)
    lim = limit(CONTACT_YEARS, as_of)
    cut = contact_cutoff_frame(t, as_of).select("cutoff_id")
    rows = (
        t["contact"].where(F.col("last_updated_on") >= ts(lim))
        .join(F.broadcast(cut), how="cross")
        .where(F.col("contact_id") <= F.col("cutoff_id"))
    )
    return rows.select(
        "contact_id", "contact_name", contact_type_name("contact_type_id").alias("contact_type"),
        "last_updated_on", days_until("last_updated_on", as_of).alias("days_since_update"),
    ).orderBy(F.col("last_updated_on").desc(), F.col("contact_id").asc()).limit(n)


# ---------------------------------------------------------------- contact types

def _type_counts(spark: SparkSession, contact: DataFrame) -> DataFrame:
    counts = contact.groupBy(F.col("contact_type_id").alias("__tid")).agg(F.count(F.lit(1)).alias("__n"))
    return contact_types(spark).join(counts, F.col("contact_type_id") == F.col("__tid"), "left").select(
        "contact_type_id", "contact_type", F.coalesce("__n", F.lit(0)).cast("long").alias("contact_count")
    )


def contact_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Contacts per listed contact type, unused types included with zero."""
    t = billing_tables(spark, base)
    return _type_counts(spark, t["contact"]).orderBy(F.col("contact_count").desc(), "contact_type_id")


def _matches_any(col: str, fragments: tuple[str, ...]) -> Column:
    lowered = F.lower(F.col(col))
    cond = F.lit(False)
    for f in fragments:
        cond = cond | lowered.contains(f.lower())
    return cond


def contact_types_matching(spark: SparkSession, base: str) -> DataFrame:
    """Contact types whose names suggest closed or community contacts, with contact counts."""
    t = billing_tables(spark, base)
    counts = _type_counts(spark, t["contact"])
    parts = [
        counts.where(_matches_any("contact_type", frags)).select(F.lit(family).alias("family"), "*")
        for family, frags in (("closed_like", CLOSED_LIKE), ("community_like", COMMUNITY_LIKE))
    ]
    return parts[0].unionByName(parts[1])


def old_contacts_by_type(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per contact type, contacts not updated for seven years, with their oldest and newest update."""
    t = billing_tables(spark, base)
    old = t["contact"].where(
        (F.col("last_updated_on") < ts(limit(CONTACT_YEARS, as_of))) & F.col("contact_type_id").isin(KNOWN_TYPES)
    )
    per = old.groupBy("contact_type_id").agg(
        F.count(F.lit(1)).cast("long").alias("old_contacts"),
        F.min("last_updated_on").alias("oldest_update"),
        F.max("last_updated_on").alias("newest_update"),
    )
    return per.join(contact_types(spark), "contact_type_id").select(
        "contact_type_id", "contact_type", "old_contacts", "oldest_update", "newest_update"
    ).orderBy(F.col("old_contacts").desc(), "contact_type_id")


# ---------------------------------------------------------------- dependents

def _owned_counts(df: DataFrame, owner_type: int | None, key: str, name: str) -> DataFrame:
    rows = df if owner_type is None else df.where(F.col("object_type_id") == owner_type)
    return rows.groupBy(F.col(key).alias(f"__{name}_k")).agg(F.count(F.lit(1)).alias(f"__{name}_n"))


def dependency_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per known-type contact: its type and how many rows of each dependent table it owns."""
    t = billing_tables(spark, base)
    out = t["contact"].where(F.col("contact_type_id").isin(KNOWN_TYPES)).select(
        "contact_id", "contact_name", contact_type_name("contact_type_id").alias("contact_type")
    )
    specs = [
        ("tenancies", t["tenant"], None, "contact_id"),
        ("community_tenancies", t["tenant"], COMMUNITY, "object_id"),
        ("invoices", t["invoice"], ACCOUNT, "object_id"),
        ("journal_entries", t["journal_entry"], ACCOUNT, "object_id"),
        ("notes", t["note"], ACCOUNT, "object_id"),
        ("emails", t["email"], ACCOUNT, "object_id"),
    ]
    cols = []
    for name, df, owner, key in specs:
        counts = _owned_counts(df, owner, key, name)
        out = out.join(counts, F.col("contact_id") == F.col(f"__{name}_k"), "left")
        cols.append(F.coalesce(F.col(f"__{name}_n"), F.lit(0)).cast("long").alias(name))
    return out.select("contact_id", "contact_name", "contact_type", *cols)


def deletion_impact(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """For the accounts a purge would delete: dependent rows per table and owner type, zeros kept."""
    t = billing_tables(spark, base)
    keys = inactive_account_set(t, as_of, strict=True).select(F.col("contact_id").alias("__key"))
    specs = [
        ("tenant", None, "contact_id"),
        ("invoice", ACCOUNT, "object_id"),
        ("journal_entry", ACCOUNT, "object_id"),
        ("email", ACCOUNT, "object_id"),
        ("note", TENANT_CONTACT, "object_id"),
        ("note", ACCOUNT, "object_id"),
        ("email", TENANT_CONTACT, "object_id"),
        ("invoice_detail", ACCOUNT, "object_id"),
    ]
    result = None
    for table, owner, col in specs:
        rows = t[table] if owner is None else t[table].where(F.col("object_type_id") == owner)
        n = rows.join(keys, rows[col] == keys["__key"], "left_semi").agg(F.count(F.lit(1)).alias("dependent_rows"))
        part = n.select(
            F.lit(table).alias("table_name"), F.lit(owner).cast("int").alias("owner_type"),
            F.col("dependent_rows").cast("long"),
        )
        result = part if result is None else result.unionByName(part)
    return result


def orphan_counts(spark: SparkSession, base: str) -> DataFrame:
    """Emails and notes owned as an account (type 1) by a contact that does not exist."""
    t = billing_tables(spark, base)
    ids = t["contact"].select(F.col("contact_id").alias("__cid"))
    parts = []
    for label, table in (("orphaned_emails", "email"), ("orphaned_notes", "note")):
        rows = t[table].where(F.col("object_type_id") == ACCOUNT)
        n = rows.join(ids, rows["object_id"] == ids["__cid"], "left_anti").agg(F.count(F.lit(1)).alias("count"))
        parts.append(n.select(F.lit(label).alias("record_type"), F.col("count").cast("long")))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- summary

def cutoff_summary(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """One row each for readings, accounts and communities: cutoff, estimate and share of the table."""
    from sunset.billing.readings import unbilled
    from sunset.billing.schema import READING_YEARS

    t = billing_tables(spark, base)
    r_lim = limit(READING_YEARS, as_of)
    c_lim = limit(CONTACT_YEARS, as_of)
    r_cut = cutoffs.last_expired(t["reading"], "reading_id", "date_imported", r_lim).select("cutoff_id")
    r_est = unbilled(t["reading"], t["sm_usage"], as_of).agg(F.count(F.lit(1)).alias("candidates"))
    r_total = t["reading"].agg(F.count(F.lit(1)).alias("total"))
    c_total = t["contact"].agg(F.count(F.lit(1)).alias("total"))
    parts = [
        ("readings", r_lim, r_cut.crossJoin(r_est).crossJoin(r_total)),
        ("accounts", c_lim, cutoffs.max_key(inactive_account_set(t, as_of), "contact_id").crossJoin(c_total)),
        ("communities", c_lim, cutoffs.max_key(deletable_community_set(t, as_of), "contact_id").crossJoin(c_total)),
    ]
    result = None
    for name, lim, df in parts:
        row = df.select(
            F.lit(name).alias("cutoff_type"), F.col("cutoff_id").cast("long"), ts(lim).alias("cutoff_date"),
            F.col("candidates").cast("long").alias("estimated_deletions"),
            pct("candidates", "total").alias("percentage"),
        )
        result = row if result is None else result.unionByName(row)
    return result
