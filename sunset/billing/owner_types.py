"""Deleting expired contacts of every kind with what is filed under each one's own owner type."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunset.billing.purges import about, account_keys, community_keys
from sunset.billing.schema import AS_OF, COMMUNITY, KEY
from sunset.plans.cascade import cascade, deletion_stages
from sunset.plans.engine import PurgeRun
from sunset.sources.links import Link
from sunset.sources.tables import TableSet

OWNED_TABLES = ("contact", "tenant", "invoice", "journal_entry", "note", "email", "email_attachment", "contact_batch")
OWNED_KEYS = KEY | {"email_attachment": "email_attachment_id", "contact_batch": "contact_batch_id"}

#: Notes and emails name their owner by type and id; the type is the one that the contact itself has.
OWNED_LINKS = (
    Link("note", "object_id", "contact", "contact_id", own_type="object_type_id"),
    Link("email", "object_id", "contact", "contact_id", own_type="object_type_id"),
    Link("email_attachment", "email_id", "email", "email_id"),
    Link("contact_batch", "contact_id", "contact", "contact_id"),
)

#: The tenancies that go with an account are its own, those that go with a community are its residents'.
ACCOUNT_TENANCIES = Link("tenant", "contact_id", "contact", "contact_id")
COMMUNITY_TENANCIES = Link("tenant", "object_id", "contact", "contact_id", COMMUNITY)


def owner_type_run(spark: SparkSession, t: TableSet, as_of: datetime = AS_OF, run_id: str | None = None) -> tuple[PurgeRun, DataFrame]:
    """Delete the contacts that the account or the community rule selects; returns the run and its counts per table."""
    stages = deletion_stages((*OWNED_LINKS, ACCOUNT_TENANCIES), OWNED_TABLES)
    run = PurgeRun(spark, "owner_type_cascade", t, stages, run_id, max_pct=None, about=about(t, as_of))
    plans = [
        cascade(t, OWNED_KEYS, {"contact": keys(t, as_of)}, (*OWNED_LINKS, tenancies), run.freezer(name))
        for name, keys, tenancies in (("accounts", account_keys, ACCOUNT_TENANCIES), ("communities", community_keys, COMMUNITY_TENANCIES))
    ]
    return run, run.execute(plans[0].merge(plans[1]), OWNED_TABLES)[0]


def owner_type_cascade(spark: SparkSession, base: str, as_of: datetime = AS_OF, run_id: str | None = None) -> DataFrame:
    """Delete all expired contacts with the notes, emails and attachments filed under their own owner type."""
    return owner_type_run(spark, TableSet(spark, base, OWNED_TABLES), as_of, run_id)[1]
