"""What the purges spare, and why, agrees with what they delete."""

import pytest

from sunset.billing import contacts, lines
from sunset.billing.common import billing_tables
from sunset.billing.purges import line_plan
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_moved_out_contact_is_deleted_or_has_a_guard(spark, scale):
    folder = data_dir(scale)
    spared = {r.contact_id for r in contacts.contact_guard_breakdown(spark, folder).collect()}
    deleted = {r.contact_id for r in contacts.inactive_accounts_strict(spark, folder).collect()}
    tenant = spark.read.parquet(f"{folder}/tenant.parquet").where("to_date > timestamp_ntz'0001-01-01' and to_date < timestamp_ntz'2019-01-01'")
    movers = {r.contact_id for r in tenant.join(spark.read.parquet(f"{folder}/contact.parquet"), "contact_id", "left_semi").collect()}
    assert spared and deleted and not spared & deleted and spared | deleted == movers


def test_lines_of_invoices_with_conflicting_bills_are_never_purged(spark, base):
    t = billing_tables(spark, base)
    kept = lines.bill_dating_conflicts(spark, base)
    doomed = t["invoice_detail"].join(line_plan(t).tables["invoice_detail"].keys, "invoice_detail_id", "left_semi")
    assert not kept.isEmpty() and doomed.join(kept, "invoice_id", "left_semi").isEmpty()
