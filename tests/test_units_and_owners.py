"""Unit trees, owner types, the backup merge and the line archive on small tables and the odd ones."""

import os
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sunset.billing import archive, backup_merge, owner_types, purges, units
from sunset.billing.readings import purge_keys
from sunset.operators.graph import marked_ancestors
from sunset.plans.cascade import cascade
from sunset.plans.engine import PurgeRun
from sunset.sources.tables import TableSet
from tests.conftest import data_dir

ODD = data_dir("odd")


def test_marked_ancestors_of_long_chains_and_loops(spark):
    """A chain of 1,000 units, a loop of three with a unit below it, and a marked unit without a row of its own."""
    edges = [(n, n - 1) for n in range(1, 1000)] + [(0, None), (2001, 2002), (2002, 2003), (2003, 2001), (2004, 2001), (3001, 3000), (4000, 4000)]
    marks = [(0,), (500,), (2002,), (3000,), (4000,), (None,)]
    found = defaultdict(set)
    for r in marked_ancestors(spark.createDataFrame(edges, "id long, parent_id long"), spark.createDataFrame(marks, "id long")).collect():
        assert r.node not in found[r.root]
        found[r.root].add(r.node)
    assert found == {0: set(range(1000)), 500: set(range(500, 1000)), 2002: {2001, 2002, 2003, 2004}, 3000: {3000, 3001}, 4000: {4000}}


def test_unit_cascade_keeps_every_tree_that_something_needs(spark):
    t = TableSet(spark, data_dir("sf0.01"))
    below, needed = defaultdict(set), {r[0] for r in units.held_units(t["community_logical_unit_attribute"]).collect()}
    held = set(needed)
    assert held
    for r in t["community_logical_unit"].collect():
        below[r.logical_unit_parent_id].add(r.logical_unit_id)
    old = {r.reading_id for r in purge_keys(t["reading"], t["sm_usage"]).collect()}
    needed |= {r.logical_unit_id for r in t["reading"].collect() if r.reading_id not in old} | {r.logical_unit_id for r in t["sm_bill"].collect()}
    retired = {r.contact_id for r in purges.community_keys(t).collect()}
    doomed, kept = set(), set()
    for root in {r.object_id for r in t["contact"].collect() if r.contact_id in retired and r.object_id is not None}:
        tree, new = {root}, {root}
        while new := {child for unit in new for child in below[unit]} - tree:
            tree |= new
        (kept if tree & needed else doomed).update(tree)
    found = {r.logical_unit_id for r in units.doomed_units(t).collect()}
    assert found == doomed - kept and not found & held
    counts = {r.table_name: r.rows_deleted for r in units.unit_cascade(spark, data_dir("sf0.01")).collect()}
    assert counts["community_logical_unit"] == t["community_logical_unit"].where(F.col("logical_unit_id").isin(list(found))).count()


def test_contacts_go_with_what_is_filed_under_their_own_type(spark):
    t = TableSet(spark, ODD, owner_types.OWNED_TABLES)
    run, counts = owner_types.owner_type_run(spark, t, run_id="owners")
    rows = {name: t[name].collect() for name in owner_types.OWNED_TABLES}
    accounts, communities = ({r.contact_id for r in keys(t).collect()} for keys in (purges.account_keys, purges.community_keys))
    roots = accounts | communities
    owners = {(r.object_type_id, r.contact_id) for r in rows["contact"] if r.contact_id in roots}
    emails = {r.email_id for r in rows["email"] if (r.object_type_id, r.object_id) in owners}
    gone = {
        "contact": [r for r in rows["contact"] if r.contact_id in roots],
        "tenant": [r for r in rows["tenant"] if r.contact_id in accounts or r.object_type_id == 49 and r.object_id in communities],
        "note": [r for r in rows["note"] if (r.object_type_id, r.object_id) in owners],
        "email": [r for r in rows["email"] if r.email_id in emails],
        "email_attachment": [r for r in rows["email_attachment"] if r.email_id in emails],
        "contact_batch": [r for r in rows["contact_batch"] if r.contact_id in roots],
    }
    # a key that is repeated goes with all its rows
    expected = {name: sum(r[0] in {g[0] for g in gone.get(name, [])} for r in rows[name]) for name in rows}
    assert {r.table_name: r.rows_deleted for r in counts.collect()} == expected and all(expected[name] for name in ("contact", "email", "note"))
    assert {r.note_id for r in run.survivors("note").collect()} == {r.note_id for r in rows["note"]} - {r.note_id for r in gone["note"]}
    later = PurgeRun(spark.newSession(), "owner_type_cascade", t, [], "owners")
    assert later.written_tables() == set(gone)


def test_rows_filed_under_another_type_stay(spark):
    t = {
        "contact": spark.createDataFrame([(1, 49), (2, 94), (3, None)], "contact_id long, object_type_id int"),
        "email": spark.createDataFrame([(1, 49, 1), (2, 94, 1), (3, 94, 2), (4, None, 3), (5, 1, 3)], "email_id long, object_type_id int, object_id long"),
        "email_attachment": spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4)], "email_attachment_id long, email_id long"),
    }
    links = [link for link in owner_types.OWNED_LINKS if link.child in t]
    plan = cascade(t, owner_types.OWNED_KEYS, {"contact": t["contact"].select("contact_id")}, links)
    assert {name: {r[0] for r in tp.keys.collect()} for name, tp in plan.tables.items()} == {"contact": {1, 2, 3}, "email": {1, 3}, "email_attachment": {1, 3}}


def test_contradictory_backup_keys_go_to_quarantine(spark):
    schema = "id long, a string, b long"
    main = spark.createDataFrame([(1, "x", None), (2, "y", 2)], schema)
    backup = spark.createDataFrame([(1, "other", 1), (3, None, 3), (3, None, 3), (4, "p", None), (4, "p", 1), (4, "p", 1), (5, "q", 5)], schema)
    merged, quarantine = backup_merge.merge_backup(spark, main, backup, "id")
    assert sorted(map(tuple, merged.collect()), key=str) == [(1, "x", None, "main"), (2, "y", 2, "main"), (3, None, 3, "backup"), (5, "q", 5, "backup")]
    assert sorted(map(tuple, quarantine.collect()), key=str) == [(4, "p", 1), (4, "p", None)]
    again, _ = backup_merge.merge_backup(spark, merged.drop("origin"), backup, "id")
    assert again.where("origin = 'backup'").isEmpty()


@pytest.mark.parametrize("approved", [False, True])
def test_lines_are_deleted_only_with_approval(spark, approved):
    t = TableSet(spark, ODD)
    folder, counts = archive.archive_lines(spark, t, approved=approved)
    by_tier = {r.tier: r.n for r in counts.where("table_name = 'invoice_detail'").groupBy("tier").agg(F.sum("rows").alias("n")).collect()}
    places = {r.place: r["count"] for r in spark.read.parquet(f"{folder}/invoice_detail").groupBy("place").count().collect()}
    assert by_tier["delete"] and places["archive"] == by_tier["archive"] and sum(places.values()) == t["invoice_detail"].count()
    assert places.get("deleted", 0) == (by_tier["delete"] if approved else 0)
    old = spark.read.parquet(f"{folder}/invoice_detail").where("place = 'archive' and archive_year = 2020")
    assert not old.isEmpty() and old.where(F.col("year") != 2020).isEmpty()
    plain = {name.removeprefix("place=") for name in os.listdir(f"{folder}/invoice_detail".removeprefix("file:")) if name.startswith("place=")}
    assert plain == {"live", "archive"} | ({"deleted"} if approved else set())


def test_a_held_invoice_keeps_its_old_lines(spark):
    old = datetime(2010, 1, 1)
    rows = lambda data, schema: spark.createDataFrame(data, schema)
    t = {
        "invoice_detail": rows([(1, 10, 1, old), (2, 11, 1, old), (3, 12, 1, datetime(1, 1, 1))], "invoice_detail_id long, invoice_id long, amount int, created_date timestamp_ntz").selectExpr(
            "*", "cast(null as timestamp_ntz) as updated_date", "cast(null as timestamp_ntz) as invoice_date"),
        "subscription_invoice_detail": rows([(1, 1), (2, 2), (3, None), (4, 99)], "subscription_invoice_detail_id long, invoice_detail_id long"),
        "sm_bill": rows([(10, 100), (11, 101), (10, None)], "invoice_id long, logical_unit_id long"),
        "community_logical_unit_attribute": rows([(100, "LEGAL Hold", 1), (101, "Legal Hold", 0)], "logical_unit_id long, logical_unit_attribute_type string, val_integer int"),
    }
    found = archive.tiered_lines(t)
    assert {r[0]: (r.tier, r.year) for r in found["invoice_detail"].collect()} == {1: ("keep", 2010), 2: ("delete", 2010), 3: ("keep", None)}
    assert {r[0]: (r.tier, r.year) for r in found["subscription_invoice_detail"].collect()} == {1: ("keep", 2010), 2: ("delete", 2010), 3: ("keep", None), 4: ("keep", None)}
