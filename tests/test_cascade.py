"""Cascades on hand-made rows: link order, owner types, type lookup, extra guards, NOT IN."""

from datetime import datetime

import pytest

from sunset.billing import contacts
from sunset.billing.purges import DELETE_ORDER
from sunset.billing.schema import DECLARED, LINKS, TABLES
from sunset.operators.eligibility import Guard, not_in_fail_safe
from sunset.plans.cascade import CascadeCycle, by_owner_type, cascade, deletion_stages, type_id_named, walk_order
from sunset.sources.links import Link
from sunset.sources.tables import TableSet


def _keys(plan, table):
    return {r[0] for r in plan.tables[table].keys.collect()}


def test_stages_put_children_before_parents():
    position = {t: i for i, stage in enumerate(DELETE_ORDER) for t in stage}
    for link in LINKS:
        assert position[link.child] < position[link.parent], link
    with pytest.raises(CascadeCycle):
        deletion_stages([Link("a", "x", "b", "y"), Link("b", "y", "a", "x")], ["a", "b"])


def test_cascade_follows_links_and_types(spark):
    tables = {
        "parent": spark.createDataFrame([(1,), (2,), (3,)], "pid long"),
        "child": spark.createDataFrame([(10, 1, 1), (11, 2, 1), (12, 1, 2), (13, 3, 1)], "cid long, object_id long, object_type_id int"),
        "grandchild": spark.createDataFrame([(100, 10), (101, 12), (102, None)], "gid long, cid long"),
    }
    keys = {"parent": "pid", "child": "cid", "grandchild": "gid"}
    links = [Link("grandchild", "cid", "child", "cid"), Link("child", "object_id", "parent", "pid", 1)]
    assert [l.child for l in walk_order(links, ["parent"])] == ["child", "grandchild"]
    roots = {"parent": spark.createDataFrame([(1,), (3,)], "pid long")}
    plan = cascade(tables, keys, roots, links)
    # Child 12 belongs to parent 1 only under type 2, so it and its grandchild stay.
    assert _keys(plan, "child") == {10, 13}
    assert _keys(plan, "grandchild") == {100}


def test_owner_type_cascade_matches_both_columns(spark):
    owners = spark.createDataFrame([(5, 49), (6, 94)], "contact_id long, object_type_id int")
    note = spark.createDataFrame([(1, 49, 5), (2, 94, 5), (3, 94, 6), (4, 1, 6)], "note_id long, object_type_id int, object_id long")
    email = spark.createDataFrame([(7, 49, 5), (8, 94, 6)], "email_id long, object_type_id int, object_id long")
    plan = by_owner_type({"note": note, "email": email}, {"note": "note_id", "email": "email_id"}, owners,
                         {"note": None, "email": [94]})
    assert _keys(plan, "note") == {1, 3}
    assert _keys(plan, "email") == {8}


def test_type_lookup_rejects_unknown_names(spark):
    objects = spark.createDataFrame([(1, "dstContact"), (49, "dstCommunity")], "object_type_id int, object_name string")
    assert type_id_named(objects, "dstContact") == 1
    with pytest.raises(KeyError):
        type_id_named(objects, "Contact")


def test_extra_guards_protect_communities(spark, scratch):
    old = datetime(2015, 1, 1)
    contact = spark.createDataFrame([(10, 3, 49, 500, "A", None, None, None, old),
                                     (11, 3, 49, 501, "B", None, None, None, old)], DECLARED["contact"])
    frames = {n: spark.createDataFrame([], DECLARED[n]) for n in TABLES}
    frames["contact"] = contact
    t = TableSet(spark, scratch, TABLES, frames)
    assert {r.contact_id for r in contacts.deletable_community_set(t).collect()} == {10, 11}
    batch = spark.createDataFrame([(11, datetime(2024, 1, 1))], "contact_id long, created_date timestamp_ntz")
    guard = Guard(batch, "contact_id")
    assert {r.contact_id for r in contacts.deletable_community_set(t, extra_guards=[guard]).collect()} == {10}


def test_not_in_fails_safe(spark):
    lines = spark.createDataFrame([(1, 100), (2, 200), (3, None)], "line_id long, invoice_id long")
    holds = spark.createDataFrame([(100,)], "invoice_id long")
    assert {r.line_id for r in not_in_fail_safe(lines, "invoice_id", holds, "invoice_id").collect()} == {2}
    with_null = spark.createDataFrame([(100,), (None,)], "invoice_id long")
    assert not_in_fail_safe(lines, "invoice_id", with_null, "invoice_id").count() == 0
    empty = spark.createDataFrame([], "invoice_id long")
    assert not_in_fail_safe(lines, "invoice_id", empty, "invoice_id").count() == 3
