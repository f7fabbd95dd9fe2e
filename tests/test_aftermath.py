"""Undoing a purge by its run id, lost parents after a cleanup, and the guards of the community policy."""

import os
from collections import Counter
from datetime import datetime

import pytest

from sunset.billing import aftermath, community_policy
from sunset.billing.common import billing_tables
from sunset.billing.purges import combined_plan
from sunset.plans.engine import Plan, PurgeRun, surviving_rows
from sunset.plans.undo import IncompleteArchive, UnknownRun, undo_run
from tests.conftest import data_dir


def purge(spark, rows, condition, job):
    plan = Plan()
    plan.add("t", "id", rows.where(condition))
    run = PurgeRun(spark, job, {"t": rows}, ["t"], max_pct=None)
    run.execute(plan, ["t"])
    return run


def test_undo_leaves_later_purges_as_they_are(spark):
    rows = spark.createDataFrame([(n // 2, f"row {n}") for n in range(40)], "id long, name string")
    first = purge(spark, rows, "id < 5", "undone")
    second = purge(spark, first.survivors("t"), "id > 15", "standing")
    later = spark.newSession()
    now = later.read.parquet(*(r.location for r in later.read.parquet(second.path("published")).collect()))
    once = undo_run(later, first.run_id, {"t": now}, {"t": "id"})
    twice = undo_run(later, first.run_id, once, {"t": "id"})
    want = Counter(map(tuple, rows.where("id <= 15").collect()))
    assert Counter(map(tuple, once["t"].collect())) == Counter(map(tuple, twice["t"].collect())) == want
    assert first.archive("t").count() == 10


def test_undo_needs_a_known_run_and_its_whole_archive(spark):
    rows = spark.range(20).repartition(2)
    run = purge(spark, rows, "id < 9", "damaged")
    with pytest.raises(UnknownRun):
        undo_run(spark, "no-such-run", {"t": rows}, {"t": "id"})
    archive = run.path("archive", "t").removeprefix("file:")
    os.remove(os.path.join(archive, next(name for name in os.listdir(archive) if name.endswith(".parquet"))))
    with pytest.raises(Exception) as failure:
        undo_run(spark, run.run_id, {"t": run.survivors("t")}, {"t": "id"})
    assert isinstance(failure.value, IncompleteArchive) or "schema" in str(failure.value)


def test_undo_query_restores_all_that_the_first_purge_deleted(spark):
    found = aftermath.undo_purge_run(spark, data_dir("odd")).collect()
    assert all(r.rows_restored == r.deleted_by_a and r.rows_after == r.rows_before - r.deleted_by_b for r in found)
    assert sum(r.deleted_by_a for r in found) and sum(r.deleted_by_b for r in found)


def test_orphan_audit_matches_plain_joins(spark):
    t = billing_tables(spark, data_dir("odd"))
    found = aftermath.purge_orphan_audit(spark, data_dir("odd"), run_id="audited").collect()
    lost = Counter((r.child_table, r.child_column, r.parent_table) for r in spark.read.parquet(
        PurgeRun(spark, "orphan_audit", t, [], "audited").path("new_orphans")).collect())
    plan = combined_plan(t)
    names = {link[0] for link in aftermath.AUDITED_LINKS} | {link[2] for link in aftermath.AUDITED_LINKS}
    linked = {name: [c for c in t[name].columns if c == "guid" or c.endswith("_id")] for name in names}
    before = {name: t[name].select(linked[name]).toPandas() for name in names}
    after = {name: surviving_rows(t[name], plan.tables[name]).select(linked[name]).toPandas() if name in plan.tables else before[name]
             for name in names}
    got = {(r.child_table, r.child_column, r.parent_table): tuple(r)[3:] for r in found}
    assert len(got) == len(aftermath.AUDITED_LINKS) == 16
    for child, column, parent, key, holds in aftermath.AUDITED_LINKS:
        def orphans(rows, parents):
            rows = rows if holds == "true" else rows[(rows.object_type_id == 71) == ("<>" not in holds)]
            values = rows[rows[column].notna()]
            return set(values[~values[column].isin(parents[key].dropna())].index), values
        old, _ = orphans(before[child], before[parent])
        new, values = orphans(after[child], after[parent])
        fresh = int((values.loc[sorted(new), column].isin(before[parent][key].dropna())).sum())
        assert got[child, column, parent] == (len(old), len(new), fresh), (child, column)
        assert lost[child, column, parent] == fresh


def test_orphan_audit_is_the_same_in_small_tasks(spark, monkeypatch):
    whole = aftermath.purge_orphan_audit(spark, data_dir("sf0.001")).collect()
    monkeypatch.setattr(aftermath, "TASK_ROWS", 20)
    assert aftermath.purge_orphan_audit(spark, data_dir("sf0.001")).collect() == whole


def test_each_guard_keeps_a_community(spark):
    old, new = datetime(2010, 1, 1), datetime(2024, 1, 1)
    rows = lambda data, ddl: spark.createDataFrame(data, ddl)
    owned = "object_type_id int, object_id long"
    t = {
        "contact": rows([(n, 3, 49, n + 100, "ZY old", old) for n in range(1, 6)],
                        "contact_id long, contact_type_id int, object_type_id int, object_id long, contact_name string, last_updated_on timestamp_ntz"),
        "tenant": rows([(1, 49, 1, None), (2, 49, 5, old)], f"tenant_id long, {owned}, to_date timestamp_ntz"),
        "contact_batch": rows([(1, 2, new), (2, 5, None)], "contact_batch_id long, contact_id long, batch_created_date timestamp_ntz"),
        "community_logical_unit_attribute": rows([(103, "LEGAL hold", 1), (104, "Legal Hold", 0), (105, "Area", 1)],
                                                 "logical_unit_id long, logical_unit_attribute_type string, val_integer int"),
        "note": rows([(1, 49, 4), (2, 1, 4)], f"note_id long, {owned}"),
        "email": rows([(1, 49, 5), (2, 49, 3)], f"email_id long, {owned}"),
        "email_attachment": rows([(1, 1), (2, 2)], "email_attachment_id long, email_id long"),
    }
    run, counts = community_policy.community_policy_run(spark, t)
    assert {r.guard: r.communities_kept for r in community_policy.kept_by_guard(run).collect()} == {
        "tenancy": 1, "recent batch": 1, "legal hold": 1}
    assert {r.contact_id for r in run.survivors("contact").collect()} == {1, 2, 3}
    assert {r.table_name: r.rows_deleted for r in counts.collect()} == {
        "contact": 2, "tenant": 1, "contact_batch": 1, "community_logical_unit_attribute": 0, "note": 1, "email": 1, "email_attachment": 1}
