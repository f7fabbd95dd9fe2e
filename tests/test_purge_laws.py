"""Laws every purge must keep: round trips, reruns, resume, dry runs and the cap."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sunset.billing import purges
from sunset.billing.common import billing_tables
from sunset.billing.jobs import restore
from sunset.billing.readings import id_range_batches, purge_keys
from sunset.billing.schema import DECLARED, TABLES
from sunset.plans.engine import CapExceeded, PurgeRun
from tests.conftest import data_dir

BASE = data_dir("sf0.001")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _copy_with(spark, base, target, replaced):
    """Write every billing table to ``target``, taking replaced ones from ``replaced``."""
    for t in TABLES:
        df = replaced.get(t) or spark.read.parquet(f"{base}/{t}.parquet")
        df.write.mode("overwrite").parquet(f"{target}/{t}.parquet")
    return target


def test_reading_purge_partitions_the_input_and_restores(spark, scratch):
    t = billing_tables(spark, BASE)
    run, summary = purges.reading_purge(spark, t, run_id="laws")
    s = summary.first()
    survivors, archive = run.survivors("reading"), run.archive("reading")
    assert s.rows_after == survivors.count() and s.rows_deleted == archive.count()
    assert _rows(survivors.unionByName(archive)) == _rows(t["reading"])
    assert archive.agg(F.max("reading_id")).first()[0] <= s.cutoff_id
    # Restoring twice gives the input back, and the archive is left intact.
    once = restore(spark, survivors, archive, "reading_id", os.path.join(scratch, "once"))
    twice = restore(spark, once, archive, "reading_id", os.path.join(scratch, "twice"))
    assert _rows(once) == _rows(t["reading"]) == _rows(twice)
    # The range log covers every deleted row, one row per range of 10,000.
    log = run.log()
    assert log.agg(F.sum("records_deleted")).first()[0] == s.rows_deleted
    assert log.count() == (s.cutoff_id - 1) // 10_000 + 1


def test_reading_purge_rerun_deletes_nothing(spark, scratch):
    t = billing_tables(spark, BASE)
    run, _ = purges.reading_purge(spark, t)
    folder = _copy_with(spark, BASE, os.path.join(scratch, "after"), {"reading": run.survivors("reading")})
    again = purges.reading_purge_job(spark, folder).first()
    assert again.rows_deleted == 0


def test_dry_run_counts_equal_real_counts_and_write_nothing(spark):
    t = billing_tables(spark, BASE)
    dry_run, dry = purges.reading_purge(spark, t, execute=False)
    assert not os.path.exists(dry_run.folder)
    _, real = purges.reading_purge(spark, t)
    assert _rows(dry) == _rows(real)


def test_batch_size_does_not_change_the_ranges_total(spark):
    t = billing_tables(spark, BASE)
    keys = purge_keys(t["reading"], t["sm_usage"])
    n = keys.count()
    top = keys.agg(F.max("reading_id")).first()[0]
    for size in (7, 1000, 10_000):
        ranges = id_range_batches(spark, keys.select("reading_id"), "reading_id", 1, top, size)
        assert ranges.agg(F.sum("rows")).first()[0] == n
        assert ranges.count() == (top - 1) // size + 1


def test_restart_skips_tables_already_written(spark):
    t = billing_tables(spark, BASE)
    plan = purges.account_plan(t)
    first = PurgeRun(spark, "account_purge", t, purges.DELETE_ORDER, run_id="restart")
    frozen = first.freeze(plan)
    # Write only the first two tables, as if the run stopped there.
    partial = type(frozen)({k: v for k, v in list(frozen.tables.items()) if k in
                            [tp.table for tp in frozen.ordered(first.order)][:2]})
    first.apply(partial)
    written = first.written_tables()
    assert len(written) == 2
    stamps = {tbl: first.log().where(F.col("table_name") == tbl).first().deleted_at for tbl in written}
    resumed = PurgeRun(spark, "account_purge", t, purges.DELETE_ORDER, run_id="restart")
    counts, refused = resumed.execute(plan, purges.ACCOUNT_TABLES)
    assert not refused
    assert resumed.log().count() == len(frozen.tables)
    for tbl, stamp in stamps.items():
        assert resumed.log().where(F.col("table_name") == tbl).first().deleted_at == stamp
    uninterrupted = purges.account_purge_job(spark, BASE)
    assert _rows(counts) == _rows(uninterrupted)


def test_account_purge_rerun_deletes_nothing(spark, scratch):
    t = billing_tables(spark, BASE)
    run = PurgeRun(spark, "account_purge", t, purges.DELETE_ORDER)
    run.execute(purges.account_plan(t), purges.ACCOUNT_TABLES)
    after = {name: run.survivors(name) for name in purges.ACCOUNT_TABLES}
    folder = _copy_with(spark, BASE, os.path.join(scratch, "after"), after)
    again = purges.account_purge_job(spark, folder)
    assert all(r.rows_deleted == 0 for r in again.collect())


def test_cap_refuses_the_whole_plan(spark):
    with pytest.raises(CapExceeded):
        purges.account_purge_job(spark, BASE, max_pct=0.0001)
    refused = purges.cleanup_run(spark, BASE, max_pct=0.0001, run_id="refused").collect()
    assert all(r.refused for r in refused)
    assert any(r.rows_deleted > 0 for r in refused)


def test_cleanup_equals_dry_run_and_single_targets(spark):
    dry = {r.table_name: r.rows_deleted for r in purges.retention_dry_run(spark, BASE).collect()}
    full = {r.table_name: r.rows_deleted for r in purges.cleanup_run(spark, BASE).collect()}
    assert dry == full
    readings_only = {r.table_name: r.rows_deleted for r in purges.cleanup_run(spark, BASE, only="readings").collect()}
    assert readings_only["reading"] == dry["reading"]
    assert all(v == 0 for k, v in readings_only.items() if k != "reading")
    with pytest.raises(ValueError):
        purges.cleanup_run(spark, BASE, only="everything")


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, DECLARED[name])


def test_guards_protect_accounts_and_communities(spark, scratch):
    """Hand-made rows: each guard alone keeps its contact; zero dates and case matter."""
    old, new, zero = datetime(2015, 1, 1), datetime(2024, 6, 1), datetime(1, 1, 1)
    contact = _frame(spark, "contact", [
        (1, 1, 1, None, "Plain", None, None, None, old),        # inactive account
        (2, 1, 1, None, "Invoiced", None, None, None, old),     # recent invoice
        (3, 1, 1, None, "Noted", None, None, None, old),        # recent note as tenant contact
        (4, 1, 1, None, "Reopened", None, None, None, old),     # also has an open tenancy (strict)
        (5, 1, 1, None, "ZeroMove", None, None, None, old),     # only a zero-dated move-out
        (10, 3, 49, 500, "Closed Gardens", None, None, None, old),   # closed community
        (11, 1, 49, 501, "ZY Old Mill", None, None, None, old),      # ZY community
        (12, 1, 49, 502, "Zyla Court", None, None, None, old),       # not exactly ZY
        (13, 3, 49, 503, "Open House", None, None, None, old),       # has an open tenancy
        (14, 3, 49, 504, "Zero Lane", None, None, None, old),        # has a zero-dated tenancy
        (15, 3, 49, 505, None, None, None, None, None),              # NULL update never qualifies
    ])
    tenant = _frame(spark, "tenant", [
        (100, 1, 49, 10, old, old), (101, 2, 49, 10, old, old), (102, 3, 49, 11, old, old),
        (103, 4, 49, 11, old, old), (104, 4, 49, 12, old, None), (105, 5, 49, 12, old, zero),
        (106, 9, 49, 13, old, None), (107, 9, 49, 14, old, zero),
    ])
    invoice = _frame(spark, "invoice", [(200, 1, 2, new, None), (201, 1, 1, old, None)])
    note = _frame(spark, "note", [(300, 94, 3, new, "x"), (301, 1, 1, old, "y"), (302, 49, 10, old, "z")])
    empty = {n: spark.createDataFrame([], DECLARED[n]) for n in TABLES}
    replaced = dict(empty, contact=contact, tenant=tenant, invoice=invoice, note=note)
    folder = os.path.join(scratch, "hand")
    for n, df in replaced.items():
        df.write.mode("overwrite").parquet(f"{folder}/{n}.parquet")
    t = billing_tables(spark, folder)
    accounts = {r.contact_id for r in purges.account_keys(t).collect()}
    assert accounts == {1}
    communities = {r.contact_id for r in purges.community_keys(t).collect()}
    assert communities == {10, 11}
    plan = purges.combined_plan(t)
    planned = {k: {r[0] for r in tp.keys.collect()} for k, tp in plan.tables.items()}
    assert planned["contact"] == {1, 10, 11}
    assert planned["note"] == {301, 302}
    assert planned["invoice"] == {201}


def test_cleanup_restart_resumes_without_rewriting(spark):
    first = {r.table_name: r.rows_deleted for r in purges.cleanup_run(spark, BASE, run_id="again").collect()}
    log = PurgeRun(spark, "cleanup", billing_tables(spark, BASE), purges.DELETE_ORDER, "again/accounts").log()
    stamps = {r.table_name: r.deleted_at for r in log.collect()}
    second = {r.table_name: r.rows_deleted for r in purges.cleanup_run(spark, BASE, run_id="again").collect()}
    assert first == second
    log = PurgeRun(spark, "cleanup", billing_tables(spark, BASE), purges.DELETE_ORDER, "again/accounts").log()
    assert {r.table_name: r.deleted_at for r in log.collect()} == stamps
