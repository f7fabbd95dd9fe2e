"""Jobs around the purges: ingest checks, staged candidates, the saved report."""

import os

import pytest
from pyspark.sql import functions as F

from sunset.billing import jobs, purges
from sunset.billing.common import billing_tables
from sunset.billing.schema import TABLES
from tests.conftest import data_dir

BASE = data_dir("sf0.001")


def _copy(spark, target, replaced=None):
    for t in TABLES:
        df = (replaced or {}).get(t) or spark.read.parquet(f"{BASE}/{t}.parquet")
        df.write.mode("overwrite").parquet(f"{target}/{t}.parquet")
    return target


def test_ingest_fails_before_writing_on_a_missing_column(spark, scratch):
    broken = spark.read.parquet(f"{BASE}/note.parquet").drop("last_updated_on")
    folder = _copy(spark, os.path.join(scratch, "missing"), {"note": broken})
    run_id = "schema-missing"
    with pytest.raises(jobs.SchemaMismatch, match="last_updated_on"):
        jobs.ingest_retention_tables(spark, folder, run_id=run_id)
    from sunset.sources.workdir import new_run_dir
    _, out = new_run_dir(spark, "ingest", run_id)
    assert not os.path.exists(out.replace("file:", ""))


def test_ingest_checks_every_file(spark, scratch):
    note = spark.read.parquet(f"{BASE}/note.parquet")
    folder = _copy(spark, os.path.join(scratch, "one file"))
    target = f"{folder}/note.parquet"
    note.withColumn("object_type_id", F.col("object_type_id").cast("string")).write.mode("append").parquet(target)
    with pytest.raises(jobs.SchemaMismatch, match="object_type_id is string"):
        jobs.ingest_retention_tables(spark, folder)
    note.write.mode("overwrite").parquet(target)
    note.drop("note_id").write.mode("append").parquet(target)
    with pytest.raises(jobs.SchemaMismatch, match="note_id is missing"):
        jobs.ingest_retention_tables(spark, folder)


def test_ingest_fails_on_an_unreadable_type(spark, scratch):
    broken = spark.read.parquet(f"{BASE}/email.parquet").withColumn("email_date", F.col("email_date").cast("string"))
    folder = _copy(spark, os.path.join(scratch, "badtype"), {"email": broken})
    with pytest.raises(jobs.SchemaMismatch, match="email_date"):
        jobs.ingest_retention_tables(spark, folder)


def test_ingest_quarantines_null_keys_and_keeps_everything_else(spark, scratch):
    # Made-up rows for the test: one reading without a key, and an exact repeat of another.
    reading = spark.read.parquet(f"{BASE}/reading.parquet")
    keyless = reading.limit(1).withColumn("reading_id", F.lit(None).cast("long"))
    dirty = reading.unionByName(keyless).unionByName(reading.limit(1))
    folder = _copy(spark, os.path.join(scratch, "dirty"), {"reading": dirty})
    got = {r.table_name: r for r in jobs.ingest_retention_tables(spark, folder).collect()}
    r = got["reading"]
    assert r.rows_read == dirty.count() and r.rows_quarantined == 1
    assert r.rows_written + r.rows_quarantined == r.rows_read


def test_staged_candidates_equal_the_purges_root_keys(spark):
    t = billing_tables(spark, BASE)
    staged = jobs.stage_candidates(spark, BASE)
    by_kind = {}
    for r in staged.collect():
        by_kind.setdefault(r.kind, []).append(r.id)
    for kind, ids in by_kind.items():
        assert len(ids) == len(set(ids)), kind
    assert set(by_kind.get("account", [])) == {r.contact_id for r in purges.account_keys(t).collect()}
    assert set(by_kind.get("community", [])) == {r.contact_id for r in purges.community_keys(t).collect()}
    reading_keys = {r.reading_id for r in purges.reading_plan(t).tables["reading"].keys.collect()}
    assert set(by_kind.get("reading", [])) == reading_keys


def test_report_with_a_missing_entry_is_an_error(spark, scratch):
    report = jobs.cutoff_report_job(spark, BASE)
    assert {r.entry for r in report.collect()} == {"reading", "contact"}
    one_entry = spark.createDataFrame(
        [(None, "SAFE", 1, {"reading": (1, None, 0, True)}, {})], jobs.REPORT_SCHEMA)
    path = os.path.join(scratch, "report")
    jobs.write_report(one_entry, path)
    with pytest.raises(jobs.MissingCutoff, match="contact"):
        jobs.read_report(spark, path)
