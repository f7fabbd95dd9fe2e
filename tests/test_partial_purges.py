"""Purges that are written part by part: stopped halfway, continued elsewhere, and sparing files that lose nothing."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sunset.billing import purges, readings
from sunset.billing.common import billing_tables
from sunset.operators.progress import completion_estimate
from sunset.plans.engine import Plan, PurgeRun, RunMismatch
from tests.conftest import data_dir

BASE = data_dir("sf0.01")


class Stopped(RuntimeError):
    """Stands for the end of the process."""


def test_a_sliced_purge_continues_after_the_logged_slices(spark, monkeypatch):
    folder = data_dir("sf0.1")  # with a dozen ID ranges
    write, steps = PurgeRun._write_step, []

    def stops(self, tp, slices, n, *rest):
        if n == 2:
            raise Stopped
        write(self, tp, slices, n, *rest)

    monkeypatch.setattr(PurgeRun, "_write_step", stops)
    with pytest.raises(Stopped):
        purges.reading_purge_by_unit_batches(spark, folder, run_id="stopped", steps=4)
    later = spark.newSession()
    halfway = PurgeRun(later, "reading_purge", billing_tables(later, folder), purges.DELETE_ORDER, "stopped")
    before = set(map(tuple, halfway.log().collect()))
    assert before and halfway.written_tables() == set()

    monkeypatch.setattr(PurgeRun, "_write_step", lambda self, tp, slices, n, *rest: (steps.append(n), write(self, tp, slices, n, *rest)))
    found = purges.reading_purge_by_unit_batches(later, folder, run_id="stopped", steps=4)
    assert steps == [2, 3] and before < set(map(tuple, halfway.log().collect()))

    by_range = {r.batch_start: r.n for r in found.groupBy("batch_start").agg(F.sum("rows_deleted").alias("n")).collect()}
    assert by_range == {r.batch_start: r.rows for r in readings.reading_id_range_batches(spark, folder).collect() if r.rows}
    by_unit = {r.logical_unit_id: r.n for r in found.groupBy("logical_unit_id").agg(F.sum("rows_deleted").alias("n")).collect()}
    assert by_unit == {r.logical_unit_id: r.old_unbilled for r in readings.unbilled_by_unit(spark, folder).collect() if r.old_unbilled}
    whole = halfway.survivors("reading").unionByName(halfway.archive("reading"))
    reading = billing_tables(later, folder)["reading"]
    assert whole.exceptAll(reading).isEmpty() and reading.exceptAll(whole).isEmpty()

    cutoff = later.createDataFrame([("reading", 200_000)], "table_name string, cutoff long")
    assert halfway.log().select("deleted_at").distinct().count() > 1
    assert completion_estimate(halfway.log(), cutoff).first().est_seconds > 0


def test_a_run_id_stands_for_one_date_and_one_folder(spark):
    purges.reading_purge_job(spark, BASE, run_id="claimed")
    with pytest.raises(RunMismatch):
        purges.reading_purge_job(spark, BASE, as_of=datetime(2025, 1, 1), run_id="claimed")
    with pytest.raises(RunMismatch):
        purges.reading_purge_job(spark, data_dir("sf0.001"), run_id="claimed")


def test_tables_are_logged_one_by_one(spark, monkeypatch):
    """Tables of one stage: a stop in the second doesn't undo the first."""
    rows = {name: spark.range(50).select(F.col("id").alias("key")) for name in ("a", "b")}
    write, written = PurgeRun._write_table, []

    def stops(self, tp, *rest):
        if tp.table == "b" and not written:
            raise Stopped
        written.append(tp.table)
        write(self, tp, *rest)

    plan = Plan()
    for name, table in rows.items():
        plan.add(name, "key", table.where("key < 5"))
    monkeypatch.setattr(PurgeRun, "_write_table", lambda self, tp, *rest: write(self, tp, *rest) if tp.table == "a" else stops(self, tp, *rest))
    with pytest.raises(Stopped):
        PurgeRun(spark, "one_by_one", rows, [["a", "b"]], "r", parallel=1).execute(plan, ["a", "b"])
    assert PurgeRun(spark, "one_by_one", rows, [["a", "b"]], "r").written_tables() == {"a"}
    monkeypatch.setattr(PurgeRun, "_write_table", lambda self, tp, *rest: (written.append(tp.table), write(self, tp, *rest)))
    PurgeRun(spark, "one_by_one", rows, [["a", "b"]], "r").execute(plan, ["a", "b"])
    assert written == ["b"]


@pytest.mark.parametrize("deleted, rewritten", [("id = 4321", 1), ("id < 0", 0), ("id % 7 = 0", 100)])
def test_only_files_that_lose_rows_are_rewritten(spark, scratch, deleted, rewritten):
    place = os.path.join(scratch, "with space")
    spark.range(0, 10_000, 1, 100).withColumn("name", F.concat(F.lit("row "), "id")).write.parquet(place)
    table = spark.read.parquet(place)
    plan = Plan()
    plan.add("t", "id", table.where(deleted))
    run = PurgeRun(spark, "by_file", {"t": table}, ["t"])
    counts, _ = run.execute(plan, ["t"])
    expected = sorted(map(tuple, table.where(f"not ({deleted})").collect()))
    assert sorted(map(tuple, run.survivors("t").collect())) == sorted(map(tuple, run.published("t").collect())) == expected
    assert counts.first().rows_after == len(expected) and run.archive("t").count() == 10_000 - len(expected)
    kinds = spark.read.parquet(run.path("published")).groupBy("kind").count().collect()
    assert dict(map(tuple, kinds)).get("untouched", 0) == 100 - rewritten
