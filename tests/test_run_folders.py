"""Run folders outlive a session, and what a stopped write left is done again."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sunset.billing.extended import AgeLimit, age_limit_purge, old_batch_dependents
from sunset.plans.engine import Plan, PurgeRun
from sunset.sources.workdir import new_run_dir
from sunset.streaming.reading_expiry import read_expired


def test_a_run_id_names_the_same_folder_in_every_session(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert new_run_dir(spark, "job", "r1")[1] == f"{root}/sunset/job/r1"
    assert new_run_dir(spark.newSession(), "job", "r1")[1] == f"{root}/sunset/job/r1"


def test_half_written_keys_are_written_again(spark):
    rows = spark.range(100).select(F.col("id").alias("key"))
    plan = Plan()
    plan.add("t", "key", rows.where("key < 40"))
    run = PurgeRun(spark, "half_written", {"t": rows}, ["t"])
    target = run.path("plan", "t")
    rows.where("key < 3").write.parquet(target)
    os.remove(f"{target}/_SUCCESS")
    counts, refused = run.execute(plan, ["t"])
    assert not refused and [(r.rows_deleted, r.rows_after) for r in counts.collect()] == [(40, 60)]
    again = PurgeRun(spark, "half_written", {"t": rows}, ["t"], run_id=run.run_id)
    assert again.written_tables() == {"t"} and again.survivors("t").count() == 60 and again.archive("t").count() == 40


def test_unreadable_stream_output_is_an_error(spark, scratch):
    assert read_expired(spark, f"{scratch}/none").count() == 0
    os.makedirs(f"{scratch}/bad/batch_id=0")
    with open(f"{scratch}/bad/batch_id=0/part-0.parquet", "w") as file:
        file.write("deliberately no Parquet, made up for this test")
    with pytest.raises(Exception):
        read_expired(spark, f"{scratch}/bad").count()


def test_age_limits_at_the_end_of_a_month(spark):
    rows = spark.createDataFrame([(1, datetime(2026, 2, 27)), (2, datetime(2026, 3, 1))], "id long, at timestamp_ntz")
    counts = age_limit_purge(spark, {"log": AgeLimit(rows, "id", "at", 6)}, as_of=datetime(2026, 8, 31)).collect()
    assert [r.rows_deleted for r in counts] == [1]


def test_old_batches_skip_unknown_types_before_the_limit(spark):
    batch = spark.createDataFrame([(n, datetime(2010, 1, 1), 9 if n == 1 else 1) for n in range(1, 5)], "batch_id long, created_date timestamp_ntz, batch_type_id int")
    types = spark.createDataFrame([(1, "Billing")], "batch_type_id int, batch_type string")
    none = spark.createDataFrame([], "batch_id long")
    assert [r.batch_id for r in old_batch_dependents(batch, types, none, none, n=2).collect()] == [2, 3]
