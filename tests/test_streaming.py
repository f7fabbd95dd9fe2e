"""The expiry stream ends with the batch answer, whatever the arrival order and stops."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from sunset.billing.common import billing_tables
from sunset.billing.readings import unbilled_readings
from sunset.billing.schema import DECLARED
from sunset.streaming.reading_expiry import read_expired, start_expiry_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_restarts_without_loss_or_repeats(spark, base, scratch):
    t = billing_tables(spark, base)
    reading = t["reading"]
    src = os.path.join(scratch, "arriving")
    out, chk = os.path.join(scratch, "expired"), os.path.join(scratch, "chk")
    # Files arrive in reading_id order; import dates do not follow ids, so old rows also arrive late.
    bounds = reading.agg(F.min("reading_id"), F.max("reading_id")).first()
    step = (bounds[1] - bounds[0]) // 4 + 1
    chunks = [reading.where((F.col("reading_id") >= bounds[0] + i * step) & (F.col("reading_id") < bounds[0] + (i + 1) * step))
              for i in range(4)]

    def arrive(i):
        chunks[i].coalesce(1).write.mode("overwrite").parquet(os.path.join(scratch, f"stage{i}"))
        staged = os.path.join(scratch, f"stage{i}")
        part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        os.link(os.path.join(staged, part), os.path.join(src, f"chunk{i}.parquet"))

    os.makedirs(src)
    usage = t["sm_usage"]
    limit = datetime(2024, 1, 1)
    for i in (0, 1):
        arrive(i)
    start_expiry_stream(spark, src, DECLARED["reading"], usage, limit, out, chk).awaitTermination()
    first = read_expired(spark, out).count()
    # A restart with nothing new adds nothing.
    start_expiry_stream(spark, src, DECLARED["reading"], usage, limit, out, chk).awaitTermination()
    assert read_expired(spark, out).count() == first
    for i in (2, 3):
        arrive(i)
    start_expiry_stream(spark, src, DECLARED["reading"], usage, limit, out, chk).awaitTermination()
    got = read_expired(spark, out)
    assert got.count() == got.select("reading_id").distinct().count()
    assert _rows(got) == _rows(unbilled_readings(spark, base))


def test_registered_stream_reads_a_folder_of_part_files(spark, base, scratch):
    from sunset.billing.readings import reading_expiry_stream
    from sunset.billing.schema import TABLES

    folder = os.path.join(scratch, "parts")
    for t in TABLES:
        spark.read.parquet(f"{base}/{t}.parquet").repartition(3).write.parquet(f"{folder}/{t}.parquet")
    assert _rows(reading_expiry_stream(spark, folder)) == _rows(unbilled_readings(spark, base))
    assert _rows(reading_expiry_stream(spark, base)) == _rows(unbilled_readings(spark, base))


def test_small_files_share_a_batch(spark, scratch):
    """Every batch shuffles the billed guids, so the number of batches must not follow the number of files."""
    src, out = os.path.join(scratch, "many"), os.path.join(scratch, "expired")
    rows = spark.range(600).select(F.col("id").alias("reading_id"), F.concat(F.lit("guid-"), "id").alias("guid"), F.lit(1).cast("long").alias("logical_unit_id"),
                                   F.lit(datetime(2020, 1, 1)).cast("timestamp_ntz").alias("date_imported"))
    rows.repartition(6).write.parquet(src)
    usage = spark.range(100, 9000).select(F.concat(F.lit("guid-"), "id").alias("guid"))
    start_expiry_stream(spark, src, rows.schema, usage, datetime(2024, 1, 1), out, os.path.join(scratch, "chk")).awaitTermination()
    assert len([name for name in os.listdir(out) if name.startswith("batch_id=")]) == 1
    assert sorted(r.reading_id for r in read_expired(spark, out).collect()) == list(range(100))
