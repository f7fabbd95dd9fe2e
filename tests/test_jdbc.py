"""Ranged JDBC reads, against an in-memory database inside the Spark JVM (no server, no port)."""

import uuid

from pyspark.sql import functions as F

from sunset.sources.tables import read_jdbc
from tests.conftest import data_dir

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_ranged_jdbc_read_returns_every_row_once(spark):
    url = f"jdbc:derby:memory:sunset{uuid.uuid4().hex[:8]};create=true"
    reading = spark.read.parquet(f"{data_dir('sf0.001')}/reading.parquet").select(
        "reading_id", "guid", "logical_unit_id")
    reading.write.jdbc(url, "READING", mode="overwrite", properties=DRIVER)
    lo, hi = reading.agg(F.min("reading_id"), F.max("reading_id")).first()
    back = read_jdbc(spark, url, "READING", "reading_id", lo, hi, 4, DRIVER)
    assert back.rdd.getNumPartitions() == 4
    got = sorted(tuple(r) for r in back.select("reading_id", "guid", "logical_unit_id").collect())
    assert got == sorted(tuple(r) for r in reading.collect())
