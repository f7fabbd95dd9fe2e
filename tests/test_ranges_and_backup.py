"""Even key ranges, reads and backups that use them."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sunset.billing.full_backup import BACKED_UP, full_backup_job
from sunset.operators.ranges import balanced_ranges
from sunset.plans.snapshot import Backup, IncompleteBackup
from sunset.sources.tables import read_jdbc_balanced
from tests.conftest import data_dir

#: Keys with gaps, crowds and repeats.
KEYS = {
    "crowded": [*range(900), *range(10_000, 1_000_000, 9_900)],
    "one hot key": [5] * 900 + list(range(100)),
    "hot keys side by side": [7] * 300 + [8] * 300 + [9] * 300 + [1, 2, 3, 20, 21],
    "negative": [-(n**3) for n in range(500)],
    "a few": [3, 1, 2],
    "one": [4],
    "none": [],
}


@pytest.mark.parametrize("name", KEYS)
@pytest.mark.parametrize("count", [1, 2, 7, 16])
def test_ranges_are_even_and_hold_every_key_once(spark, name, count):
    keys = KEYS[name]
    ranges = balanced_ranges(spark.createDataFrame([(k,) for k in keys], "k long"), "k", count)
    held = [[k for k in keys if (r.low is None or k >= r.low) and (r.high is None or k < r.high)] for r in ranges]
    assert [len(h) for h in held] == [r.rows for r in ranges] and sum(map(len, held)) == len(keys) and len(ranges) <= count
    assert all(held) or not keys
    assert all(len(h) <= 2 * -(-len(keys) // count) or len(set(h)) == 1 for h in held)


def test_balanced_database_read_has_no_large_partition(spark):
    url = f"jdbc:derby:memory:sunset{uuid.uuid4().hex[:8]};create=true"
    driver = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    keys = [*range(900), *range(10_000, 1_000_000, 9_900)]
    spark.createDataFrame([(k,) for k in keys] + [(None,)], "ID long").write.jdbc(url, "T", properties=driver)
    read = read_jdbc_balanced(spark, url, "T", "ID", 8, driver)
    sizes = [r[1] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == len(keys) + 1 and max(sizes) <= 2 * len(keys) / 8 and Counter(r[0] for r in read.collect()) == Counter([*keys, None])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backup_holds_all_rows_in_even_parts_and_restores_them(spark, scratch, scale):
    folder, run = data_dir(scale), uuid.uuid4().hex
    rows = full_backup_job(spark, folder, 5, run).collect()
    assert {r.table_name for r in rows} == set(BACKED_UP)
    for name in BACKED_UP:
        parts, source = sorted(r for r in rows if r.table_name == name), spark.read.parquet(f"{folder}/{name}.parquet")
        assert [p.part for p in parts] == list(range(1, len(parts) + 1)) and len(parts) <= 5
        assert sum(p.rows for p in parts) == source.count() == parts[0].table_rows
        assert all(a.last_key < b.first_key for a, b in zip(parts, parts[1:]))
        assert all(p.rows <= 2 * -(-p.table_rows // 5) or p.first_key == p.last_key for p in parts)
    source = spark.read.parquet(f"{folder}/subscription_invoice_detail_1.parquet")
    restored = Backup(spark, run).restore("subscription_invoice_detail_1", source.schema, f"{scratch}/restored")
    assert Counter(restored.collect()) == Counter(source.collect())
    assert full_backup_job(spark, folder, 5, run).count() == len(rows)


def test_an_empty_table_has_one_part_and_an_unfinished_backup_restores_nothing(spark, scratch):
    empty = spark.createDataFrame([], "id long, value string")
    with pytest.raises(IncompleteBackup):
        Backup(spark).restore("t", empty.schema, f"{scratch}/t")
    backup = Backup(spark)
    assert [tuple(r) for r in backup.take({"t": empty}).collect()] == [("t", 1, None, None, 0, 0)]
    assert backup.restore("t", empty.schema, f"{scratch}/t").count() == 0
