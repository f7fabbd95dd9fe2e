"""A complete copy of a set of tables, checked against its source, that any table can be restored from.

Each table is written once, in parts of similar size.  While it is written, Spark's ``observe``
counts the rows and adds up their checksums, so the source isn't read again to verify the copy.
The copy is then read back and must have the same count and sums.  Only when all tables have passed is the
backup marked as complete; nothing can be restored from one without that mark.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sunset.operators.ranges import balanced_ranges, range_number
from sunset.sources.workdir import committed, new_run_dir

PART = "backup_part"
PARTS_DDL = "table_name string, part int, first_key bigint, last_key bigint, rows bigint, table_rows bigint"


class IncompleteBackup(RuntimeError):
    """A copy differs from its source, or a backup was never finished."""


def totals(columns: list[str]) -> list[Column]:
    """Row count and two sums of row checksums: equal for equal rows in any order, repeated ones included."""
    values = [F.col(c) for c in columns]
    values += [v.isNull() for v in values]  # a NULL leaves a checksum as it was, wherever it stands
    return [F.count(F.lit(1)).alias("rows"), *(
        F.coalesce(F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")), F.lit(0)).alias(f"sum{seed}") for seed in (1, 2))]


class Backup:
    """One backup in its own folder.  A restarted one keeps the tables that are already copied and verified."""

    def __init__(self, spark: SparkSession, run_id: str | None = None):
        self.spark = spark
        self.run_id, self.folder = new_run_dir(spark, "backup", run_id)

    def _copy(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(StructType([*schema.fields, StructField(PART, IntegerType())])).parquet(f"{self.folder}/tables/{name}")

    def _take(self, name: str, table: DataFrame, parts: int) -> None:
        verified = f"{self.folder}/verified/{name}"
        if committed(self.spark, verified):
            return
        key = table.columns[0]
        starts = [r.low for r in balanced_ranges(table, key, parts)[1:]]
        seen = Observation()
        table.observe(seen, *totals(table.columns)).withColumn(PART, range_number(F.col(key), starts, 1)).write.mode("overwrite").partitionBy(PART).parquet(
            f"{self.folder}/tables/{name}")
        copy = self._copy(name, table.schema)
        found = copy.agg(*totals(table.columns)).first().asDict()
        if found != seen.get:
            raise IncompleteBackup(f"the copy of {name} in {self.folder} differs from its source: {found} instead of {seen.get}")
        held = copy.groupBy(PART).agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"), F.count(F.lit(1)).alias("rows")).orderBy(PART).collect()
        rows = [(name, n, r.first_key, r.last_key, r.rows, found["rows"]) for n, r in enumerate(held, 1)] or [(name, 1, None, None, 0, 0)]
        self.spark.createDataFrame(rows, PARTS_DDL).coalesce(1).write.mode("overwrite").parquet(verified)

    def take(self, tables: Mapping[str, DataFrame], parts: int = 16, parallel: int = 4) -> DataFrame:
        """Copy and verify all ``tables``, then mark the backup as complete; returns its parts.

        A part is a range of the table's first column, an integer key.
        """
        with ThreadPoolExecutor(parallel) as pool:
            list(pool.map(lambda name: self._take(name, tables[name], parts), tables))
        done = self.spark.read.schema(PARTS_DDL).parquet(*(f"{self.folder}/verified/{name}" for name in tables))
        done.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/complete")
        return self.parts()

    def parts(self) -> DataFrame:
        """The parts of all tables of a complete backup."""
        if not committed(self.spark, f"{self.folder}/complete"):
            raise IncompleteBackup(f"backup {self.run_id} was never finished")
        return self.spark.read.schema(PARTS_DDL).parquet(f"{self.folder}/complete")

    def restore(self, name: str, schema: StructType, target: str) -> DataFrame:
        """Write a table of a complete backup to ``target``, a new place, and check what was written."""
        if self.parts().where(F.col("table_name") == name).isEmpty():
            raise IncompleteBackup(f"backup {self.run_id} has no table {name}")
        seen = Observation()
        self._copy(name, schema).drop(PART).observe(seen, *totals(schema.names)).write.mode("errorifexists").parquet(target)
        restored = self.spark.read.schema(schema).parquet(target)
        if restored.agg(*totals(schema.names)).first().asDict() != seen.get:
            raise IncompleteBackup(f"{name} was not restored completely to {target}")
        return restored
