"""Table sources.

Tables are plain DataFrames.  ``TableSet`` resolves names to Parquet datasets
under one folder and reads each at most once per set, so a report that
touches a table from several branches shares one scan node, which lets
Spark reuse the exchange.  Column pruning and filters still reach each scan
because nothing here selects columns or caches data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sunset.operators.ranges import balanced_ranges


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_jdbc(
    spark: SparkSession,
    url: str,
    query_or_table: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a live database table in key ranges, one JDBC connection per range.

    Ranged reads give every task a bounded slice of the key space instead of
    one connection streaming the whole table.  A live source has no snapshot
    across reads, so callers should land it as Parquet before deciding
    anything on it.
    """
    return spark.read.jdbc(
        url,
        query_or_table,
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=dict(properties or {}),
    )


def read_jdbc_balanced(
    spark: SparkSession, url: str, table: str, key: str, partitions: int, properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a live database table in key ranges that hold similar numbers of rows, one connection per range.

    The key column is read first, in ranges of equal width, to see where its keys lie.  Rows that arrive in the meantime
    are read too, as the outer ranges are open.  ``key`` is an integer column.
    """
    properties = dict(properties or {})
    ends = spark.read.jdbc(url, f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) ends", properties=properties).first()
    if ends[0] is None:
        return spark.read.jdbc(url, table, properties=properties)
    keys = read_jdbc(spark, url, table, key, int(ends[0]), int(ends[1]) + 1, partitions, properties).select(key)
    return spark.read.jdbc(url, table, predicates=[r.sql(key) for r in balanced_ranges(keys, key, partitions)], properties=properties)


class TableSet(Mapping[str, DataFrame]):
    """Named tables under one folder, read lazily and at most once."""

    def __init__(self, spark: SparkSession, base: str, names: Iterable[str] | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._names = list(names) if names is not None else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def __iter__(self):
        return iter(self._names if self._names is not None else self._frames)

    def __len__(self) -> int:
        return len(self._names if self._names is not None else self._frames)

    def with_frames(self, frames: Mapping[str, DataFrame]) -> "TableSet":
        """A copy in which some tables are replaced by the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return TableSet(self.spark, self.base, self._names, merged)
