"""The column catalog: tables' columns and types as a DataFrame.

The schemas come from the sources' metadata (Parquet footers), so building
the catalog reads no data.  The result has one row per column, a few hundred
rows at most, and feeds catalog queries such as finding polymorphic tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

CATALOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("ordinal", IntegerType(), False),
        StructField("data_type", StringType(), False),
    ]
)


def catalog_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, ordinal, data_type)`` for every column of every table."""
    rows = [
        (name, field.name, i, field.dataType.simpleString())
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
