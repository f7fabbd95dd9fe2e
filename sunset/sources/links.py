"""Declared links between tables.

A link says that ``child.child_col`` refers to ``parent.parent_col``.  A
polymorphic link also names the owner type: the child row belongs to the
parent only when its ``type_col`` equals ``type_id``, or with ``own_type`` the
type that the parent row itself has in that column.  Links are data, not
code, so a cascade or a dependency query works for any schema.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


class Link(NamedTuple):
    child: str
    child_col: str
    parent: str
    parent_col: str
    type_id: int | None = None
    type_col: str | None = None
    own_type: str | None = None

    @property
    def constraint_name(self) -> str:
        suffix = f"_t{self.type_id}" if self.type_id is not None else ""
        return f"fk_{self.child}_{self.child_col}{suffix}"


LINKS_SCHEMA = StructType(
    [
        StructField("child", StringType(), False),
        StructField("child_col", StringType(), False),
        StructField("parent", StringType(), False),
        StructField("parent_col", StringType(), False),
        StructField("type_col", StringType(), True),
        StructField("type_id", IntegerType(), True),
        StructField("constraint_name", StringType(), False),
    ]
)


def links_frame(spark: SparkSession, links: Iterable[Link]) -> DataFrame:
    """The links as a DataFrame, the edge list of graph queries."""
    rows = [
        (l.child, l.child_col, l.parent, l.parent_col,
         (l.type_col or "object_type_id") if l.type_id is not None else None,
         l.type_id, l.constraint_name)
        for l in links
    ]
    return spark.createDataFrame(rows, LINKS_SCHEMA)
