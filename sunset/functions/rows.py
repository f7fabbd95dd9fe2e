"""Turning one aggregate row into several labelled rows.

Reports often compute many aggregates in a single pass and then present
them as one row per category or metric.  ``labelled_rows`` does that with
``inline(array(struct...))``, a projection on the single aggregate row, so
the data is still read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_rows(df: DataFrame, schema: Sequence[tuple[str, str]], rows: Sequence[Sequence[Column | object]]) -> DataFrame:
    """Explode each input row into ``rows``, one output row per entry.

    ``schema`` is ``[(name, type), ...]``; every entry of ``rows`` gives one
    value per column, as a Column or a Python literal.
    """
    structs = []
    for values in rows:
        fields = []
        for (name, type_), v in zip(schema, values, strict=True):
            c = v if isinstance(v, Column) else F.lit(v)
            fields.append(c.cast(type_).alias(name))
        structs.append(F.struct(*fields))
    return df.select(F.inline(F.array(*structs)))
