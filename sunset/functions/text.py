"""Name tests used to recognise retired records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_starts_with(col: str | Column, prefix: str, ignore_case: bool) -> Column:
    """Does the name start with ``prefix``?

    With ``ignore_case`` the first ``len(prefix)`` characters are upper-cased and
    compared, which is how a case-insensitive collation answers ``LEFT(name, n)``.
    Without it the comparison is exact, which Parquet can push down.  Neither
    form trims: a leading space or full-width letters never match.
    """
    c = F.col(col) if isinstance(col, str) else col
    if ignore_case:
        return F.upper(F.substring(c, 1, len(prefix))) == F.lit(prefix.upper())
    return c.startswith(prefix)
