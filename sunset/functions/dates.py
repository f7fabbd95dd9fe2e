"""Date helpers.

Every run uses one explicit ``as_of`` instant, and every age limit is that
instant minus a number of calendar years, computed once on the driver and
planted in the plan as a ``timestamp_ntz`` literal.  A literal limit lets
Catalyst fold it and push ``col < limit`` into the Parquet scan.

The source systems store an impossible "zero date"; the tables carry it as
``0001-01-01 00:00:00`` (``ZERO_DATE``).  It is a value, never NULL.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_DATE = datetime(1, 1, 1)


def years_before(as_of: datetime, years: int) -> datetime:
    """``as_of`` minus ``years`` calendar years (29 February falls back to the 28th)."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


def ts(value: datetime | date | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, datetime):
        text = (
            f"{value.year:04d}-{value.month:02d}-{value.day:02d} "
            f"{value.hour:02d}:{value.minute:02d}:{value.second:02d}"
        )
        if value.microsecond:
            text += f".{value.microsecond:06d}"
    elif isinstance(value, date):
        text = f"{value.year:04d}-{value.month:02d}-{value.day:02d} 00:00:00"
    else:
        text = value
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def first_date(*cols: str | Column) -> Column:
    """The first non-NULL of several date columns (a row's own date)."""
    return F.coalesce(*[F.col(c) if isinstance(c, str) else c for c in cols])


def is_zero_date(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c == ts(ZERO_DATE)


def days_until(col: str | Column, as_of: datetime) -> Column:
    """Whole calendar days from the column's date to ``as_of``'s date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.datediff(F.to_date(ts(as_of)), F.to_date(c))
