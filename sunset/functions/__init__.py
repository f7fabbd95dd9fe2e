"""Column expressions shared by the operators. All are built-in Spark expressions."""

from sunset.functions.dates import (
    ZERO_DATE,
    days_until,
    first_date,
    is_zero_date,
    ts,
    years_before,
)
from sunset.functions.numbers import pct, thousands
from sunset.functions.text import name_starts_with

__all__ = [
    "ZERO_DATE",
    "days_until",
    "first_date",
    "is_zero_date",
    "ts",
    "years_before",
    "pct",
    "thousands",
    "name_starts_with",
]
