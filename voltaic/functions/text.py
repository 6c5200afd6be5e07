"""Number formatting for written advice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(col: Column) -> Column:
    """One decimal place, correctly rounded from the binary double, halves to even.

    ``format_number`` with a pattern formats through ``DecimalFormat``, which
    rounds the exact binary value half to even: 48.25 prints as 48.2.
    """
    return F.call_function("format_number", col.cast("double"), F.lit("0.0"))


def with_thousands(col: Column) -> Column:
    """Whole number with commas every three digits."""
    return F.format_number(col.cast("bigint"), 0)
