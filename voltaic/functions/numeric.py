"""Exact decimal arithmetic for scores and climate figures.

Rounding to 0.01 can move a score across a tier cut-off, so every rounded
figure is computed on the exact decimal value of its inputs as written
(Spark casts a double to decimal through its shortest decimal text) and
rounded half away from zero.  Types are pinned with explicit casts so that
Spark's decimal precision rules never silently drop fraction digits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measured values: up to 10 integer digits and 18 fraction digits.
VALUE_TYPE = "decimal(28,18)"


def exact(col: Column | str, dtype: str = VALUE_TYPE) -> Column:
    """The decimal value of a number as written."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(dtype)


def dlit(text: str) -> Column:
    """A decimal literal, e.g. ``dlit('0.40')``."""
    return F.lit(Decimal(text))


def exact_sum(col: Column | str) -> Column:
    """The sum of the decimal values of numbers as written; NULL without numbers.

    Numbers below a million with at most four decimals, which most measured
    values are, add up as whole ten-thousandths: as exact, and much faster.
    """
    c = F.col(col) if isinstance(col, str) else col
    units = F.rint(c * 10_000)
    short = (F.abs(c) < 1_000_000) & (units / 10_000 == c)
    whole = F.sum(F.when(short, units.cast("bigint"))).cast("decimal(20,0)") * dlit("0.0001")
    rest = F.sum(F.when(~short, exact(c)))
    zero = F.lit(0).cast("decimal(37,18)")
    total = F.coalesce(whole.cast("decimal(37,18)"), zero) + F.coalesce(rest.cast("decimal(37,18)"), zero)
    return F.when(F.count(c) > 0, total).cast("decimal(38,18)")


def round_half_up(col: Column, places: int) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(col, places)


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` with 27 fraction digits, for sums of up to 20 integer digits.

    ``total`` is a decimal sum, ``count`` a row count.  The remainder, which
    is smaller than the count, is divided on its own, so a large sum takes no
    fraction digits away.  With 27 digits the quotient is never close enough
    to a rounding boundary to round the wrong way when it is later rounded to
    2 or 4 places.
    """
    num = total.cast("decimal(38,18)")
    den = F.when(count != 0, count.cast("decimal(10,0)"))
    rest = (num % den).cast("decimal(28,18)")
    whole = ((num - rest) / den).cast("decimal(10,0)")
    return (whole + F.try_divide(rest, den)).cast("decimal(38,28)")


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` of non-negative numbers, rounded half up once, from the exact remainder.

    ``num`` is a whole number.  NULL when ``den`` is 0 or NULL.
    """
    n = (num.cast("decimal(22,0)") * F.lit(10**places).cast(f"decimal({places + 1},0)")).cast("decimal(28,0)")
    d = F.when(den != 0, den.cast("decimal(24,6)"))
    rest = n % d
    whole = ((n - rest) / d).cast("decimal(28,0)")
    up = F.when(rest * 2 >= d, 1).otherwise(0)
    return ((whole + up) / F.lit(10**places)).cast(f"decimal(30,{places})")


def clamp(col: Column, low, high) -> Column:
    """Clamp to ``[low, high]``; the input must not be NULL (``least`` skips NULLs)."""
    lo = low if isinstance(low, Column) else F.lit(low)
    hi = high if isinstance(high, Column) else F.lit(high)
    return F.least(F.greatest(col, lo), hi)


def to_double(col: Column) -> Column:
    return col.cast("double")
