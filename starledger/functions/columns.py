"""Column expressions shared by the cleaning, load, report and check jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starledger.schemas import MONEY, MONEY_STAGING, POSTAL_CODE_WIDTH, RATE

# Month-first dates, zero padding optional: "1/3/2014" and "01/03/2014".
US_DATE_FORMAT = "M/d/yyyy"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_postal_code(c: str | Column, width: int = POSTAL_CODE_WIDTH) -> Column:
    """Restore leading zeros lost by a numeric export.

    Only values shorter than ``width`` are padded; longer values are kept as
    they are (``lpad`` alone would truncate them) so that the length check can
    reject them. Nulls stay null.
    """
    c = col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def parse_us_date(c: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text (padded or not) to a date; null when unparseable."""
    return F.try_to_date(col(c), US_DATE_FORMAT)


def exact_money(c: str | Column) -> Column:
    """Money as an exact decimal with six places, the staging precision."""
    return col(c).cast(MONEY_STAGING)


def to_cents(c: str | Column, dtype: DecimalType = MONEY) -> Column:
    """Round money half away from zero to cents, the way the warehouse stores it."""
    return F.round(exact_money(c), 2).cast(dtype)


def to_rate(c: str | Column) -> Column:
    """Round a discount fraction to two places; null stays null."""
    return F.round(exact_money(c), 2).cast(RATE)


def round2(c: str | Column, dtype: str = "decimal(22,2)") -> Column:
    """Round a decimal half away from zero to two places and fix its type."""
    return F.round(col(c), 2).cast(dtype)


_WORK = DecimalType(30, 6)


def exact_ratio(
    num: str | Column,
    den: str | Column,
    digits: int = 2,
    factor: int = 1,
    dtype: str | DecimalType = "decimal(38,2)",
) -> Column:
    """``num * factor / den`` rounded half away from zero to ``digits`` places, exactly.

    Spark's decimal division rounds its quotient to a fixed scale, and
    rounding that quotient again can be off by one unit when it lands on a
    half. This computes the rounded quotient with exact decimal arithmetic
    instead: the integer part of ``(2|a| + |b|) / 2|b|`` with ``a`` the scaled
    numerator. Null when ``den`` is null or zero, or ``num`` is null.
    """
    n = col(num).cast(_WORK)
    d = col(den).cast(_WORK)
    scaled = n * F.lit(Decimal(factor * 10**digits))
    a = F.abs(scaled)
    b = F.abs(d)
    x = a * F.lit(Decimal(2)) + b
    y = b * F.lit(Decimal(2))
    quotient = ((x - x % y) / y).cast("decimal(38,0)")
    negative = (scaled < 0) != (d < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    value = signed * F.lit(Decimal(1).scaleb(-digits))
    return F.when(d != 0, value.cast(dtype))


def month_name(d: str | Column) -> Column:
    """Full English month name, January ... December."""
    return F.date_format(col(d), "MMMM")


def day_name(d: str | Column) -> Column:
    """Full English day name, Monday ... Sunday."""
    return F.date_format(col(d), "EEEE")


def is_weekend(d: str | Column) -> Column:
    """True on Saturday and Sunday (weekday counts Monday as 0)."""
    return F.weekday(col(d)) >= 5


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; null conditions do not count."""
    return F.count_if(cond)
