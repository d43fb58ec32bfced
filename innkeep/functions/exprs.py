"""Column expressions shared by the operators.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from innkeep.sources.schema import SUM_MONEY

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_name(last: ColumnLike = "last_name", first: ColumnLike = "first_name") -> Column:
    """``last + ' ' + first``; NULL when either part is NULL (reports and analyses)."""
    return F.concat(col(last), F.lit(" "), col(first))


def lenient_name(last: ColumnLike = "last_name", first: ColumnLike = "first_name") -> Column:
    """``last + ' ' + first`` with a NULL part read as empty text (the reporting views)."""
    return F.concat(F.coalesce(col(last), F.lit("")), F.lit(" "), F.coalesce(col(first), F.lit("")))


def line_amount(quantity: ColumnLike = "quantity", price: ColumnLike = "service_price") -> Column:
    """Amount of a service line: quantity times the current catalogue price, exact decimal."""
    return col(quantity).cast(DecimalType(10, 0)) * col(price)


def money(c: ColumnLike) -> Column:
    """Cast a summed amount to the result type ``decimal(38,2)``."""
    return col(c).cast(SUM_MONEY)


def days_between(end: ColumnLike, start: ColumnLike) -> Column:
    """Calendar midnights crossed from ``start`` to ``end`` (dates of timestamps)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def month_start(c: ColumnLike) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def ts(value: dt.datetime | dt.date | str) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date(value: dt.date | dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime(value.year, value.month, value.day)


def as_date(value: dt.datetime | dt.date | str) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def _unscaled(c: Column, scale: int) -> Column:
    """The value times 10**scale as an exact integer decimal."""
    return (c.cast(DecimalType(38, scale)) * F.lit(10**scale)).cast(DecimalType(38, 0))


def exact_ratio(num: ColumnLike, den: ColumnLike, factor: int = 1, places: int = 2,
                num_scale: int = 2, den_scale: int = 2) -> Column:
    """``num * factor / den`` rounded half up (away from zero) to ``places``, computed exactly.

    Decimal division in Spark keeps six places before a second rounding, which
    can move a half-way value; here numerator and denominator become integers
    and the quotient is rounded once. NULL when the denominator is 0 or NULL.
    """
    n = _unscaled(col(num), num_scale)
    d = _unscaled(col(den), den_scale)
    shift = 10 ** (places + den_scale - num_scale)
    two_d = (F.abs(d) * F.lit(2)).cast(DecimalType(38, 0))
    scaled = (F.abs(n) * F.lit(factor * shift * 2) + F.abs(d)).cast(DecimalType(38, 0))
    whole = ((scaled - scaled % two_d) / two_d).cast(DecimalType(38, 0))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -whole).otherwise(whole)
    result = (signed / F.lit(10**places)).cast(DecimalType(38, places))
    return F.when(d != 0, result)


def round_half_up(c: ColumnLike, places: int = 2) -> Column:
    """Round a decimal half up; Spark's ``round`` on decimals already rounds HALF_UP."""
    return F.round(col(c), places)
