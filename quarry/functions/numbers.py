"""Parsing numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A plain decimal number. A cast alone also takes type suffixes, hexadecimals, NaN and infinities.
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _decimal(c: str | Column) -> Column:
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL), text)


def parse_double(c: str | Column) -> Column:
    """Decimal text to double with surrounding spaces ignored; anything else becomes null.

    A number too large for a double is infinite; combine with :func:`finite` to reject it.
    """
    return _decimal(c).try_cast("double")


def finite(v: Column) -> Column:
    """``v`` when it is a finite number, else null."""
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_finite(c: str | Column) -> Column:
    """Text to a finite double, or null for null, non-numbers, NaN and infinities."""
    return finite(parse_double(c))


def parse_float32(c: str | Column) -> Column:
    """Decimal text to a finite 32-bit float reported as double, or null."""
    return finite(_decimal(c).try_cast("float").cast("double"))
