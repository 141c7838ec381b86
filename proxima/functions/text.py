"""Column expressions that type the raw text fields of the landed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from proxima.settings import DECIMAL_PATTERN, INTEGER_PATTERN, NULL_TOKENS

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def null_if_token(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The value, or null when it is null or exactly one of the missing-value tokens."""
    return F.when(~c.isin(*tokens), c)


def is_decimal(c: Column) -> Column:
    """True when the text is a plain decimal number (sign, digits, point, exponent)."""
    return c.rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column) -> Column:
    """The text as a 64-bit float, or null when it is not a plain decimal number."""
    return F.when(is_decimal(c), c.try_cast("double"))


def round_half_away(c: Column) -> Column:
    """Round a double to a whole number, halves away from zero."""
    return F.round(c, 0)


def fits_int32(c: Column) -> Column:
    """True when a whole-number double lies in the 32-bit integer range."""
    return (c >= F.lit(float(INT32_MIN))) & (c <= F.lit(float(INT32_MAX)))


def parse_int32(c: Column) -> Column:
    """The text as a 32-bit integer, or null when it is not a plain integer that fits."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))
